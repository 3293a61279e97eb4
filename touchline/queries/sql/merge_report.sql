SELECT *, date IN (SELECT event_date FROM counted WHERE conv_date >= '2023-10-01') AS refreshed
FROM stored_report
