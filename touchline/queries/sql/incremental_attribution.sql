SELECT * FROM model_report
