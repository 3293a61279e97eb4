WITH published AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(published_at)) AS published_at)
    FROM report_snapshots
), comparisons AS (
    SELECT *, lag(published_at) OVER (PARTITION BY report_id ORDER BY published_at) AS previous_at
    FROM (SELECT DISTINCT report_id, published_at FROM published)
    QUALIFY previous_at IS NOT NULL
), newer AS (
    FROM comparisons JOIN published USING (report_id, published_at)
), older AS (
    FROM comparisons JOIN published AS p(report_id, previous_at) USING (report_id, previous_at)
), compared AS (
    SELECT report_id, published_at, channel_name, date, previous_at, newer AS n, older AS o,
           list_transform([coalesce(newer.cost, 0) - coalesce(older.cost, 0),
                           coalesce(newer.credit, 0) - coalesce(older.credit, 0),
                           coalesce(newer.credit_revenue, 0) - coalesce(older.credit_revenue, 0)],
                          lambda gap: if(abs(gap) > 1e-6, gap, 0)) AS gaps
    FROM newer FULL JOIN older USING (report_id, published_at, previous_at, channel_name, date)
)
SELECT report_id, published_at, channel_name, date, previous_at,
       CASE WHEN o.cost IS NULL THEN 'added' WHEN n.cost IS NULL THEN 'removed'
            WHEN gaps <> [0, 0, 0] THEN 'revised' END AS change,
       n.cost, n.credit, n.credit_revenue,
       gaps[1] AS cost_change, gaps[2] AS credit_change, gaps[3] AS credit_revenue_change,
       n.cost / nullif(n.credit, 0) AS cpo, n.credit_revenue / nullif(n.cost, 0) AS roas,
       o.cost / nullif(o.credit, 0) AS previous_cpo,
       o.credit_revenue / nullif(o.cost, 0) AS previous_roas
FROM compared WHERE change IS NOT NULL
