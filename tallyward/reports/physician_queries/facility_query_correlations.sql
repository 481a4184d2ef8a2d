-- Per quarter, how facilities' query rates, with and without their teams' queries, go with severity and precision.
-- uses: facility_query_context
WITH rates AS (
    SELECT qtr, 'coders' AS rate, query_rate AS x, mean_severity, precision_rate FROM facility_query_context
    UNION ALL SELECT qtr, 'combined', combined_rate, mean_severity, precision_rate FROM facility_query_context
),
pairs AS (
    SELECT qtr, rate, 'severity' AS versus, x, mean_severity AS y FROM rates
    UNION ALL SELECT qtr, rate, 'precision', x, precision_rate FROM rates
)
SELECT
    qtr, rate, versus,
    count(y) AS n_facilities,
    avg(x) FILTER (y IS NOT NULL) AS mean_x,
    avg(y) AS mean_y,
    if(count(DISTINCT x) FILTER (y IS NOT NULL) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY qtr, rate, versus
