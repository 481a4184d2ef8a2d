-- Per quarter, how querying correlates over coders with severity, precision, pace and volume.
-- uses: coder_query_context
WITH pairs AS (
    SELECT qtr, 'severity' AS versus, query_rate AS x, mean_severity AS y FROM coder_query_context
    UNION ALL SELECT qtr, 'precision', query_rate, precision_rate FROM coder_query_context
    UNION ALL SELECT qtr, 'minutes', query_rate, minutes_per_visit FROM coder_query_context
    UNION ALL SELECT qtr, 'volume', n_queries, n_accounts FROM coder_query_context
)
SELECT
    qtr, versus,
    count(y) AS n_coders,
    avg(x) FILTER (y IS NOT NULL) AS mean_x,
    avg(y) AS mean_y,
    if(count(DISTINCT x) FILTER (y IS NOT NULL) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY qtr, versus
