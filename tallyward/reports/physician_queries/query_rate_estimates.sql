-- The figures that query_rate_intervals puts its bounds around.
-- uses: coder_query_context, coder_lead_facility, query_rate_correlations
WITH members AS (
    SELECT qtr, 'company' AS level, 'all' AS level_value, n_queries, n_accounts, query_rate FROM coder_query_context
    UNION ALL
    SELECT qtr, 'facility', coalesce(lead_facility, '0'), n_queries, n_accounts, query_rate
    FROM coder_query_context
    LEFT JOIN coder_lead_facility USING (qtr, coder_id)
)
SELECT qtr, level, level_value, 'rate' AS statistic, count(*) AS n_coders, sum(n_queries) / sum(n_accounts) AS estimate
FROM members
GROUP BY ALL
UNION ALL SELECT qtr, level, level_value, 'spread', count(*), stddev_samp(query_rate) FROM members GROUP BY ALL
UNION ALL SELECT qtr, 'company', 'all', versus, n_coders, correlation FROM query_rate_correlations
