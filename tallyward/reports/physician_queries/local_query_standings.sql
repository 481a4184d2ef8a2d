-- Each coder's query rate on each hub and at each facility where they coded, ranked there from the lowest.
-- uses: visit_lines, visit_facility, physician_query_lines
WITH visits AS (
    SELECT qtr, 'hub' AS level, hub::VARCHAR AS level_value, coder_id, hub, visit_id FROM visit_lines
    UNION ALL
    SELECT qtr, 'facility', facility, coder_id, hub, v.visit_id
    FROM visit_lines v
    JOIN visit_facility USING (qtr, hub, line_no)
    WHERE facility IS NOT NULL
),
queries AS (
    SELECT qtr, 'hub' AS level, hub::VARCHAR AS level_value, coder_id FROM physician_query_lines
    UNION ALL SELECT qtr, 'facility', facility, coder_id FROM physician_query_lines
),
rates AS (
    SELECT qtr, level, level_value, coder_id, n_accounts, coalesce(n, 0) AS n_queries, n_queries / n_accounts AS query_rate
    FROM (SELECT qtr, level, level_value, coder_id, count(DISTINCT (hub, visit_id)) AS n_accounts FROM visits GROUP BY ALL)
    LEFT JOIN (SELECT *, count(*) AS n FROM queries GROUP BY ALL) USING (qtr, level, level_value, coder_id)
)
SELECT
    *,
    count(*) OVER peers AS n_coders,
    sum(n_queries) OVER peers / sum(n_accounts) OVER peers AS peer_rate,
    rank() OVER (peers ORDER BY query_rate) AS low_rank
FROM rates
WINDOW peers AS (PARTITION BY qtr, level, level_value)
