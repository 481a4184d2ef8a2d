-- Coders, accounts, queries and codes per hub and, without a hub, for the company.
-- uses: visit_lines, physician_query_lines, precision_lines
WITH facts AS (
    SELECT qtr, hub, coder_id, hub || '/' || visit_id AS account FROM visit_lines
    UNION ALL BY NAME SELECT qtr, hub, true AS is_query FROM physician_query_lines
    UNION ALL BY NAME SELECT qtr, hub, suggested, accepted, coded FROM precision_lines WHERE facility <> 'Total'
)
SELECT
    qtr, hub,
    count(DISTINCT coder_id) AS n_coders,
    count(DISTINCT account) AS n_accounts,
    count(is_query) AS n_queries,
    coalesce(sum(suggested), 0)::BIGINT AS suggested,
    coalesce(sum(accepted), 0)::BIGINT AS accepted,
    coalesce(sum(coded), 0)::BIGINT AS coded
FROM facts
GROUP BY qtr, ROLLUP (hub)
