-- Queries per distinct account for every coder with visits, ranked from the lowest.
-- uses: visit_lines, coder_query_volume
WITH accounts AS (
    SELECT qtr, coder_id, count(DISTINCT (hub, visit_id)) AS n_accounts FROM visit_lines GROUP BY qtr, coder_id
)
SELECT
    qtr, coder_id, n_accounts,
    coalesce(v.n_queries, 0) AS n_queries,
    coalesce(v.n_queries, 0) / n_accounts AS query_rate,
    rank() OVER (PARTITION BY qtr ORDER BY query_rate) AS low_rank
FROM accounts
LEFT JOIN coder_query_volume v USING (qtr, coder_id)
