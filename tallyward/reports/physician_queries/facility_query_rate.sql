-- Queries per distinct account for every facility with visits, ranked from the lowest.
-- uses: visit_facility, facility_query_volume
WITH accounts AS (
    SELECT qtr, facility, count(DISTINCT visit_id) AS n_accounts
    FROM visit_facility
    WHERE facility IS NOT NULL
    GROUP BY qtr, facility
)
SELECT
    qtr, facility, n_accounts,
    coalesce(v.n_queries, 0) AS n_queries,
    coalesce(v.n_queries, 0) / n_accounts AS query_rate,
    rank() OVER (PARTITION BY qtr ORDER BY query_rate) AS low_rank
FROM accounts
LEFT JOIN facility_query_volume v USING (qtr, facility)
