-- Each facility's count, its share of all queries, and its distance from the mean facility.
-- uses: physician_query_lines
WITH counted AS (SELECT qtr, facility, count(*) AS n_queries FROM physician_query_lines GROUP BY qtr, facility)
SELECT
    qtr, facility, coalesce(fac, '0') AS fac, coalesce(fac_group, '0') AS fac_group, n_queries,
    n_queries / sum(n_queries) OVER (PARTITION BY qtr) AS query_share,
    n_queries - avg(n_queries) OVER (PARTITION BY qtr) AS from_mean
FROM counted
LEFT JOIN facilities USING (facility)
