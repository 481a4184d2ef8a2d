-- Each querying coder's count, its share of all queries, and its distance from the mean coder.
-- uses: physician_query_lines
SELECT
    qtr, coder_id,
    count(*) AS n_queries,
    count(*) / sum(count(*)) OVER (PARTITION BY qtr) AS query_share,
    count(*) - avg(count(*)) OVER (PARTITION BY qtr) AS from_mean
FROM physician_query_lines
GROUP BY qtr, coder_id
