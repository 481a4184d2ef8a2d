-- Slugging points per ten cases; each pair of severity and mortality risk earns its points once.
-- uses: apr_cases
WITH cells AS (
    SELECT qtr, coder_id, med_proc, count(*) AS n, if(soi BETWEEN 2 AND 4, soi * soi, 0) AS points
    FROM apr_cases
    WHERE scored
    GROUP BY qtr, coder_id, med_proc, soi, rom
)
SELECT
    qtr, coder_id,
    sum(n)::BIGINT AS n_cases,
    10 * sum(points) FILTER (med_proc = 'M') / sum(n) FILTER (med_proc = 'M') AS slg_med,
    10 * sum(points) FILTER (med_proc = 'P') / sum(n) FILTER (med_proc = 'P') AS slg_surg
FROM cells
GROUP BY qtr, coder_id
