-- Each coder's mean severity and stay per APR DRG, beside the DRG's mean severity over all coders.
-- uses: apr_cases
WITH cases AS (SELECT *, avg(soi) OVER (PARTITION BY qtr, drg) AS benchmark FROM apr_cases)
SELECT
    qtr, coder_id, drg,
    count(*) AS n_cases,
    if(bool_or(soi IS NULL), NULL, avg(soi)) AS mean_soi,
    if(bool_or(los IS NULL), NULL, avg(los)) AS mean_los,
    max(benchmark) AS drg_mean_soi
FROM cases
GROUP BY qtr, coder_id, drg
