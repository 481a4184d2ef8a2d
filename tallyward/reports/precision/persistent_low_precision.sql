-- Runs of two or more consecutive quarters with low precision.
-- uses: coder_precision_recall
WITH low AS (
    SELECT
        *,
        qtr[1:4]::INTEGER * 4 + qtr[6:6]::INTEGER AS period,
        lag(period) OVER (PARTITION BY coder_id, ip_op, dx_px ORDER BY qtr) IS DISTINCT FROM period - 1 AS starts_run
    FROM coder_precision_recall
    WHERE suggested > 100 AND accepted * 100 <= suggested * 55
),
runs AS (
    SELECT *, max(qtr) FILTER (starts_run) OVER (PARTITION BY coder_id, ip_op, dx_px ORDER BY qtr) AS first_qtr
    FROM low
)
SELECT
    coder_id, ip_op, dx_px, first_qtr,
    max(qtr) AS last_qtr,
    count(*) AS n_quarters,
    sum(suggested)::BIGINT AS suggested,
    sum(accepted)::BIGINT AS accepted,
    sum(accepted) / sum(suggested) AS precision_rate
FROM runs
GROUP BY coder_id, ip_op, dx_px, first_qtr
HAVING count(*) >= 2
