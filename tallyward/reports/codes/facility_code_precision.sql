-- Each facility's line for a code, with the counts and rates of that code at that facility.
-- uses: code_lines
SELECT
    qtr, hub, ip_op, line_no, facility, dx_px, code,
    (sum(suggested) OVER pool)::BIGINT AS suggested,
    (sum(accepted) OVER pool)::BIGINT AS accepted,
    (sum(coded) OVER pool)::BIGINT AS coded,
    sum(accepted) OVER pool / sum(suggested) OVER pool AS precision_rate,
    sum(accepted) OVER pool / nullif(sum(coded) OVER pool, 0) AS recall_rate
FROM code_lines
WHERE NOT by_coder AND all_suggested > 24
WINDOW pool AS (PARTITION BY qtr, hub, ip_op, facility, dx_px, code)
