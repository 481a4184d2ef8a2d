-- Each coder's line for a code with their rates for it over all hubs, ranked within the hub from the lowest.
-- uses: code_lines
WITH pooled AS (
    SELECT
        qtr, hub, ip_op, line_no, coder_id, dx_px, code,
        (sum(suggested) OVER pool)::BIGINT AS suggested,
        (sum(accepted) OVER pool)::BIGINT AS accepted,
        (sum(coded) OVER pool)::BIGINT AS coded,
        sum(accepted) OVER pool / sum(suggested) OVER pool AS precision_rate,
        sum(accepted) OVER pool / nullif(sum(coded) OVER pool, 0) AS recall_rate
    FROM code_lines
    WHERE by_coder AND all_suggested > 24
    WINDOW pool AS (PARTITION BY qtr, coder_id, code)
)
SELECT *, rank() OVER (PARTITION BY qtr, hub ORDER BY precision_rate) AS hub_rank FROM pooled
