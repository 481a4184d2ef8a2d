-- Each coder's counts and rates per setting and code type, with their lead facility.
-- uses: precision_lines, coder_lead_facility
WITH totals AS (
    SELECT
        qtr, coder_id, ip_op, dx_px,
        sum(suggested)::BIGINT AS suggested,
        sum(accepted)::BIGINT AS accepted,
        sum(coded)::BIGINT AS coded,
        coalesce(sum(accepted) / nullif(sum(suggested), 0), 0) AS precision_rate,
        coalesce(sum(accepted) / nullif(sum(coded), 0), 0) AS recall_rate
    FROM precision_lines
    WHERE facility <> 'Total'
    GROUP BY qtr, coder_id, ip_op, dx_px
)
SELECT * FROM totals JOIN coder_lead_facility USING (qtr, coder_id)
