-- The coders' total lines whose volume is above their file's lower quartile of suggestions, once per metric.
-- uses: precision_lines, coder_lead_facility
WITH cut_lines AS (
    SELECT *, quantile_cont(suggested, 0.25) OVER (PARTITION BY qtr, hub, ip_op, dx_px) AS cut FROM precision_lines
),
totals AS (
    SELECT * EXCLUDE line_no, min(line_no) AS line_no FROM cut_lines WHERE facility = 'Total' GROUP BY ALL
),
metrics AS (
    SELECT *, 'precision' AS metric, suggested AS volume, precision_rate AS rate FROM totals
    UNION ALL
    SELECT *, 'recall', coded, recall_rate FROM totals
)
SELECT qtr, hub, ip_op, dx_px, metric, line_no, coder_id, coalesce(fac, '0') AS fac, volume, rate
FROM metrics
LEFT JOIN coder_lead_facility USING (qtr, coder_id)
WHERE volume > cut
