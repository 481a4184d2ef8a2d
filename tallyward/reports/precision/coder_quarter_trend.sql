-- Each coder's volume and rates beside those of the calendar quarter before.
-- uses: coder_precision_recall
WITH numbered AS (
    SELECT *, qtr[1:4]::INTEGER * 4 + qtr[6:6]::INTEGER AS period FROM coder_precision_recall
)
SELECT
    c.qtr, c.coder_id, c.ip_op, c.dx_px, c.coded, c.precision_rate, c.recall_rate,
    p.coded AS prev_coded,
    p.precision_rate AS prev_precision_rate,
    p.recall_rate AS prev_recall_rate,
    c.coded - p.coded AS coded_change,
    c.precision_rate - p.precision_rate AS precision_change,
    c.recall_rate - p.recall_rate AS recall_change,
    c.lead_facility <> p.lead_facility AS facility_changed
FROM numbered c
LEFT JOIN numbered p
    ON p.coder_id = c.coder_id AND p.ip_op = c.ip_op AND p.dx_px = c.dx_px AND p.period = c.period - 1
