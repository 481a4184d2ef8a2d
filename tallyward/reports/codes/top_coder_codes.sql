-- Each hub's ten largest coder-and-code lines per class of code, by suggested and by coded volume.
-- uses: classed_inpatient_lines
WITH lists AS (
    SELECT *, 'suggested' AS ranked_by, suggested AS volume, precision_pct AS pct FROM classed_inpatient_lines
    UNION ALL
    SELECT *, 'coded', coded, recall_pct FROM classed_inpatient_lines
)
SELECT
    qtr, hub, code_class, ranked_by,
    (row_number() OVER (PARTITION BY qtr, hub, code_class, ranked_by ORDER BY volume DESC, line_no))::INTEGER AS place,
    coder_id, lead_facility, code, description, volume, accepted, pct
FROM lists
QUALIFY place <= 10
