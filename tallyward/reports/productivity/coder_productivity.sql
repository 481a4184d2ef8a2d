-- The inpatient and outpatient productivity extracts as one table.
SELECT
    qtr,
    hub,
    CASE report WHEN 'Prod016_ip' THEN 'Ip' WHEN 'Prod016_op' THEN 'Op' END AS ip_op,
    line_no,
    coalesce(regexp_split_to_array(coder, '[()]')[2], '0') AS coder_id,
    total_visits, total_minutes, minutes_per_visit
FROM productivity_extract
WHERE coder IS DISTINCT FROM 'Grand Totals'
