-- Present and missing report files for every quarter and hub.
-- uses: delivered_files
WITH hubs AS (SELECT hub FROM delivered_files UNION SELECT hub FROM facilities WHERE hub IS NOT NULL),
periods AS (SELECT hub, unnest((SELECT list(DISTINCT qtr) FROM delivered_files)) AS qtr FROM hubs),
expected AS (
    SELECT qtr, hub, unnest([
        'CAC001_ip_dx', 'CAC001_ip_px', 'CAC001_op_dx', 'CAC001_op_px',
        'CAC003_ip_cdr', 'CAC003_ip_fac', 'CAC003_op_cdr', 'CAC003_op_fac',
        'CAC007_ip_dx_cdr', 'CAC007_ip_dx_fac', 'CAC007_ip_px_cdr', 'CAC007_ip_px_fac',
        'CAC007_op_dx_cdr', 'CAC007_op_dx_fac', 'CAC007_op_px_cdr', 'CAC007_op_px_fac',
        'CAC008', 'CDI09d', 'IP003_mcr', 'IP004', 'IPPlus001', 'Prod016_ip', 'Prod016_op'
    ]) AS report
    FROM periods
)
SELECT
    qtr, hub,
    count(arrival) AS n_present,
    count(*) - count(arrival) AS n_missing,
    coalesce(string_agg(report, ',' ORDER BY report) FILTER (arrival IS NULL), '') AS missing_reports,
    bool_and(count(arrival) = count(*)) OVER (PARTITION BY qtr) AS quarter_complete
FROM expected
LEFT JOIN delivered_files USING (qtr, hub, report)
GROUP BY qtr, hub
