-- Each visit's lines and cases over all quarters, with the coder of its last line and their lead facility.
-- uses: visit_lines, apr_cases, ms_cases, coder_lead_facility
WITH latest AS (
    SELECT hub, visit_id, qtr, coder_id, count(*) OVER (PARTITION BY hub, visit_id) AS n_lines
    FROM visit_lines
    QUALIFY row_number() OVER (PARTITION BY hub, visit_id ORDER BY qtr DESC, line_no DESC) = 1
),
apr AS (SELECT hub, visit_id, count(*) AS n, max(soi) AS max_soi FROM apr_cases GROUP BY ALL),
ms AS (SELECT hub, visit_id, count(*) AS n FROM ms_cases GROUP BY ALL)
SELECT
    hub, visit_id, n_lines, coalesce(apr.n, 0) AS n_apr_cases, coalesce(ms.n, 0) AS n_ms_cases, max_soi,
    qtr AS last_qtr, coder_id, coalesce(lead_facility, '0') AS lead_facility
FROM latest
LEFT JOIN apr USING (hub, visit_id)
LEFT JOIN ms USING (hub, visit_id)
LEFT JOIN (SELECT qtr, coder_id, lead_facility FROM coder_lead_facility) USING (qtr, coder_id)
