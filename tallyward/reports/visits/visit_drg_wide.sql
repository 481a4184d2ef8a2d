-- Each visit line with its APR and MS results side by side; the primary slot wins.
-- uses: visit_lines, apr_cases, ms_cases
WITH apr AS (SELECT * FROM apr_cases QUALIFY slot = min(slot) OVER (PARTITION BY qtr, hub, line_no)),
ms AS (SELECT * FROM ms_cases QUALIFY slot = min(slot) OVER (PARTITION BY qtr, hub, line_no))
SELECT
    qtr, hub, line_no, v.visit_id, v.coder_id, ip_op, dx, px, disch_date, v.los,
    apr.drg AS apr_drg, soi, rom, apr.wgt AS apr_wgt, apr.alos AS apr_alos, apr.glos AS apr_glos,
    ms.drg AS ms_drg, ms.wgt AS ms_wgt, ms.alos AS ms_alos, ms.glos AS ms_glos
FROM visit_lines v
LEFT JOIN apr USING (qtr, hub, line_no)
LEFT JOIN ms USING (qtr, hub, line_no)
