-- Every MS result with its weight and expected stays.
-- uses: visit_drgs, visit_lines
SELECT qtr, hub, line_no, slot, visit_id, coder_id, drg, los, wgt, alos, glos
FROM visit_drgs
JOIN visit_lines USING (qtr, hub, line_no, visit_id)
WHERE grouper = 'MSDRG'
