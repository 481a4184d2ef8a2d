-- Every coder-and-code line with the code's description and complication flag and the coder's lead facility.
-- uses: code_lines, coder_lead_facility
SELECT
    qtr, hub, ip_op, line_no, coder_id, dx_px, code,
    coalesce(description, '0') AS description,
    coalesce(is_ccmcc = 'TRUE', false) AS is_ccmcc,
    coalesce(lead_facility, '0') AS lead_facility,
    suggested, accepted, coded, precision_pct, recall_pct
FROM code_lines
LEFT JOIN code_book USING (code)
LEFT JOIN coder_lead_facility USING (qtr, coder_id)
WHERE by_coder AND all_suggested >= 0
