-- Refused suggestions whose coder and code are among the hub's most suggested.
-- uses: suggested_code_accounts, top_coder_codes
SELECT DISTINCT qtr, hub, code_class, coder_id, line_no, visit_id, disch_date, code, code_action
FROM suggested_code_accounts
JOIN top_coder_codes USING (qtr, hub, coder_id, code)
WHERE code_action <> 'Accepted' AND ranked_by = 'suggested'
