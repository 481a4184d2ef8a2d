-- Every suggestion of the codes that are seldom accepted on their hub.
-- uses: suggested_code_accounts, hub_code_precision
SELECT qtr, hub, line_no, visit_id, coder_id, dx_px, code, disch_date, code_action
FROM suggested_code_accounts
SEMI JOIN (SELECT * FROM hub_code_precision WHERE accepted * 100 <= suggested * 55) USING (qtr, hub, code)
