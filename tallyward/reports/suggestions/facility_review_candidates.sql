-- Refused suggestions whose code and coder's lead facility are among the hub's most suggested diagnoses.
-- uses: suggested_code_accounts, coder_lead_facility, top_facility_codes
WITH placed AS (
    SELECT *, coalesce(lead_facility, '0') AS facility
    FROM suggested_code_accounts
    LEFT JOIN coder_lead_facility USING (qtr, coder_id)
)
SELECT qtr, hub, facility, line_no, visit_id, coder_id, disch_date, code, code_action
FROM placed
JOIN top_facility_codes USING (qtr, hub, facility, code)
WHERE code_action <> 'Accepted' AND code_class = 'other_dx' AND ranked_by = 'suggested'
