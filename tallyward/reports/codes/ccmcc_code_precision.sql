-- Hub-wide counts and rates of the inpatient codes that count as complications.
-- uses: hub_code_precision
SELECT qtr, hub, line_no, ip_op, facility, dx_px, code, suggested, accepted, coded, precision_rate, recall_rate
FROM hub_code_precision
WHERE ip_op = 'Ip' AND code IN (SELECT code FROM code_book WHERE is_ccmcc = 'TRUE')
