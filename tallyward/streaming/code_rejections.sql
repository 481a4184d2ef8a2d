-- Accepted and refused suggestions per code once the whole listing has arrived.
-- uses: suggested_code_accounts
SELECT
    qtr, hub, dx_px, code,
    count(*) AS n_suggestions,
    count(*) FILTER (code_action = 'Accepted') AS n_accepted,
    count(*) FILTER (code_action <> 'Accepted') AS n_refused,
    n_accepted / n_suggestions AS accept_rate
FROM suggested_code_accounts
GROUP BY qtr, hub, dx_px, code
