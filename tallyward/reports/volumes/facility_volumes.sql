-- Each facility's accounts, inpatient accounts and patient days, and its share of all accounts.
-- uses: visit_lines, visit_facility
WITH accounts AS (
    SELECT
        qtr, coalesce(facility, '0') AS facility, coalesce(fac_group, '0') AS fac_group, hub, visit_id,
        bool_or(ip_op = 'Ip') AS is_inpatient,
        max(coalesce(los, 0)) FILTER (ip_op = 'Ip') AS stay
    FROM visit_lines
    JOIN visit_facility USING (qtr, hub, line_no, visit_id)
    GROUP BY ALL
)
SELECT
    qtr, facility, fac_group,
    count(*) AS n_accounts,
    count(*) FILTER (is_inpatient) AS n_inpatient_accounts,
    coalesce(sum(stay), 0)::BIGINT AS patient_days,
    count(*) / sum(count(*)) OVER (PARTITION BY qtr) AS account_share
FROM accounts
GROUP BY qtr, facility, fac_group
