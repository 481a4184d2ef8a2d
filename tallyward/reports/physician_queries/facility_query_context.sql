-- Each facility's query rate, alone and with its documentation team's queries, beside its severity and precision.
-- uses: facility_query_rate, apr_cases, visit_facility, precision_lines, entry_method_families
WITH severities AS (
    SELECT qtr, facility, avg(soi_rom_sum) AS mean_severity
    FROM apr_cases
    JOIN visit_facility USING (qtr, hub, line_no)
    WHERE scored
    GROUP BY qtr, facility
),
diagnoses AS (
    SELECT qtr, facility, sum(accepted) / nullif(sum(suggested), 0) AS precision_rate
    FROM precision_lines
    WHERE ip_op = 'Ip' AND dx_px = 'Dx' AND facility <> 'Total'
    GROUP BY qtr, facility
),
entries AS (
    SELECT qtr, owner AS facility, sum(n_cdi) AS by_team, sum(n_cac + n_cdi + n_man) AS entered
    FROM entry_method_families
    WHERE report = 'CAC007_ip_dx_fac'
    GROUP BY qtr, owner
),
teams AS (
    SELECT qtr, facility, count(*) AS n_team
    FROM team_queries
    WHERE visit_id IS NOT NULL AND provider_response <> 'Withdrawn/Not Applicable'
    GROUP BY qtr, facility
)
SELECT
    qtr, facility, n_accounts, n_queries, query_rate, mean_severity, precision_rate,
    coalesce(n_team, 0) AS n_team_queries,
    (n_queries + n_team_queries) / n_accounts AS combined_rate,
    by_team / nullif(entered, 0) AS cdi_share,
    CASE
        WHEN n_queries > 0 AND query_rate >= sum(n_queries) OVER company / sum(n_accounts) OVER company THEN 'queries'
        WHEN n_team > 0 AND combined_rate >= sum(n_queries + n_team_queries) OVER company / sum(n_accounts) OVER company
            THEN 'covered_by_cdi'
        ELSE 'rarely_queries'
    END AS reading
FROM facility_query_rate
LEFT JOIN severities USING (qtr, facility)
LEFT JOIN diagnoses USING (qtr, facility)
LEFT JOIN entries USING (qtr, facility)
LEFT JOIN teams USING (qtr, facility)
WINDOW company AS (PARTITION BY qtr)
