-- Each coder's inpatient precision, entry methods and pace on a hub, checked against the goals.
-- uses: precision_lines, inpatient_entry_percents, coder_productivity
WITH rates AS (
    SELECT
        qtr, hub, coder_id,
        round(10000 * sum(accepted) / nullif(sum(suggested), 0)) / 100 AS precision_pct,
        round(10000 * sum(accepted) / nullif(sum(coded), 0)) / 100 AS recall_pct
    FROM precision_lines
    WHERE ip_op = 'Ip' AND dx_px = 'Dx' AND facility = 'Total'
    GROUP BY qtr, hub, coder_id
),
methods AS (SELECT * EXCLUDE by_coder RENAME (party AS coder_id) FROM inpatient_entry_percents WHERE by_coder),
paces AS (
    SELECT qtr, hub, coder_id, sum(total_minutes) / nullif(sum(total_visits), 0) AS minutes_per_visit
    FROM coder_productivity
    WHERE ip_op = 'Ip' AND total_visits IS NOT NULL AND total_minutes IS NOT NULL
    GROUP BY qtr, hub, coder_id
)
SELECT
    *,
    avg(minutes_per_visit) OVER (PARTITION BY qtr, hub) AS hub_minutes,
    coalesce(precision_pct >= 75 AND recall_pct >= 75, false) AS meets_precision_goal,
    coalesce(man_pct < 25 AND man_auto_pct < 25, false) AS meets_manual_goal
FROM (SELECT * FROM rates FULL JOIN methods USING (qtr, hub, coder_id))
LEFT JOIN paces USING (qtr, hub, coder_id)
