-- Each facility's trimmed inpatient precision and recall on a hub beside its entry methods.
-- uses: facility_goal_distance, inpatient_entry_percents
WITH rates AS (
    SELECT qtr, hub, facility, precision_pct, recall_pct FROM facility_goal_distance WHERE ip_op = 'Ip' AND dx_px = 'Dx'
),
methods AS (SELECT * EXCLUDE by_coder RENAME (party AS facility) FROM inpatient_entry_percents WHERE NOT by_coder)
SELECT * FROM rates FULL JOIN methods USING (qtr, hub, facility)
