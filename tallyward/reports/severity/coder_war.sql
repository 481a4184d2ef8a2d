-- Each coder's mean weight above replacement on medical and surgical cases, against the mean coder.
-- uses: apr_cases, coder_lead_facility
WITH kinds AS (
    SELECT qtr, coder_id, med_proc, count(*) AS n, if(bool_or(war IS NULL), 0, avg(war)) AS mean_war
    FROM apr_cases
    WHERE scored
    GROUP BY qtr, coder_id, med_proc
),
coders AS (
    SELECT
        qtr, coder_id,
        sum(n)::BIGINT AS n_cases,
        sum(if(med_proc = 'M', mean_war, 0)) AS war_med,
        sum(if(med_proc = 'P', mean_war, 0)) AS war_surg
    FROM kinds
    GROUP BY qtr, coder_id
)
SELECT
    qtr, coder_id, n_cases, war_med, war_surg,
    (round(war_med - avg(war_med) OVER (PARTITION BY qtr), 12) > 0)::INTEGER
        + (round(war_surg - avg(war_surg) OVER (PARTITION BY qtr), 12) > 0)::INTEGER AS quadrant,
    coalesce(lead_facility, '0') AS lead_facility,
    coalesce(lead_share, 0) AS lead_share,
    coalesce(COLUMNS('^(fac|fac_group|size_class)$'), '0')
FROM coders
LEFT JOIN coder_lead_facility USING (qtr, coder_id)
