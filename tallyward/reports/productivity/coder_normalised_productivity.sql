-- Inpatient minutes per patient day, DRG weight and expected day, beside the region's minutes per day.
-- uses: coder_productivity, coder_lead_facility, visit_drg_wide
WITH spent AS (
    SELECT qtr, coder_id, sum(total_minutes) AS minutes
    FROM coder_productivity
    WHERE ip_op = 'Ip' AND total_minutes IS NOT NULL
    GROUP BY qtr, coder_id
),
stays AS (
    SELECT
        qtr, coder_id,
        coalesce(sum(los), 0)::BIGINT AS patient_days,
        coalesce(sum(apr_wgt), 0) AS total_weight,
        coalesce(sum(apr_alos), 0) AS expected_days
    FROM visit_drg_wide
    WHERE ip_op = 'Ip'
    GROUP BY qtr, coder_id
)
SELECT
    qtr, coder_id, coalesce(home.fac_group, '0') AS fac_group, minutes, patient_days, total_weight, expected_days,
    minutes / nullif(patient_days, 0) AS minutes_per_day,
    minutes / nullif(total_weight, 0) AS minutes_per_weight,
    minutes / nullif(expected_days, 0) AS minutes_per_expected_day,
    sum(minutes) OVER region / nullif(sum(patient_days) OVER region, 0) AS group_minutes_per_day
FROM spent
JOIN stays USING (qtr, coder_id)
LEFT JOIN coder_lead_facility home USING (qtr, coder_id)
WINDOW region AS (PARTITION BY qtr, coalesce(home.fac_group, '0'))
