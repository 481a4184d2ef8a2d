-- Each coder's minutes per patient day against their region's for the same DRGs.
-- uses: coder_normalised_productivity, visit_drg_wide
WITH cases AS (
    SELECT
        qtr, coder_id, fac_group, minutes_per_day, los,
        sum(minutes_per_day * los) OVER peers / sum(los) OVER peers AS benchmark
    FROM coder_normalised_productivity
    JOIN visit_drg_wide USING (qtr, coder_id)
    WHERE minutes_per_day IS NOT NULL AND ip_op = 'Ip' AND apr_drg IS NOT NULL AND los > 0
    WINDOW peers AS (PARTITION BY qtr, fac_group, apr_drg)
)
SELECT
    qtr, coder_id, fac_group,
    count(*) AS n_cases,
    minutes_per_day,
    sum(benchmark * los) / sum(los) AS expected_minutes_per_day,
    minutes_per_day / nullif(expected_minutes_per_day, 0) AS pace_ratio,
    count(*) FILTER (minutes_per_day - benchmark <= abs(benchmark) * 1e-9) AS stolen_bases,
    count(*) FILTER (minutes_per_day - benchmark > abs(benchmark) * 1e-9) AS caught_stealing
FROM cases
GROUP BY qtr, coder_id, fac_group, minutes_per_day
