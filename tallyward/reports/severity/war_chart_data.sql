-- Points, labels and mean lines of the weight-above-replacement chart.
-- uses: coder_war
SELECT
    qtr, coder_id, n_cases, war_med, war_surg, fac_group,
    coder_id || '  accts: ' || n_cases AS label,
    avg(war_med) OVER () AS med_line,
    avg(war_surg) OVER () AS surg_line
FROM coder_war
WHERE n_cases > 99
