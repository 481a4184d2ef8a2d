-- Graded cases per coder, facility and region and for the company.
-- uses: visit_outcome_ladder, visit_facility
WITH levelled AS (
    SELECT
        qtr, outcome, is_run,
        unnest(['coder', 'facility', 'fac_group', 'company']) AS level,
        unnest([coder_id, coalesce(facility, '0'), coalesce(fac_group, '0'), 'all']) AS level_value
    FROM visit_outcome_ladder
    JOIN visit_facility USING (qtr, hub, line_no)
    WHERE outcome IS NOT NULL
)
SELECT
    qtr, level, level_value,
    count(*) AS n_cases,
    count(*) FILTER (outcome = 'out') AS outs,
    count(*) FILTER (outcome = 'single') AS singles,
    count(*) FILTER (outcome = 'double') AS doubles,
    count(*) FILTER (outcome = 'triple') AS triples,
    count(*) FILTER (outcome = 'home_run') AS home_runs,
    count(*) FILTER (is_run) / count(*) AS run_rate
FROM levelled
GROUP BY qtr, level, level_value
