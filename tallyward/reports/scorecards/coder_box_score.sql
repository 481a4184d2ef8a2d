-- Batting, base running and fielding of every coder with graded cases.
-- uses: visit_outcome_ladder, coder_normalised_productivity, entry_method_counts
WITH batting AS (
    SELECT
        qtr, coder_id,
        count(*) AS at_bats,
        count(*) FILTER (outcome <> 'out') AS hits,
        count(*) FILTER (is_run) AS runs,
        avg(list_position(['out', 'single', 'double', 'triple', 'home_run'], outcome) - 1) AS bases_per_case
    FROM visit_outcome_ladder
    WHERE outcome IS NOT NULL
    GROUP BY qtr, coder_id
),
running AS (
    SELECT
        qtr, coder_id, minutes_per_day, group_minutes_per_day,
        round(minutes_per_day - group_minutes_per_day, 9) <= 0 AS stolen_base
    FROM coder_normalised_productivity
),
fielding AS (
    SELECT
        qtr,
        coalesce(regexp_split_to_array(owner, '[()]')[2], '0') AS coder_id,
        sum(if(contains(method, 'Evi'), n_codes, 0)) / nullif(sum(n_codes), 0) AS evidence_share,
        evidence_share >= 0.75 AS putout
    FROM entry_method_counts
    WHERE report IN ('CAC007_ip_dx_cdr', 'CAC007_ip_px_cdr')
    GROUP BY qtr, coder_id
)
SELECT * FROM batting LEFT JOIN running USING (qtr, coder_id) LEFT JOIN fielding USING (qtr, coder_id)
