-- Each coder's mean MS weight with and without deliveries and newborns.
-- uses: ms_cases
WITH births AS (SELECT drg FROM drg_weights WHERE grouper = 'MSDRG' AND soi = 0 AND mdc IN ('14', '15'))
SELECT
    qtr, coder_id,
    count(*) AS n_cases,
    count(births.drg) AS n_birth_cases,
    avg(wgt) AS case_mix,
    avg(wgt) FILTER (births.drg IS NULL) AS case_mix_adjusted,
    case_mix_adjusted / case_mix AS adjustment_factor
FROM ms_cases
LEFT JOIN births ON births.drg = ms_cases.drg
WHERE wgt > 0
GROUP BY qtr, coder_id
