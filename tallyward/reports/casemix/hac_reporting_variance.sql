-- The conditions each coder reported against the number that the company's rate predicts.
-- uses: coder_hac_rates
WITH coders AS (
    SELECT qtr, coder_id, no_hac + hac_no_drg + hac_drg AS visits, hac_no_drg + hac_drg AS observed
    FROM coder_hac_rates
    WHERE visits > 0
)
SELECT
    *,
    sum(observed) OVER (PARTITION BY qtr) / sum(visits) OVER (PARTITION BY qtr) AS company_rate,
    visits * company_rate AS expected,
    observed / nullif(expected, 0) AS observed_to_expected,
    bool_and(observed = 0) OVER (PARTITION BY coder_id) AS never_reports,
    visits <= 99 AS low_volume
FROM coders
