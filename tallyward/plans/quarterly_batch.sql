-- The rows that each history holds once every complete quarter has been run, keeping those from 2018.1 on.
-- uses: extract_completeness, coder_precision_recall, coder_lead_facility, facility_precision_recall
-- uses: coder_query_volume, facility_query_volume, facility_code_precision, coder_code_rank, hub_code_precision
-- uses: ccmcc_code_precision, coder_entry_mix, facility_entry_mix, coder_hac_rates, coder_war
-- uses: coder_case_mix_by_class, coder_case_mix, coder_productivity
WITH accepted AS (SELECT DISTINCT qtr FROM extract_completeness WHERE quarter_complete),
retained AS (SELECT qtr FROM accepted QUALIFY qtr >= '2018.1' OR qtr = max(qtr) OVER ()),
report_rows AS (
    SELECT 'coder_precision_recall' AS history, qtr FROM coder_precision_recall
    UNION ALL SELECT 'coder_lead_facility', qtr FROM coder_lead_facility
    UNION ALL SELECT 'facility_precision_recall', qtr FROM facility_precision_recall
    UNION ALL SELECT 'coder_query_volume', qtr FROM coder_query_volume
    UNION ALL SELECT 'facility_query_volume', qtr FROM facility_query_volume
    UNION ALL SELECT 'facility_code_precision', qtr FROM facility_code_precision
    UNION ALL SELECT 'coder_code_rank', qtr FROM coder_code_rank
    UNION ALL SELECT 'hub_code_precision', qtr FROM hub_code_precision
    UNION ALL SELECT 'ccmcc_code_precision', qtr FROM ccmcc_code_precision
    UNION ALL SELECT 'coder_entry_mix', qtr FROM coder_entry_mix
    UNION ALL SELECT 'facility_entry_mix', qtr FROM facility_entry_mix
    UNION ALL SELECT 'coder_hac_rates', qtr FROM coder_hac_rates
    UNION ALL SELECT 'coder_war', qtr FROM coder_war
    UNION ALL SELECT 'coder_case_mix_by_class', qtr FROM coder_case_mix_by_class
    UNION ALL SELECT 'coder_case_mix', qtr FROM coder_case_mix
    UNION ALL SELECT 'coder_productivity', qtr FROM coder_productivity
)
SELECT history, qtr, count(*) AS n_rows FROM report_rows JOIN retained USING (qtr) GROUP BY history, qtr
