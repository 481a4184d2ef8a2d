-- Every grouper name in use, and how it is classed.
-- uses: visit_drgs, coder_case_mix_by_class
WITH mentions AS (
    SELECT 'visit_listing' AS extract_table, qtr, grouper_text, grouper FROM visit_drgs
    UNION ALL
    SELECT 'casemix_extract', qtr, printed.grouper, classed.grouper
    FROM casemix_extract printed
    JOIN coder_case_mix_by_class classed USING (qtr, hub, line_no)
)
SELECT
    extract_table,
    grouper_text,
    max(grouper) FILTER (grouper IN ('APRDRG', 'MSDRG')) AS grouper,
    count(*) AS n_lines,
    min(qtr) AS first_qtr,
    max(qtr) AS last_qtr
FROM mentions
WHERE grouper_text NOT IN ('0', '---')
GROUP BY extract_table, grouper_text
