-- Facility names, codes and APR DRG/severity pairs in use that the lookup tables lack.
-- uses: apr_cases
WITH named AS (
    SELECT qtr, facility FROM precision_extract
    UNION ALL SELECT qtr, facility FROM code_extract
    UNION ALL SELECT qtr, facility FROM query_listing
),
coded AS (
    SELECT qtr, regexp_replace(string_split(string_split(dx_proc, ':')[2], '-')[1], ' ', '') AS code FROM code_extract
),
gaps AS (
    SELECT 'facility' AS kind, facility AS missing_value, qtr
    FROM named ANTI JOIN facilities USING (facility)
    WHERE facility <> '---'
    UNION ALL
    SELECT 'code', code, qtr FROM coded ANTI JOIN code_book USING (code)
    UNION ALL
    SELECT 'apr_drg', drg || '/' || soi, qtr
    FROM apr_cases ANTI JOIN (SELECT * FROM drg_weights WHERE grouper = 'APRDRG') USING (drg, soi)
)
SELECT kind, missing_value, count(*) AS n_lines, min(qtr) AS first_qtr, max(qtr) AS last_qtr
FROM gaps
WHERE missing_value IS NOT NULL
GROUP BY kind, missing_value
