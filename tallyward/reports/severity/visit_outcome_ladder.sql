-- Every APR case graded by its severity and by whether the stay exceeded the expected one.
-- uses: apr_cases
SELECT
    qtr, hub, line_no, slot, visit_id, coder_id, soi,
    los > glos AS long_stay,
    CASE
        WHEN soi = 1 AND long_stay THEN 'out'
        WHEN soi = 1 AND NOT long_stay OR soi = 2 AND long_stay THEN 'single'
        WHEN soi = 2 AND NOT long_stay OR soi = 3 AND long_stay THEN 'double'
        WHEN soi = 3 AND NOT long_stay THEN 'triple'
        WHEN soi = 4 THEN 'home_run'
    END AS outcome,
    coalesce(outcome IN ('double', 'triple', 'home_run'), false) AS is_run
FROM apr_cases
