-- Every diagnosis line once per pattern, marked if its code belongs to that pattern.
-- uses: code_lines
SELECT
    code_lines.*,
    unnest(['unspecified', 'chronic', 'ccmcc']) AS pattern,
    unnest([is_unspecified, is_chronic, is_ccmcc]) = 'TRUE' AS belongs
FROM code_lines
LEFT JOIN code_book USING (code)
WHERE dx_px = 'Dx' AND all_suggested >= 0
