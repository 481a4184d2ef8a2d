-- Each coder's cases per MS DRG; visits without one count under a null DRG.
-- uses: visit_lines, ms_cases
SELECT qtr, coder_id, drg, count(*) AS n_cases
FROM visit_lines
LEFT JOIN ms_cases USING (qtr, hub, line_no, coder_id)
GROUP BY qtr, coder_id, drg
