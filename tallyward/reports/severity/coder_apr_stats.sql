-- Severity means, slugging and weight above replacement on one line per coder.
-- uses: coder_severity_means, coder_severity_slugging, coder_war
SELECT *
FROM coder_severity_means
JOIN coder_severity_slugging USING (qtr, coder_id, n_cases)
JOIN coder_war USING (qtr, coder_id, n_cases)
