-- Inpatient coder lines for complication codes and for other diagnoses.
-- uses: coder_code_detail
SELECT *, CASE WHEN is_ccmcc THEN 'ccmcc' ELSE 'other_dx' END AS code_class
FROM coder_code_detail
WHERE ip_op = 'Ip' AND code IS NOT NULL AND (is_ccmcc OR dx_px = 'Dx')
