-- Each coder's printed case mix over all financial classes.
-- uses: coder_case_mix_by_class
SELECT * EXCLUDE financial_class FROM coder_case_mix_by_class WHERE financial_class = '---'
