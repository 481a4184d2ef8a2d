-- Every coder line of the precision extracts, with the printed rates as fractions.
-- uses: printed_precision_lines
SELECT * EXCLUDE (precision_pct, recall_pct), precision_pct / 100 AS precision_rate, recall_pct / 100 AS recall_rate
FROM printed_precision_lines
