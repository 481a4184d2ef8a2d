-- Company-wide counts and rates per clinical category.
-- uses: code_lines
SELECT
    qtr, ip_op, coalesce(category, '0') AS category,
    count(DISTINCT code) AS n_codes,
    sum(suggested)::BIGINT AS suggested,
    sum(accepted)::BIGINT AS accepted,
    sum(coded)::BIGINT AS coded,
    sum(accepted) / nullif(sum(suggested), 0) AS precision_rate,
    sum(accepted) / nullif(sum(coded), 0) AS recall_rate
FROM code_lines
LEFT JOIN code_book USING (code)
WHERE NOT by_coder
GROUP BY ALL
