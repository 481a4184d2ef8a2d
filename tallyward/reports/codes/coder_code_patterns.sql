-- How much of each coder's diagnosis coding is unspecified, chronic or complication codes.
-- uses: diagnosis_pattern_lines
SELECT
    qtr, coder_id, pattern,
    count(DISTINCT code) FILTER (belongs) AS n_codes,
    sum(if(belongs, suggested, 0))::BIGINT AS suggested,
    sum(if(belongs, accepted, 0))::BIGINT AS accepted,
    sum(if(belongs, coded, 0))::BIGINT AS coded,
    sum(accepted) FILTER (belongs) / nullif(sum(suggested) FILTER (belongs), 0) AS precision_rate,
    sum(accepted) FILTER (belongs) / nullif(sum(coded) FILTER (belongs), 0) AS recall_rate,
    sum(if(belongs, coded, 0)) / nullif(sum(coded), 0) AS coded_share
FROM diagnosis_pattern_lines
WHERE by_coder
GROUP BY qtr, coder_id, pattern
