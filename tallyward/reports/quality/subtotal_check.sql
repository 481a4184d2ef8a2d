-- Coders whose total lines differ from the sum of their facility lines.
-- uses: precision_lines
SELECT
    qtr, hub, ip_op, dx_px, coder_id,
    count(*) FILTER (facility = 'Total') AS n_total_lines,
    count(*) FILTER (facility <> 'Total') AS n_detail_lines,
    sum(if(facility = 'Total', -suggested, suggested))::BIGINT AS suggested_gap,
    sum(if(facility = 'Total', -accepted, accepted))::BIGINT AS accepted_gap,
    sum(if(facility = 'Total', -coded, coded))::BIGINT AS coded_gap
FROM precision_lines
GROUP BY qtr, hub, ip_op, dx_px, coder_id
HAVING n_total_lines = 0 OR n_detail_lines = 0 OR suggested_gap <> 0 OR accepted_gap <> 0 OR coded_gap <> 0
