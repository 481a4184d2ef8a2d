-- Each line's distance from the goal beside facility and file statistics, without the lowest tenth by volume.
-- uses: printed_precision_lines, precision_file_cuts
SELECT
    qtr, hub, ip_op, dx_px, line_no, coder_id, facility, precision_pct, recall_pct,
    precision_pct - 75 AS precision_from_goal,
    recall_pct - 75 AS recall_from_goal,
    avg(precision_pct) OVER by_facility AS precision_mean_fac,
    max(precision_pct) OVER by_facility AS precision_max_fac,
    stddev_samp(precision_pct) OVER by_facility AS precision_sd_fac,
    avg(recall_pct) OVER by_facility AS recall_mean_fac,
    max(recall_pct) OVER by_facility AS recall_max_fac,
    stddev_samp(recall_pct) OVER by_facility AS recall_sd_fac,
    avg(precision_pct) OVER by_file AS precision_mean_hub,
    max(precision_pct) OVER by_file AS precision_max_hub,
    stddev_samp(precision_pct) OVER by_file AS precision_sd_hub,
    avg(recall_pct) OVER by_file AS recall_mean_hub,
    max(recall_pct) OVER by_file AS recall_max_hub,
    stddev_samp(recall_pct) OVER by_file AS recall_sd_hub
FROM printed_precision_lines
JOIN precision_file_cuts USING (qtr, hub, ip_op, dx_px)
WHERE suggested > suggested_p10
WINDOW by_facility AS (PARTITION BY qtr, hub, ip_op, dx_px, facility), by_file AS (PARTITION BY qtr, hub, ip_op, dx_px)
