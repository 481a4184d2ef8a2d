-- Each facility's distance from the goal and the range among its coders, without the lowest tenth by volume.
-- uses: printed_precision_lines, precision_file_cuts
SELECT
    qtr, hub, ip_op, dx_px, facility,
    sum(l.suggested)::BIGINT AS suggested,
    sum(l.accepted)::BIGINT AS accepted,
    sum(l.coded)::BIGINT AS coded,
    round(10000 * sum(l.accepted) / nullif(sum(l.suggested), 0)) / 100 AS precision_pct,
    round(10000 * sum(l.accepted) / nullif(sum(l.coded), 0)) / 100 AS recall_pct,
    round(10000 * sum(l.accepted) / nullif(sum(l.suggested), 0)) / 100 - 75 AS precision_from_goal,
    round(10000 * sum(l.accepted) / nullif(sum(l.coded), 0)) / 100 - 75 AS recall_from_goal,
    min(l.precision_pct) AS precision_min,
    max(l.precision_pct) AS precision_max,
    stddev_samp(l.precision_pct) AS precision_sd,
    min(l.recall_pct) AS recall_min,
    max(l.recall_pct) AS recall_max,
    stddev_samp(l.recall_pct) AS recall_sd
FROM printed_precision_lines l
JOIN precision_file_cuts USING (qtr, hub, ip_op, dx_px)
WHERE facility <> 'Total' AND l.accepted > accepted_p10
GROUP BY qtr, hub, ip_op, dx_px, facility
