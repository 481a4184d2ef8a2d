-- Per precision file, the whole-number volume at or just below each trimming percentile. No volume of the same
-- column lies between it and the interpolated percentile, so both keep the same lines.
-- uses: printed_precision_lines
SELECT
    qtr, hub, ip_op, dx_px,
    list_sort(list(suggested))[(count(*) - 1) // 10 + 1] AS suggested_p10,
    list_sort(list(accepted))[(count(*) - 1) // 10 + 1] AS accepted_p10
FROM printed_precision_lines
GROUP BY qtr, hub, ip_op, dx_px
