-- Every coder line of the precision extracts, with the percentages as printed.
SELECT
    qtr,
    hub,
    CASE WHEN contains(report, '_ip') THEN 'Ip' ELSE 'Op' END AS ip_op,
    CASE WHEN contains(report, '_dx') THEN 'Dx' ELSE 'Px' END AS dx_px,
    line_no,
    coalesce(regexp_split_to_array(coder, '[()]')[2], '0') AS coder_id,
    coalesce(regexp_replace(facility, '---', 'Total'), '0') AS facility,
    coalesce(all_suggested, 0) AS suggested,
    coalesce(accepted, 0) AS accepted,
    coalesce(all_coded, 0) AS coded,
    coalesce(pct_precision, 0) AS precision_pct,
    coalesce(pct_recall, 0) AS recall_pct
FROM precision_extract
WHERE coder <> 'Grand Totals'
