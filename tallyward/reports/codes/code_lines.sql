-- The lines of the code extracts that name a final diagnosis or procedure.
SELECT
    qtr,
    hub,
    CASE WHEN contains(report, '_ip') THEN 'Ip' ELSE 'Op' END AS ip_op,
    ends_with(report, '_cdr') AS by_coder,
    line_no,
    coalesce(regexp_split_to_array(coder, '[()]')[2], '0') AS coder_id,
    coalesce(facility, '0') AS facility,
    regexp_replace(regexp_replace(string_split(dx_proc, ':')[1], 'ICD Px', 'Px'), 'HCPCS Px', 'CPT') AS dx_px,
    regexp_replace(string_split(string_split(dx_proc, ':')[2], '-')[1], ' ', '') AS code,
    all_suggested,
    coalesce(all_suggested, 0) AS suggested,
    coalesce(accepted, 0) AS accepted,
    coalesce(all_coded, 0) AS coded,
    coalesce(pct_precision, 0) AS precision_pct,
    coalesce(pct_recall, 0) AS recall_pct
FROM code_extract
WHERE dx_proc <> '---' AND string_split(dx_proc, ':')[1] <> 'Admit Dx'
