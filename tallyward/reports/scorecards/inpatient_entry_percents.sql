-- The entry methods of inpatient diagnoses per hub and coder or facility, as rounded percentages.
-- uses: entry_method_families
SELECT
    qtr,
    hub,
    ends_with(report, '_cdr') AS by_coder,
    if(ends_with(report, '_cdr'), coalesce(regexp_split_to_array(owner, '[()]')[2], '0'), owner) AS party,
    sum(n_cac + n_cdi + n_man + n_oth)::BIGINT AS total_codes,
    round(10000 * sum(n_cac) / nullif(total_codes, 0)) / 100 AS cac_pct,
    round(10000 * sum(n_cdi) / nullif(total_codes, 0)) / 100 AS cdi_pct,
    round(10000 * sum(n_man) / nullif(total_codes, 0)) / 100 AS man_pct,
    round(10000 * sum(n_oth) / nullif(total_codes, 0)) / 100 AS oth_pct,
    round(10000 * sum(man_crs_s + man_drct_code_s) / nullif(sum(n_man), 0)) / 100 AS man_auto_pct
FROM entry_method_families
WHERE starts_with(report, 'CAC007_ip_dx')
GROUP BY qtr, hub, by_coder, party
