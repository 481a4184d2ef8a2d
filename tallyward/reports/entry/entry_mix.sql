-- Each sheet line's codes as shares of its coder's or facility's total over all hubs.
-- uses: entry_method_families
WITH owned AS (
    SELECT
        *,
        ends_with(report, '_cdr') AS by_coder,
        if(by_coder, coalesce(regexp_split_to_array(owner, '[()]')[2], '0'), owner) AS party
    FROM entry_method_families
)
SELECT
    by_coder,
    qtr,
    hub,
    CASE WHEN contains(report, '_ip') THEN 'Ip' ELSE 'Op' END AS ip_op,
    CASE WHEN contains(report, '_dx') THEN 'Dx' ELSE 'Px' END AS dx_px,
    line_no,
    party,
    (sum(n_cac + n_cdi + n_man) OVER (PARTITION BY qtr, report, party))::BIGINT AS total_codes,
    n_man, man_crs_s, man_drct_code_s,
    n_cac / nullif(total_codes, 0) AS cac_share,
    n_cdi / nullif(total_codes, 0) AS cdi_share,
    n_man / nullif(total_codes, 0) AS man_share,
    cac_share + cdi_share AS cac_cdi_share,
    (man_crs_s + man_drct_code_s) / nullif(n_man, 0) AS man_auto_share
FROM owned
