-- Each sheet line's codes by family of entry method.
-- uses: entry_method_counts
SELECT
    qtr, hub, report, line_no, owner,
    sum(if(regexp_matches(method, '[Cc][Aa][Cc]'), n_codes, 0))::BIGINT AS n_cac,
    sum(if(regexp_matches(method, '[Cc][Dd][Ii]'), n_codes, 0))::BIGINT AS n_cdi,
    sum(if(regexp_matches(method, '[Mm][Aa][Nn]'), n_codes, 0))::BIGINT AS n_man,
    sum(if(regexp_matches(method, '[Oo][Tt][Hh]'), n_codes, 0))::BIGINT AS n_oth,
    sum(if(method = 'MAN.CRS.S', n_codes, 0))::BIGINT AS man_crs_s,
    sum(if(method = 'MAN.Drct.Code.S', n_codes, 0))::BIGINT AS man_drct_code_s
FROM entry_method_counts
GROUP BY qtr, hub, report, line_no, owner
