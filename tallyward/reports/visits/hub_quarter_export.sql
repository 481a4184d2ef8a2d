-- The control totals of the visit export.
-- uses: visit_drg_wide
SELECT
    qtr, hub,
    count(*) AS n_rows,
    count(DISTINCT coder_id) AS n_coders,
    count(apr_drg) AS n_with_apr,
    count(ms_drg) AS n_with_ms,
    coalesce(sum(los), 0)::BIGINT AS total_los
FROM visit_drg_wide
GROUP BY qtr, hub
