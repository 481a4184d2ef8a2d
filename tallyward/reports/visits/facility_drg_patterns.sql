-- Each facility's cases per APR and MS DRG, with their share, mean weight and mean stay.
-- uses: visit_drgs, visit_lines, visit_facility
SELECT
    qtr, hub, facility, grouper, drg,
    count(*) AS n_cases,
    count(*) / sum(count(*)) OVER (PARTITION BY qtr, hub, facility, grouper) AS case_share,
    avg(wgt) AS mean_wgt,
    avg(los) AS mean_los
FROM visit_drgs
JOIN visit_lines USING (qtr, hub, line_no)
JOIN visit_facility USING (qtr, hub, line_no)
WHERE grouper IN ('APRDRG', 'MSDRG')
GROUP BY qtr, hub, facility, grouper, drg
