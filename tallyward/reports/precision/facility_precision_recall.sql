-- Facility and hub rates over all lines, and the spread among the big lines at five levels.
-- uses: precision_lines
WITH all_lines AS (
    SELECT
        l.*, f.fac, f.fac_group, f.size_class,
        (sum(suggested) OVER by_facility)::BIGINT AS facility_suggested,
        (sum(accepted) OVER by_facility)::BIGINT AS facility_accepted,
        (sum(coded) OVER by_facility)::BIGINT AS facility_coded,
        facility_accepted / nullif(facility_suggested, 0) AS precision_fac,
        facility_accepted / nullif(facility_coded, 0) AS recall_fac,
        sum(accepted) OVER by_hub / nullif(sum(suggested) OVER by_hub, 0) AS precision_hub,
        sum(accepted) OVER by_hub / nullif(sum(coded) OVER by_hub, 0) AS recall_hub
    FROM precision_lines l
    LEFT JOIN facilities f ON f.facility = l.facility
    WHERE l.facility <> 'Total'
    WINDOW
        by_facility AS (PARTITION BY qtr, ip_op, dx_px, l.facility),
        by_hub AS (PARTITION BY qtr, ip_op, dx_px, l.hub)
)
SELECT
    qtr, hub, facility, ip_op, dx_px, fac, fac_group, size_class,
    facility_suggested AS suggested,
    facility_accepted AS accepted,
    facility_coded AS coded,
    precision_fac, recall_fac, precision_hub, recall_hub,
    max(precision_rate) OVER by_facility AS precision_max_fac,
    stddev_samp(precision_rate) OVER by_facility AS precision_sd_fac,
    max(recall_rate) OVER by_facility AS recall_max_fac,
    stddev_samp(recall_rate) OVER by_facility AS recall_sd_fac,
    max(precision_rate) OVER by_hub AS precision_max_hub,
    stddev_samp(precision_rate) OVER by_hub AS precision_sd_hub,
    max(recall_rate) OVER by_hub AS recall_max_hub,
    stddev_samp(recall_rate) OVER by_hub AS recall_sd_hub,
    max(precision_rate) OVER by_size AS precision_max_size,
    stddev_samp(precision_rate) OVER by_size AS precision_sd_size,
    max(recall_rate) OVER by_size AS recall_max_size,
    stddev_samp(recall_rate) OVER by_size AS recall_sd_size,
    max(precision_rate) OVER by_region AS precision_max_grp,
    stddev_samp(precision_rate) OVER by_region AS precision_sd_grp,
    max(recall_rate) OVER by_region AS recall_max_grp,
    stddev_samp(recall_rate) OVER by_region AS recall_sd_grp,
    avg(precision_rate) OVER company AS precision_mean_all,
    if(bool_or(precision_fac IS NULL) OVER company, NULL, max(precision_fac) OVER company) AS precision_max_all,
    if(bool_or(precision_fac IS NULL) OVER company, NULL, stddev_samp(precision_fac) OVER company) AS precision_sd_all,
    if(bool_or(recall_fac IS NULL) OVER company, NULL, avg(recall_fac) OVER company) AS recall_mean_all,
    if(bool_or(recall_fac IS NULL) OVER company, NULL, max(recall_fac) OVER company) AS recall_max_all,
    if(bool_or(recall_fac IS NULL) OVER company, NULL, stddev_samp(recall_fac) OVER company) AS recall_sd_all
FROM all_lines
WHERE all_lines.suggested > 100
WINDOW
    by_facility AS (PARTITION BY qtr, ip_op, dx_px, facility),
    by_hub AS (PARTITION BY qtr, ip_op, dx_px, hub),
    by_size AS (PARTITION BY qtr, ip_op, dx_px, size_class),
    by_region AS (PARTITION BY qtr, ip_op, dx_px, fac_group),
    company AS (PARTITION BY qtr, ip_op, dx_px)
QUALIFY row_number() OVER (PARTITION BY qtr, hub, facility, ip_op, dx_px) = 1
