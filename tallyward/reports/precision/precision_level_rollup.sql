-- Counts and rates per facility, hub, size class, region and company.
-- uses: precision_lines
WITH levelled AS (
    SELECT
        l.*,
        unnest(['facility', 'hub', 'size_class', 'fac_group', 'all']) AS level,
        unnest([l.facility, l.hub::VARCHAR, f.size_class, f.fac_group, 'all']) AS level_value
    FROM precision_lines l
    LEFT JOIN facilities f ON f.facility = l.facility
    WHERE l.facility <> 'Total'
)
SELECT
    qtr, ip_op, dx_px, level, level_value,
    count(DISTINCT coder_id) AS n_coders,
    sum(suggested)::BIGINT AS suggested,
    sum(accepted)::BIGINT AS accepted,
    sum(coded)::BIGINT AS coded,
    sum(accepted) / nullif(sum(suggested), 0) AS precision_rate,
    sum(accepted) / nullif(sum(coded), 0) AS recall_rate
FROM levelled
GROUP BY qtr, ip_op, dx_px, level, level_value
