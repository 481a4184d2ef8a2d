-- Visit lines that lack an APR or an MS result, with any grouper name that no rule recognises.
-- uses: visit_drgs
SELECT
    qtr, hub, line_no, visit_id,
    count(*) FILTER (grouper = 'APRDRG') > 0 AS has_apr,
    count(*) FILTER (grouper = 'MSDRG') > 0 AS has_ms,
    max(grouper_text) FILTER (slot = 'primary' AND grouper NOT IN ('APRDRG', 'MSDRG', '0')) AS unmapped_primary,
    max(grouper_text) FILTER (slot = 'secondary' AND grouper NOT IN ('APRDRG', 'MSDRG', '0')) AS unmapped_secondary
FROM visit_drgs
GROUP BY qtr, hub, line_no, visit_id
HAVING NOT (has_apr AND has_ms)
