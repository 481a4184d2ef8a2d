-- The facility of each coder's largest line in a quarter.
-- uses: precision_lines
SELECT
    l.qtr,
    l.coder_id,
    l.facility AS lead_facility,
    coalesce(l.coded / nullif(sum(l.coded) OVER (PARTITION BY l.qtr, l.coder_id), 0), 0) AS lead_share,
    coalesce(f.fac, '0') AS fac,
    coalesce(f.fac_group, '0') AS fac_group,
    coalesce(f.size_class, '0') AS size_class
FROM precision_lines l
LEFT JOIN facilities f ON f.facility = l.facility
WHERE l.facility <> 'Total'
QUALIFY row_number() OVER (PARTITION BY l.qtr, l.coder_id ORDER BY l.coded DESC, l.facility) = 1
