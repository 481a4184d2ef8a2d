-- The facility whose longest prefix starts the visit's id or patient type on its hub.
-- uses: visit_lines
WITH rules AS (
    SELECT hub, id_field, unnest(id_prefixes) AS prefix, facility, fac, fac_group FROM facilities
)
SELECT
    v.qtr, v.hub, v.line_no, v.visit_id, r.facility,
    if(r.facility IS NULL, left(v.visit_id, 3), r.fac) AS fac,
    r.fac_group
FROM visit_lines v
LEFT JOIN rules r
    ON r.hub = v.hub
    AND r.prefix <> ''
    AND starts_with(CASE r.id_field WHEN 'visit_id' THEN v.visit_id WHEN 'ptype' THEN v.ptype END, r.prefix)
QUALIFY row_number() OVER (PARTITION BY v.qtr, v.hub, v.line_no ORDER BY length(r.prefix) DESC, r.facility) = 1
