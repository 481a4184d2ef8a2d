-- The primary and secondary DRG of each visit line as one long table.
WITH slots AS (
    SELECT
        qtr, hub, line_no, 'primary' AS slot, visit_id,
        coalesce(pri_drg, '0') AS label,
        coalesce(regexp_split_to_array(pri_drg, '[()]')[2], '0') AS grouper_text,
        coalesce(pri_wgt, '0') AS wgt,
        coalesce(pri_soi_rom, '0') AS soi_rom,
        coalesce(pri_alos, '0') AS alos,
        coalesce(pri_glos, '0') AS glos
    FROM visit_listing
    UNION ALL
    SELECT
        qtr, hub, line_no, 'secondary', visit_id,
        sec_drg, regexp_split_to_array(sec_drg, '[()]')[2], sec_wgt, sec_soi_rom, sec_alos, sec_glos
    FROM visit_listing
    WHERE sec_drg IS NOT NULL
        AND [sec_drg, sec_wgt, sec_soi_rom, sec_alos, sec_glos]
            IS DISTINCT FROM [pri_drg, pri_wgt, pri_soi_rom, pri_alos, pri_glos]
)
SELECT
    qtr, hub, line_no, slot, visit_id,
    try_cast(regexp_extract(label, '^ *([0-9]{1,9}) *([-()]|$)', 1) AS INTEGER) AS drg,
    grouper_text,
    CASE
        WHEN regexp_matches(grouper_text, 'ECMO|APR') THEN 'APRDRG'
        WHEN regexp_matches(grouper_text, 'Medicare|MS|[Tt][Rr][Ii]') THEN 'MSDRG'
        ELSE grouper_text
    END AS grouper,
    try_cast(regexp_extract(wgt, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS wgt,
    soi_rom,
    try_cast(regexp_extract(alos, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS alos,
    try_cast(regexp_extract(glos, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS glos
FROM slots
WHERE visit_id IS NOT NULL
