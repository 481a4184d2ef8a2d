-- Every APR result with severity, mortality risk and what the weight table says about it.
-- uses: visit_drgs, visit_lines
WITH results AS (
    SELECT
        *,
        try_cast(regexp_extract(string_split(soi_rom, '/')[1], '^ *([0-9]{1,9}) *$', 1) AS INTEGER) AS soi,
        try_cast(regexp_extract(string_split(soi_rom, '/')[2], '^ *([0-9]{1,9}) *$', 1) AS INTEGER) AS rom
    FROM visit_drgs
    JOIN visit_lines USING (qtr, hub, line_no, visit_id)
    WHERE grouper = 'APRDRG'
)
SELECT
    qtr, hub, line_no, slot, visit_id, coder_id, r.drg, r.soi, rom,
    r.soi + rom AS soi_rom_sum,
    los, wgt, alos, glos, mdc, med_proc, war,
    coalesce(med_proc, '') IN ('M', 'P') AND coalesce(mdc, '') NOT IN ('14', '15') AS scored
FROM results r
LEFT JOIN drg_weights w ON w.grouper = 'APRDRG' AND w.drg = r.drg AND w.soi = r.soi
