-- Each visit's last line of its latest quarter.
SELECT
    hub, visit_id, qtr, line_no, disch_date, los, pri_drg, pri_soi_rom, sec_drg, sec_soi_rom,
    count(*) OVER (PARTITION BY hub, visit_id) AS n_versions
FROM visit_listing
WHERE visit_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hub, visit_id ORDER BY qtr DESC, line_no DESC) = 1
