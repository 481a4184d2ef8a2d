-- Every report file with the number of other files that hold the same lines, and the first of them all.
-- uses: file_contents
SELECT
    qtr, hub, report,
    len(content) AS n_lines,
    count(*) OVER (PARTITION BY extract_table, content) - 1 AS n_twins,
    first(qtr) OVER twins AS first_qtr,
    first(hub) OVER twins AS first_hub,
    first(report) OVER twins AS first_report
FROM file_contents
WINDOW twins AS (PARTITION BY extract_table, content ORDER BY qtr, hub, report)
