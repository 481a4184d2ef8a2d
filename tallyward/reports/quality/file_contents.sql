-- Each report file's lines in a fixed order, without the columns that name the file or place the line.
WITH lines (extract_table, qtr, hub, report, line) AS (
    SELECT 'precision_extract', qtr, hub, report, to_json(t) FROM precision_extract AS t
    UNION ALL SELECT 'code_extract', qtr, hub, report, to_json(t) FROM code_extract AS t
    UNION ALL SELECT 'entry_sheets', qtr, hub, report, to_json(t) FROM entry_sheets AS t
    UNION ALL SELECT 'query_listing', qtr, hub, report, to_json(t) FROM query_listing AS t
    UNION ALL SELECT 'suggestion_listing', qtr, hub, report, to_json(t) FROM suggestion_listing AS t
    UNION ALL SELECT 'visit_listing', qtr, hub, report, to_json(t) FROM visit_listing AS t
    UNION ALL SELECT 'hac_extract', qtr, hub, report, to_json(t) FROM hac_extract AS t
    UNION ALL SELECT 'casemix_extract', qtr, hub, report, to_json(t) FROM casemix_extract AS t
    UNION ALL SELECT 'productivity_extract', qtr, hub, report, to_json(t) FROM productivity_extract AS t
)
SELECT
    extract_table, qtr, hub, report,
    list_sort(list(CAST(
        json_merge_patch(line, '{"qtr": null, "hub": null, "report": null, "received_at": null, "line_no": null}')
        AS VARCHAR
    ))) AS content
FROM lines
GROUP BY ALL
