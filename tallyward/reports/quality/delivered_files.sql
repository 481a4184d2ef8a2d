-- Every file in the nine extract tables, with its arrival.
WITH lines AS (
    SELECT qtr, hub, report, received_at FROM precision_extract
    UNION ALL SELECT qtr, hub, report, received_at FROM code_extract
    UNION ALL SELECT qtr, hub, report, received_at FROM entry_sheets
    UNION ALL SELECT qtr, hub, report, received_at FROM query_listing
    UNION ALL SELECT qtr, hub, report, received_at FROM suggestion_listing
    UNION ALL SELECT qtr, hub, report, received_at FROM visit_listing
    UNION ALL SELECT qtr, hub, report, received_at FROM hac_extract
    UNION ALL SELECT qtr, hub, report, received_at FROM casemix_extract
    UNION ALL SELECT qtr, hub, report, received_at FROM productivity_extract
)
SELECT qtr, hub, report, min(received_at) AS arrival FROM lines GROUP BY qtr, hub, report
