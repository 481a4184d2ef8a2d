-- Each visit's lines, suggestions and queries over all quarters.
WITH mentions AS (
    SELECT hub, visit_id, qtr, 'visit' AS source, NULL AS code_action FROM visit_listing
    UNION ALL SELECT hub, visit_id, qtr, 'suggestion', code_action FROM suggestion_listing
    UNION ALL SELECT hub, visit_id, qtr, 'query', NULL FROM query_listing
)
SELECT
    hub, visit_id,
    count(*) FILTER (source = 'visit') AS n_visit_lines,
    count(*) FILTER (source = 'suggestion') AS n_suggestions,
    count(*) FILTER (code_action = 'Accepted') AS n_accepted,
    count(*) FILTER (source = 'query') AS n_queries,
    min(qtr) AS first_qtr,
    max(qtr) AS last_qtr
FROM mentions
WHERE visit_id IS NOT NULL
GROUP BY hub, visit_id
