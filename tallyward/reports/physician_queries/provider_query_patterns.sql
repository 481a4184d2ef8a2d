-- How often each physician is queried and how they respond.
-- uses: physician_query_lines
SELECT
    qtr, queried_id,
    count(*) AS n_queries,
    count(DISTINCT (hub, visit_id)) AS n_visits,
    count(DISTINCT coder_id) AS n_coders,
    count(*) FILTER (provider_response = 'Agreed') AS n_agreed,
    count(*) FILTER (provider_response = 'No Response') AS n_no_response,
    count(*) FILTER (responding_id NOT IN ('0', queried_id)) AS n_by_other,
    n_agreed / n_queries AS agree_rate
FROM physician_query_lines
GROUP BY qtr, queried_id
