-- Physician queries per month and facility.
-- uses: physician_query_lines
SELECT
    printf('%04d.%02d', year(query_date), month(query_date)) AS period,
    facility,
    count(*) AS n_queries,
    count(*) FILTER (provider_response = 'Agreed') AS n_agreed
FROM physician_query_lines
WHERE query_date IS NOT NULL
GROUP BY period, facility
