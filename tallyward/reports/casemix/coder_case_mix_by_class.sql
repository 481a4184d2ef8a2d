-- Each coder's printed case mix by grouper and financial class.
SELECT
    qtr, hub, line_no,
    coalesce(regexp_split_to_array(coder, '[()]')[2], '0') AS coder_id,
    CASE
        WHEN contains(grouper, 'APR') THEN 'APRDRG'
        WHEN regexp_matches(grouper, 'Medicare|MS|[Tt][Rr][Ii]') THEN 'MSDRG'
        ELSE grouper
    END AS grouper,
    financial_class,
    try_cast(regexp_extract(COLUMNS('total_visits|case_mix|avg_los'), '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE)
FROM casemix_extract
WHERE coder <> '---'
