-- The queries that weren't withdrawn, with ids for all persons and facility details.
SELECT
    qtr,
    q.hub,
    coalesce(regexp_split_to_array(query_author, '[()]')[2], '0') AS coder_id,
    visit_id,
    query_date,
    coalesce(q.facility, '0') AS facility,
    coalesce(fac, '0') AS fac,
    coalesce(fac_group, '0') AS fac_group,
    coalesce(size_class, '0') AS size_class,
    coalesce(regexp_extract(queried_provider, '^[^()]*'), '0') AS queried_name,
    coalesce(regexp_split_to_array(queried_provider, '[()]')[2], '0') AS queried_id,
    coalesce(regexp_extract(responding_provider, '^[^()]*'), '0') AS responding_name,
    coalesce(regexp_split_to_array(responding_provider, '[()]')[2], '0') AS responding_id,
    provider_response
FROM query_listing q
LEFT JOIN facilities f ON f.facility = q.facility
WHERE visit_id IS NOT NULL AND provider_response <> 'Withdrawn/Not Applicable'
