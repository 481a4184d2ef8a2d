-- What each coder's queries did to severity plus mortality risk.
WITH queries AS (
    SELECT
        qtr,
        coalesce(regexp_split_to_array(query_author, '[()]')[2], '0') AS coder_id,
        try_cast(regexp_extract(COLUMNS('^soi_rom_'), '^ *([0-9]{1,9}) */', 1) AS BIGINT)
            + try_cast(regexp_extract(COLUMNS('^soi_rom_'), '^[^/]*/ *([0-9]{1,9}) *(/|$)', 1) AS BIGINT)
    FROM query_listing
    WHERE visit_id IS NOT NULL AND provider_response <> 'Withdrawn/Not Applicable'
)
SELECT
    qtr, coder_id,
    count(*) AS n_queries,
    count(soi_rom_after - soi_rom_before) AS n_rated,
    count(*) FILTER (soi_rom_after > soi_rom_before) AS n_raised,
    count(*) FILTER (soi_rom_after < soi_rom_before) AS n_lowered,
    avg(soi_rom_after - soi_rom_before) AS mean_gain,
    n_raised / nullif(n_rated, 0) AS raise_rate
FROM queries
GROUP BY qtr, coder_id
