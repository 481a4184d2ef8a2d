-- Whether any coder of like volume beats a coder on severity, precision and speed at once.
-- uses: coder_query_context
WITH coders AS (
    SELECT
        qtr, coder_id, n_accounts, n_accounts > 99 AS high_volume, mean_severity, precision_rate, minutes_per_visit,
        round(mean_severity, 9) AS x, round(precision_rate, 9) AS y, -round(minutes_per_visit, 9) AS z
    FROM coder_query_context
    WHERE mean_severity IS NOT NULL AND precision_rate IS NOT NULL AND minutes_per_visit IS NOT NULL
)
SELECT
    * EXCLUDE (x, y, z),
    NOT EXISTS (
        FROM coders AS rival
        WHERE rival.qtr = own.qtr AND rival.high_volume = own.high_volume
            AND rival.x >= own.x AND rival.y >= own.y AND rival.z >= own.z
            AND (rival.x > own.x OR rival.y > own.y OR rival.z > own.z)
    ) AS on_frontier
FROM coders AS own
