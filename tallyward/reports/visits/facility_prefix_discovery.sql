-- Each hub's shortest prefixes that name one facility, learnt from visits that a physician query places.
-- uses: visit_lines
WITH asked AS (
    SELECT hub, visit_id, facility FROM query_listing
    UNION SELECT hub, visit_id, facility FROM team_queries
),
texts AS (
    SELECT hub, visit_id, ptype, 'visit_id' AS id_field, visit_id AS text FROM visit_lines
    UNION SELECT hub, visit_id, ptype, 'ptype', ptype FROM visit_lines
),
prefixes AS (SELECT *, left(text, unnest(range(1, length(text) + 1))) AS prefix FROM texts),
pure AS (
    SELECT
        hub, id_field, prefix, facility,
        count(*) AS n_support,
        CAST(sum(count(*)) OVER (PARTITION BY hub, id_field, prefix) - count(*) AS BIGINT) AS n_conflicts
    FROM prefixes
    JOIN asked USING (hub, visit_id)
    WHERE facility IN (SELECT facility FROM facilities)
    GROUP BY hub, id_field, prefix, facility
    QUALIFY n_support + n_conflicts >= 5 AND 100 * n_support >= 99 * (n_support + n_conflicts)
),
rules AS (
    SELECT * FROM pure
    WHERE NOT EXISTS (
        FROM pure AS shorter
        WHERE shorter.hub = pure.hub AND shorter.id_field = pure.id_field
            AND shorter.prefix <> pure.prefix AND starts_with(pure.prefix, shorter.prefix)
    )
),
kept_fields AS (
    SELECT hub, id_field
    FROM rules
    GROUP BY hub, id_field
    QUALIFY row_number() OVER (PARTITION BY hub ORDER BY sum(n_support) DESC, id_field = 'ptype') = 1
)
SELECT hub, id_field, prefix, facility, n_support, n_conflicts, count(DISTINCT visit_id) AS n_visits
FROM rules
JOIN kept_fields USING (hub, id_field)
JOIN prefixes USING (hub, id_field, prefix)
GROUP BY ALL
