-- Each hub's ten largest complication codes and pairs of facility and diagnosis, by suggested and by coded volume.
-- uses: classed_inpatient_lines
WITH totals AS (
    SELECT
        qtr, hub, code_class, if(is_ccmcc, 'All', lead_facility) AS facility, code, description,
        sum(suggested)::BIGINT AS suggested,
        sum(accepted)::BIGINT AS accepted,
        sum(coded)::BIGINT AS coded
    FROM classed_inpatient_lines
    GROUP BY ALL
),
lists AS (
    SELECT *, 'suggested' AS ranked_by, suggested AS volume FROM totals
    UNION ALL
    SELECT *, 'coded', coded FROM totals
)
SELECT
    qtr, hub, code_class, ranked_by,
    (row_number() OVER by_volume)::INTEGER AS place,
    facility, code, description, volume, accepted,
    round(10000 * accepted::HUGEINT / nullif(volume, 0)) / 100 AS pct
FROM lists
WINDOW by_volume AS (PARTITION BY qtr, hub, code_class, ranked_by ORDER BY volume DESC, code, facility)
QUALIFY place <= 10
