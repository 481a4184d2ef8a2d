-- Each hub's seldom accepted codes, and whether coders who otherwise accept suggestions refuse them too.
-- uses: coder_code_detail
WITH lines AS (
    SELECT
        *,
        sum(suggested) OVER coder - sum(suggested) OVER same_code AS other_suggested,
        sum(accepted) OVER coder - sum(accepted) OVER same_code AS other_accepted
    FROM coder_code_detail
    WHERE code IS NOT NULL AND suggested > 0
    WINDOW coder AS (PARTITION BY qtr, ip_op, coder_id), same_code AS (PARTITION BY qtr, ip_op, coder_id, code)
),
codes AS (
    SELECT
        qtr, hub, ip_op, code,
        count(DISTINCT coder_id) AS n_coders,
        sum(l.suggested)::BIGINT AS suggested,
        sum(l.accepted)::BIGINT AS accepted,
        count(DISTINCT coder_id) FILTER (adopts) AS n_adopters,
        sum(if(adopts, l.suggested, 0))::BIGINT AS adopter_suggested,
        sum(if(adopts, l.accepted, 0))::BIGINT AS adopter_accepted
    FROM (SELECT *, other_suggested > 100 AND 100 * other_accepted >= 75 * other_suggested AS adopts FROM lines) l
    GROUP BY qtr, hub, ip_op, code
)
SELECT
    *,
    CASE
        WHEN adopter_suggested <= 24 THEN 'unclear'
        WHEN 100 * adopter_accepted <= 55 * adopter_suggested THEN 'engine'
        ELSE 'adoption'
    END AS cause
FROM codes
WHERE suggested > 24 AND 100 * accepted <= 55 * suggested
