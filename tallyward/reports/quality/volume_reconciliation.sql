-- Each coder's inpatient accounts in the visit listing against those in the productivity report.
-- uses: visit_lines, coder_productivity
WITH listed AS (
    SELECT qtr, hub, coder_id, count(DISTINCT visit_id) AS listed_accounts
    FROM visit_lines
    WHERE ip_op = 'Ip'
    GROUP BY ALL
),
reported AS (
    SELECT qtr, hub, coder_id, coalesce(sum(total_visits), 0)::BIGINT AS reported_accounts
    FROM coder_productivity
    WHERE ip_op = 'Ip'
    GROUP BY ALL
)
SELECT
    *,
    coalesce(listed_accounts, 0) - coalesce(reported_accounts, 0) AS difference,
    CASE
        WHEN reported_accounts IS NULL THEN 'listing_only'
        WHEN listed_accounts IS NULL THEN 'productivity_only'
        WHEN difference = 0 THEN 'equal'
        ELSE 'differs'
    END AS status
FROM listed
FULL JOIN reported USING (qtr, hub, coder_id)
