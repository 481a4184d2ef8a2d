-- Visits, minutes and their ratio over the coders of each lead facility.
-- uses: coder_productivity, coder_lead_facility
SELECT
    qtr, coalesce(lead_facility, '0') AS lead_facility, ip_op,
    count(DISTINCT coder_id) AS n_coders,
    sum(total_visits)::BIGINT AS total_visits,
    sum(total_minutes) AS total_minutes,
    sum(total_minutes) / nullif(sum(total_visits), 0) AS minutes_per_visit
FROM coder_productivity p
LEFT JOIN coder_lead_facility USING (qtr, coder_id)
WHERE p.total_visits IS NOT NULL AND p.total_minutes IS NOT NULL
GROUP BY ALL
