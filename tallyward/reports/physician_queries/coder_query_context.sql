-- Each coder's query rate beside their mean severity, inpatient diagnosis precision and pace.
-- uses: coder_query_rate, apr_cases, coder_precision_recall, coder_productivity
WITH severities AS (
    SELECT qtr, coder_id, avg(soi_rom_sum) AS mean_severity FROM apr_cases WHERE scored GROUP BY qtr, coder_id
),
diagnoses AS (
    SELECT qtr, coder_id, accepted / nullif(suggested, 0) AS precision_rate
    FROM coder_precision_recall
    WHERE ip_op = 'Ip' AND dx_px = 'Dx'
),
paces AS (
    SELECT qtr, coder_id, sum(total_minutes) / nullif(sum(total_visits), 0) AS minutes_per_visit
    FROM coder_productivity
    WHERE ip_op = 'Ip' AND total_visits IS NOT NULL AND total_minutes IS NOT NULL
    GROUP BY qtr, coder_id
)
SELECT * EXCLUDE low_rank
FROM coder_query_rate
LEFT JOIN severities USING (qtr, coder_id)
LEFT JOIN diagnoses USING (qtr, coder_id)
LEFT JOIN paces USING (qtr, coder_id)
