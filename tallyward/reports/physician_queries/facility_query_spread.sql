-- How widely the query rates of each lead facility's coders differ.
-- uses: coder_query_rate, coder_lead_facility
SELECT
    qtr, coalesce(lead_facility, '0') AS lead_facility,
    count(*) AS n_coders,
    count(*) FILTER (n_queries = 0) AS n_silent,
    avg(query_rate) AS mean_rate,
    min(query_rate) AS min_rate,
    max(query_rate) AS max_rate,
    stddev_samp(query_rate) AS sd_rate
FROM coder_query_rate
LEFT JOIN coder_lead_facility USING (qtr, coder_id)
GROUP BY ALL
