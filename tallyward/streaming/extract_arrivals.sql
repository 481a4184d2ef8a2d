-- When each hub's quarter became complete, and how many of its files were late.
-- uses: delivered_files
WITH files AS (SELECT qtr, hub, make_timestamp(epoch_us(arrival)) AS utc FROM delivered_files)
SELECT
    qtr, hub,
    count(*) AS n_files,
    min(utc) AS first_arrival,
    CASE WHEN count(*) = 23 THEN max(utc) END AS completed_at,
    count(*) FILTER (year(utc) * 4 + quarter(utc) >= qtr[1:4]::INTEGER * 4 + qtr[6:6]::INTEGER + 2) AS n_late
FROM files
GROUP BY qtr, hub
