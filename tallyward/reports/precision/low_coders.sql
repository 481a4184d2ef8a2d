-- Coders at or below 55 percent, beside the mean and best of their lead facility.
-- uses: ranking_candidates
SELECT *, avg(rate) OVER peers AS fac_mean, max(rate) OVER peers AS fac_max
FROM ranking_candidates
WHERE fac <> '0'
WINDOW peers AS (PARTITION BY qtr, hub, ip_op, dx_px, metric, fac)
QUALIFY rate <= 0.55
