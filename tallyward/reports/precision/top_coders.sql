-- The five best places of each file by precision and by recall, ties included.
-- uses: ranking_candidates
SELECT *, rank() OVER (PARTITION BY qtr, hub, ip_op, dx_px, metric ORDER BY rate DESC) AS place
FROM ranking_candidates
QUALIFY place <= 5
