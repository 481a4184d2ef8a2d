-- Each coder's codes over all hubs, settings and code types, ranked from the most.
-- uses: precision_lines
SELECT
    qtr, coder_id,
    count(DISTINCT hub) AS n_hubs,
    count(DISTINCT facility) AS n_facilities,
    sum(if(ip_op = 'Ip' AND dx_px = 'Dx', coded, 0))::BIGINT AS ip_dx_coded,
    sum(if(ip_op = 'Ip' AND dx_px = 'Px', coded, 0))::BIGINT AS ip_px_coded,
    sum(if(ip_op = 'Op' AND dx_px = 'Dx', coded, 0))::BIGINT AS op_dx_coded,
    sum(if(ip_op = 'Op' AND dx_px = 'Px', coded, 0))::BIGINT AS op_px_coded,
    sum(coded)::BIGINT AS coded,
    sum(accepted)::BIGINT AS accepted,
    sum(coded) > 0 AND sum(accepted) = 0 AS never_accepts,
    rank() OVER (PARTITION BY qtr ORDER BY sum(coded) DESC) AS volume_rank
FROM precision_lines
WHERE facility <> 'Total'
GROUP BY qtr, coder_id
