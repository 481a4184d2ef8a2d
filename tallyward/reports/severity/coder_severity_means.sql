-- Each coder's mean severity and mortality risk, medical and surgical cases side by side.
-- uses: apr_cases
WITH kinds AS (
    SELECT
        qtr, coder_id, med_proc,
        count(*) AS n,
        avg(soi) AS mean_soi,
        if(bool_or(rom IS NULL), NULL, avg(rom)) AS mean_rom,
        if(bool_or(soi_rom_sum IS NULL), NULL, avg(soi_rom_sum)) AS mean_sum
    FROM apr_cases
    WHERE scored
    GROUP BY qtr, coder_id, med_proc
)
SELECT
    qtr, coder_id,
    sum(n)::BIGINT AS n_cases,
    max(mean_soi) FILTER (med_proc = 'M') AS med_soi,
    max(mean_rom) FILTER (med_proc = 'M') AS med_rom,
    max(mean_sum) FILTER (med_proc = 'M') AS med_soi_rom,
    max(mean_soi) FILTER (med_proc = 'P') AS surg_soi,
    max(mean_rom) FILTER (med_proc = 'P') AS surg_rom,
    max(mean_sum) FILTER (med_proc = 'P') AS surg_soi_rom
FROM kinds
GROUP BY qtr, coder_id
