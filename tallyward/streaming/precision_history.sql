-- The live precision history once every line has arrived, keeping the quarters from 2018.1 on.
-- uses: coder_precision_recall
SELECT qtr, coder_id, ip_op, dx_px, suggested, accepted, coded, precision_rate, recall_rate, lead_facility
FROM coder_precision_recall
WHERE qtr >= '2018.1'
