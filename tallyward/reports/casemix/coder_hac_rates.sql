-- Each coder's visits by condition status, with case mix and payment before and after the condition rule.
-- uses: coder_lead_facility
WITH lines AS (
    SELECT
        qtr,
        coalesce(regexp_split_to_array(coder, '[()]')[2], '0') AS coder_id,
        left(hac_status, 1) AS status,
        coalesce(total_visits, 0) AS visits,
        try_cast(regexp_extract(coalesce(COLUMNS('^(pre|post)_'), '0'), '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE)
    FROM hac_extract
    WHERE regexp_matches(hac_status, '^[012]')
),
coders AS (
    SELECT
        qtr, coder_id,
        sum(if(status = '0', visits, 0))::BIGINT AS no_hac,
        sum(if(status = '1', visits, 0))::BIGINT AS hac_no_drg,
        sum(if(status = '2', visits, 0))::BIGINT AS hac_drg,
        nullif(sum(visits), 0) AS total,
        if(count(pre_case_mix) = count(*), sum(pre_case_mix * visits) / total, 0) AS pre_case_mix,
        if(count(pre_exp_reim) = count(*), sum(pre_exp_reim), 0) AS pre_exp_reim,
        if(count(pre_avg_reim) = count(*), sum(pre_avg_reim * visits) / total, 0) AS pre_avg_reim,
        if(count(post_case_mix) = count(*), sum(post_case_mix * visits) / total, 0) AS post_case_mix,
        if(count(post_exp_reim) = count(*), sum(post_exp_reim), 0) AS post_exp_reim,
        if(count(post_avg_reim) = count(*), sum(post_avg_reim * visits) / total, 0) AS post_avg_reim
    FROM lines
    GROUP BY qtr, coder_id
)
SELECT
    qtr, coder_id,
    coalesce(COLUMNS('^(lead_facility|fac|fac_group)$'), '0'),
    no_hac, hac_no_drg, hac_drg,
    coalesce(COLUMNS('^(pre|post)_'), 0),
    (hac_no_drg + hac_drg) / total AS hac_rate,
    hac_rate * 1000 AS hac_per_1000,
    hac_drg / total / 10 AS hac_drg_rate_x
FROM coders
LEFT JOIN coder_lead_facility USING (qtr, coder_id)
