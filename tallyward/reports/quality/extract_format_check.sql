-- How many lines of each file break each format rule, and where the first one is.
WITH tested AS (
    SELECT qtr, hub, report, line_no, MAP {
        'no_coder_id': NOT regexp_matches(coder, '[()]'),
        'accepted_over_suggested': coalesce(accepted, 0) > coalesce(all_suggested, 0)
    } AS rules
    FROM precision_extract
    WHERE coder <> 'Grand Totals'
    UNION ALL
    SELECT qtr, hub, report, line_no, MAP {
        'no_coder_heading': count(coder) OVER (PARTITION BY qtr, hub ORDER BY line_no) = 0,
        'no_secondary_drg': sec_drg IS NULL,
        'bad_weight': NOT regexp_full_match(pri_wgt, ' *-?[0-9]+(\.[0-9]+)? *')
            OR NOT regexp_full_match(sec_wgt, ' *-?[0-9]+(\.[0-9]+)? *'),
        'repeated_visit': row_number() OVER (PARTITION BY qtr, hub, visit_id ORDER BY line_no) > 1
    }
    FROM visit_listing
    QUALIFY visit_id IS NOT NULL
    UNION ALL
    SELECT qtr, hub, report, line_no, MAP {
        'no_code_heading': count(dx_proc) OVER (PARTITION BY qtr, hub ORDER BY line_no) = 0,
        'bad_date': NOT regexp_full_match(disch_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            OR ends_with(disch_date, '0000')
            OR (disch_date IS NOT NULL AND try_strptime(disch_date, '%m/%d/%Y') IS NULL)
    }
    FROM suggestion_listing
    QUALIFY visit_id IS NOT NULL
),
findings AS (SELECT *, unnest(map_keys(rules)) AS rule, unnest(map_values(rules)) AS broken FROM tested)
SELECT qtr, hub, report, rule, count(*) AS n_lines, min(line_no) AS first_line_no
FROM findings
WHERE broken
GROUP BY qtr, hub, report, rule
