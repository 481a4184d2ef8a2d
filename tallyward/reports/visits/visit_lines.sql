-- One row per visit line, under the coder and payer of the headings above it.
SELECT
    qtr, hub, line_no, visit_id,
    coalesce(regexp_split_to_array(last_value(coder IGNORE NULLS) OVER above, '[()]')[2], '0') AS coder_id,
    last_value(financial_class IGNORE NULLS) OVER above AS financial_class,
    regexp_replace(regexp_replace(string_split(pt_type, '/')[1], 'I', 'Ip'), 'O', 'Op') AS ip_op,
    string_split(pt_type, '/')[2] AS ptype,
    regexp_replace(string_split(prin_dx, '-')[1], ' ', '') AS dx,
    regexp_replace(string_split(prin_proc, '-')[1], ' ', '') AS px,
    disch_date, los, disch_disposition
FROM visit_listing
WINDOW above AS (PARTITION BY qtr, hub ORDER BY line_no)
QUALIFY visit_id IS NOT NULL
