-- One row per suggestion under the code of the heading above it, with the number of suggestions on its visit.
WITH labelled AS (
    SELECT *, last_value(dx_proc IGNORE NULLS) OVER (PARTITION BY qtr, hub ORDER BY line_no) AS label
    FROM suggestion_listing
)
SELECT
    qtr, hub, line_no, visit_id,
    coalesce(regexp_split_to_array(coder, '[()]')[2], '0') AS coder_id,
    regexp_replace(regexp_replace(string_split(label, ':')[1], 'ICD Px', 'Px'), 'HCPCS Px', 'CPT') AS dx_px,
    regexp_replace(string_split(string_split(label, ':')[2], '-')[1], ' ', '') AS code,
    pt_type,
    CASE
        WHEN regexp_full_match(disch_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT ends_with(disch_date, '0000')
        THEN try_strptime(disch_date, '%m/%d/%Y')::DATE
    END AS disch_date,
    code_action,
    count(*) OVER (PARTITION BY qtr, hub, visit_id) AS codes_on_visit
FROM labelled
WHERE visit_id IS NOT NULL AND string_split(label, ':')[1] <> 'Admit Dx'
