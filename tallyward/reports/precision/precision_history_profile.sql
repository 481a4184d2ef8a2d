-- Completeness and distribution of every column of the two precision reports, per quarter.
-- uses: coder_precision_recall, facility_precision_recall
WITH coder_cells AS (
    SELECT qtr, {'kind': typeof(COLUMNS(* EXCLUDE qtr)), 'text': COLUMNS(* EXCLUDE qtr)::VARCHAR}
    FROM coder_precision_recall
),
facility_cells AS (
    SELECT qtr, {'kind': typeof(COLUMNS(* EXCLUDE qtr)), 'text': COLUMNS(* EXCLUDE qtr)::VARCHAR}
    FROM facility_precision_recall
),
cells AS (
    SELECT 'coder_precision_recall' AS history, *
    FROM (UNPIVOT coder_cells ON COLUMNS(* EXCLUDE qtr) INTO NAME column_name VALUE cell)
    UNION ALL
    SELECT 'facility_precision_recall', *
    FROM (UNPIVOT facility_cells ON COLUMNS(* EXCLUDE qtr) INTO NAME column_name VALUE cell)
),
typed AS (
    SELECT
        *,
        cell.kind = 'VARCHAR' AS is_text,
        CASE WHEN is_text THEN cell.text END AS words,
        CASE WHEN NOT is_text THEN cell.text::DOUBLE END AS figure
    FROM cells
)
SELECT
    history, qtr, column_name,
    count(*) - count(cell.text) AS n_missing,
    count(cell.text) AS n_complete,
    avg(figure) AS mean,
    stddev_samp(figure) AS sd,
    min(figure) AS p0,
    quantile_cont(figure, 0.25) AS p25,
    quantile_cont(figure, 0.5) AS p50,
    quantile_cont(figure, 0.75) AS p75,
    max(figure) AS p100,
    min(length(words))::INTEGER AS min_length,
    max(length(words))::INTEGER AS max_length,
    CASE WHEN is_text THEN count(*) FILTER (words = '') END AS n_empty,
    CASE WHEN is_text THEN count(DISTINCT words) END AS n_distinct
FROM typed
GROUP BY history, qtr, column_name, is_text
