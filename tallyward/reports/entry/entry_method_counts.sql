-- The entry-method sheets as one long table with standard method names.
WITH headings AS (
    SELECT qtr, hub, report, generate_subscripts(cells, 1)::INTEGER AS cell_no, unnest(cells) AS heading
    FROM entry_sheets
    WHERE line_no = 11
)
SELECT
    qtr, hub, report, line_no, cell_no,
    coalesce(cells[1], '0') AS owner,
    heading.regexp_replace('[ /]', '.', 'g').regexp_replace('[()]', '', 'g')
        .replace('Ana', 'MAN.Ana').replace('Ane', 'MAN.Ane')
        .replace('Ann', 'CAC.Ann').replace('Aut', 'CAC.Aut').replace('Codes', 'CAC.Codes')
        .replace('CRS', 'MAN.CRS').replace('Doc', 'CAC.Doc').replace('Drc', 'MAN.Drc')
        .replace('CAC.Annot.MAN', 'CAC.Annot')
        .replace('Evi', 'CAC.Evi').replace('Doc.CAC.Evi', 'Doc.Evi')
        .replace('Int', 'OTH.Int').replace('REC', 'OTH.REC').replace('Wor', 'CDI.Wor').replace('Tra', 'OTH.Tra')
        .replace('Und', 'CAC.Und').replace('Val', 'CAC.Val') AS method,
    coalesce(try_cast(regexp_extract(cells[cell_no], '^ *([0-9]{1,9}) *$', 1) AS BIGINT), 0) AS n_codes
FROM entry_sheets
JOIN headings USING (qtr, hub, report)
WHERE line_no >= 13
    AND owner NOT IN ('Coder', 'Totals', 'Total', 'Last Reviewer/Coder')
    AND cell_no > 1 AND heading <> '' AND NOT starts_with(heading, 'X')
