WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), lists AS (
    SELECT lang, row_number() OVER () AS piece_no, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), placed AS (
    SELECT lang, piece_no, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM lists
), ahead AS (
    SELECT lang, list(word) OVER (PARTITION BY piece_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS words
    FROM placed
), counts AS (
    SELECT lang, array_to_string(words[1:size], ' ') AS phrase, count(*) AS f
    FROM ahead JOIN range(1, 6) AS sizes (size) ON size <= len(words) GROUP BY ALL HAVING f >= 100
), totals AS (
    SELECT lang, count(*) AS n FROM placed GROUP BY ALL
), candidates AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, f AS a FROM counts WHERE contains(phrase, ' ')
), survivors AS (
    SELECT * FROM candidates AS one WHERE NOT EXISTS (
        SELECT 1 FROM candidates AS longer
        WHERE longer.lang = one.lang AND longer.a >= one.a AND longer.phrase <> one.phrase
            AND contains(' ' || longer.phrase || ' ', ' ' || one.phrase || ' '))
), cuts AS (
    SELECT lang, phrase, a, k, array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS tail
    FROM survivors JOIN range(1, 5) AS places (k) ON k < len(words)
), weakest AS (
    SELECT cuts.lang, cuts.phrase, a, heads.f AS l, tails.f AS r, n,
        (1000::HUGEINT * a * n // (heads.f::HUGEINT * tails.f))::BIGINT AS score
    FROM cuts JOIN totals USING (lang)
    JOIN counts AS heads ON heads.lang = cuts.lang AND heads.phrase = head
    JOIN counts AS tails ON tails.lang = cuts.lang AND tails.phrase = tail
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM weakest QUALIFY rank <= 2000
