"""Independent DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_WORDS_CTE = r"""
worded AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""

REPEATED_PASSAGES = f"""
WITH {_WORDS_CTE},
numbered AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS wording
    FROM numbered WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
counted AS (SELECT row_no, place, word, count(wording) OVER (PARTITION BY wording) > 1 AS repeated FROM windows),
judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM worded LEFT JOIN judged USING (row_no)
GROUP BY row_no, doc_id
"""

BASE_QUALITY_COUNTS = rf"""
WITH {_WORDS_CTE},
numbered AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS wording
    FROM numbered WINDOW onward AS (PARTITION BY row_no ORDER BY place)
),
counted AS (SELECT row_no, place, count(wording) OVER (PARTITION BY row_no, wording) > 1 AS repeated FROM windows),
repeats AS (
    SELECT row_no, count(DISTINCT place + step) AS n
    FROM counted, range(3) AS steps(step) WHERE repeated GROUP BY row_no
),
duplicates AS (
    SELECT row_no, count(*) - count(DISTINCT line) AS n
    FROM (SELECT row_no, unnest(string_split(text, chr(10))) AS line FROM worded)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(duplicates.n, 0) AS n_dup_lines,
    coalesce(repeats.n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM worded LEFT JOIN repeats USING (row_no) LEFT JOIN duplicates USING (row_no)
"""
