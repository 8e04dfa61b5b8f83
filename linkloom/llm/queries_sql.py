"""DuckDB reference queries over ``documents`` that define the output of the exact reports."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

REPEATED_SUBSTRINGS = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
places AS (
    SELECT doc_id, place, bytes[place:place + 49] AS ahead
    FROM (SELECT *, unnest(range(1, octet_length(bytes) + 1)) AS place FROM texts)
),
judged AS (
    SELECT doc_id, place, ahead[1:1] AS byte,
        octet_length(ahead) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS repeats
    FROM places
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged
),
runs AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id, count(place) AS n_bytes,
    count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT gone), '')))
        AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS.format(_ASCII_LOWER)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 1) + 1), lambda i: array_to_string(words[i:i + 3], ' ')
    )) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_shared >= 85 * (a.n + b.n - n_shared)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
_SHARES = ", ".join(
    f"coalesce(sum(chars) FILTER (n = {n}), 0) / greatest(any_value(word_chars), 1)"
    f" AS dup_{n}gram_share"
    for n in _LIMITS
)
_WITHIN_LIMITS = " AND ".join(
    f"dup_{n}gram_share <= {limit}" for n, limit in _LIMITS.items()
)

REPETITION_QUALITY = f"""
WITH split AS (
    SELECT doc_id, {_WORDS.format("text")} AS words,
        length(coalesce(array_to_string(words, ''), '')) AS word_chars,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
),
lines AS (
    SELECT doc_id, count(*) - 1 AS n_again,
        length(array_to_string({_WORDS.format("line")}, '')) AS chars
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents)
    GROUP BY doc_id, line
),
repeated_lines AS (
    SELECT doc_id, sum(n_again) AS n_lines, sum(n_again * chars) AS line_chars
    FROM lines WHERE chars > 0 GROUP BY doc_id
),
grams AS (
    SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS start, unnest(list_transform(
        range(1, len(words) - n + 2), lambda i: array_to_string(words[i:i + n - 1], ' ')
    )) AS gram
    FROM split, range(5, 11) AS lengths(n)
),
covered AS (
    SELECT DISTINCT doc_id, n, unnest(range(start, start + n)) AS place,
        length(unnest(string_split(gram, ' '))) AS chars
    FROM (FROM grams QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1)
),
shares AS (
    SELECT doc_id, count(*) FILTER (n = 8) AS n_repeat_words, {_SHARES}
    FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id
),
measured AS (
    SELECT *, len(words) AS n_words, coalesce(n_lines, 0)::BIGINT AS n_dup_lines,
        coalesce(line_chars, 0) / greatest(word_chars, 1) AS dup_line_share
    FROM split JOIN shares USING (doc_id) LEFT JOIN repeated_lines USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed AND dup_line_share <= 0.2 AND {_WITHIN_LIMITS} AS kept,
    dup_line_share, COLUMNS('gram_share')
FROM measured
"""
