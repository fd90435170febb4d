"""DuckDB reference queries for validating some corpus jobs on small datasets.

The queries read a ``documents`` view with unique ids and favour readability over performance.
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[place:place + 3], ' ')
        FOR place IN generate_series(1, greatest(len(words) - 3, 1))
    ]) AS shingle
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered)
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(member) AS component_id,
       doc_id = min(member) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id, size
"""

QUALITY_RULES_SQL = r"""
WITH parsed AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           [it FOR it IN string_split(text, chr(10)) IF regexp_matches(it, '[^\x20\x09-\x0D]')]
               AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), phrases AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - 4)) AS place, unnest([
        array_to_string(words[it:it + 4], ' ') FOR it IN generate_series(1, len(words) - 4)
    ]) AS phrase
    FROM parsed
), repeated_words AS (
    SELECT DISTINCT doc_id, unnest(generate_series(place, place + 4))
    FROM (SELECT * FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
), repeats AS (
    SELECT doc_id, count(*) AS covered FROM repeated_words GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed
           AND n_symbols <= 0.03 * length(text)
           AND len(regexp_extract_all(text, '[A-Z]')) <= 0.35 * length(text)
           AND len(regexp_extract_all(text, '[0-9]')) <= 0.5 * length(text)
           AND length(regexp_replace(text, '[!-~]{200,}', '', 'g')) >= 0.7 * length(text)
           AND n_dup_lines <= 0.3 * len(lines) AS kept
FROM parsed LEFT JOIN repeats USING (doc_id)
"""
