"""DuckDB SQL reference implementations of the exact (non-approximate) parts of the corpus queries, used in tests."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

SOURCE_TARGETS = f"""
WITH RECURSIVE sized AS (SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
),
levels(step, level) AS (
    SELECT 0, 0::DOUBLE
    UNION ALL
    SELECT step + 1, (
        SELECT (1.5::DOUBLE * sum(source_size) - sum(IF(2 * source_size < level * weight, 2 * source_size, 0)))
            / sum(weight) FILTER (2 * source_size >= level * weight)
        FROM sources
    )
    FROM levels WHERE step < (SELECT count(*) FROM sources)
)
SELECT doc_id, size, source_size,
    least(2::DOUBLE * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

DUPLICATE_GROUPS = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
),
split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM lowered),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ')
            OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

TEXT_STATISTICS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS_SQL} AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later AS triple
    FROM placed WINDOW later AS (PARTITION BY doc_id ORDER BY place)
),
twice AS (
    SELECT doc_id, place FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
),
repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM twice, range(3) steps(step) GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)
"""
