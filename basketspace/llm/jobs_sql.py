"""DuckDB reference queries for the corpus jobs that have a single exact result."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _build_ngram_ctes(text_expr: str, width: int) -> str:
    """Build CTEs for each document's words and the n-gram of up to ``width`` words at each one."""
    return f"""
texts AS (SELECT doc_id, text, {_WORDS_SQL.format(text_expr)} AS words FROM documents),
words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
),
windows AS (
    SELECT *, place + {width - 1} <= n AS whole, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
    ) AS phrase
    FROM words
)"""


NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, v.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 20
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE {_build_ngram_ctes(_LOWERCASE_TEXT_SQL, 5)},
shingles AS (SELECT DISTINCT doc_id, phrase FROM windows WHERE whole OR place = 1),
sizes AS (
    SELECT doc_id, count(phrase) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS overlap
    FROM shingles x JOIN shingles y ON x.phrase = y.phrase AND x.doc_id <> y.doc_id
    GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * overlap >= 80 * (x.size + y.size - overlap)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY ALL
"""

QUALITY_COUNTS = rf"""
WITH {_build_ngram_ctes("text", 5)},
marked AS (
    SELECT *, whole AND count(*) OVER (PARTITION BY doc_id, phrase) > 1 AS twice FROM windows
),
covered AS (
    SELECT doc_id, bool_or(twice) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS hit
    FROM marked
),
repeats AS (SELECT doc_id, count(*) FILTER (hit) AS hits FROM covered GROUP BY doc_id),
lined AS (
    SELECT *, [line FOR line IN string_split(coalesce(text, ''), chr(10))
        IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
)
SELECT doc_id, len(words) AS n_words,
    coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(hits, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
"""

REPEATED_PASSAGES = f"""
WITH {_build_ngram_ctes("text", 13)},
marked AS (
    SELECT *, whole AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS late FROM windows
),
covered AS (
    SELECT doc_id, place, word,
        bool_or(late) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM marked
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
