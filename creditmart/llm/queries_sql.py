"""Brute-force DuckDB reference implementations of the corpus queries expressible in SQL."""

_WORDS_SQL = r"""
SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+'
) AS words
FROM documents
"""

_TOKENIZE_EXPR = r"regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+')"


def _shingles_sql(source_sql: str, key: str) -> str:
    """Build SQL that returns each key's distinct shingles of ``width`` words and their count."""
    return f"""
    SELECT *, count(*) OVER (PARTITION BY {key}) AS size
    FROM (
        SELECT DISTINCT {key}, string_agg(word, ' ') OVER run AS shingle
        FROM (
            SELECT {key}, width, unnest(words) AS word, generate_subscripts(words, 1) AS place
            FROM ({source_sql})
        )
        WINDOW run AS (PARTITION BY {key}, width ORDER BY place ROWS width - 1 PRECEDING)
        QUALIFY place >= width
    )"""


EXACT_COPIES = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = keep_id AS kept, sha256(spaced) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS spaced
    FROM documents
)
WINDOW equal AS (PARTITION BY spaced)
"""

NEAR_COPIES = f"""
WITH RECURSIVE ones AS MATERIALIZED (
    {_shingles_sql(f"SELECT *, least(len(words), 5) AS width FROM ({_WORDS_SQL})", "doc_id")}
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner
    FROM ones AS a JOIN ones AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id,
    (SELECT count(*) FROM ones WHERE ones.doc_id = documents.doc_id) AS n_shingles,
    (SELECT min(origin) FROM reached WHERE reached.doc_id = documents.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = documents.doc_id) AS n_links
FROM documents
"""

_ITEMS_SQL = f"SELECT item_id, {_TOKENIZE_EXPR} AS words, least(len(words), 5) AS width FROM benchmark"
_DOCUMENTS_BY_WIDTH_SQL = f"""
SELECT doc_id, {_TOKENIZE_EXPR} AS words,
    unnest((SELECT list(DISTINCT width) FROM ({_ITEMS_SQL}) WHERE width > 0)) AS width
FROM documents
"""

BENCHMARK_LEAKS = f"""
SELECT doc_id, item_id, wanted.size AS item_shingles, count(*) AS shared_shingles,
    count(*) / wanted.size AS containment
FROM ({_shingles_sql(_ITEMS_SQL, "item_id")}) AS wanted
JOIN ({_shingles_sql(_DOCUMENTS_BY_WIDTH_SQL, "doc_id")}) USING (shingle)
GROUP BY doc_id, item_id, wanted.size
HAVING 100 * count(*) >= 80 * wanted.size
"""

# The exact (unigram) part of the language model scores. The training_ids view is the training set.
UNIGRAM_SCORES = f"""
WITH tokens AS MATERIALIZED (
    SELECT doc_id, unnest(list_append(words, '')) AS token FROM ({_WORDS_SQL})
), counts AS MATERIALIZED (
    SELECT token, count(*) AS n FROM tokens SEMI JOIN training_ids USING (doc_id) GROUP BY token
)
SELECT doc_id, count(*) AS n_tokens, count(n) AS n_known,
    (SELECT sum(n) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(n, 0) + 0.1) / (SELECT sum(n) + 0.1 * (count(*) + 1) FROM counts)))
        AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id
"""
