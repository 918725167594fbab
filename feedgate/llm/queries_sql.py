"""Brute-force DuckDB SQL reference implementations of the jobs in ``queries`` that have exactly defined results."""

_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

JACCARD_JOIN = f"""
WITH RECURSIVE
words AS (SELECT doc_id, {_WORDS.format(_LOWER_CASE)} AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(
        list_transform(range(1, greatest(len(words) - 1, 2)), lambda i: array_to_string(words[i : i + 2], ' '))
    ) AS shingle
    FROM words WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY ALL),
shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS overlap
    FROM shingles one JOIN shingles other USING (shingle) WHERE one.doc_id != other.doc_id GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes one ON a = one.doc_id JOIN sizes other ON b = other.doc_id
    WHERE 100 * overlap >= 90 * (one.size + other.size - overlap)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON reached = a
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

# The unigram model columns of ``lm_scores``. DuckDB lacks CRC-32, so this requires a precomputed ``folds`` table.
UNIGRAM_SCORES = f"""
WITH tokens AS MATERIALIZED (
    SELECT doc_id, held_out, unnest(list_append({_WORDS.format(_LOWER_CASE)}, ' end')) AS token
    FROM documents JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY ALL),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT
    doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""

# The document-level columns of ``quality_rules``, which do not depend on host statistics.
QUALITY_MEASURES = rf"""
WITH parts AS (
    SELECT
        doc_id, coalesce(text, '') AS content, {_WORDS.format("content")} AS words,
        list_filter(string_split(content, chr(10)), lambda line: len({_WORDS.format("line")}) > 0) AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start, unnest(
        list_transform(range(1, len(words) - 1), lambda i: array_to_string(words[i : i + 2], ' '))
    ) AS run
    FROM parts
),
covered AS (
    SELECT doc_id, unnest(range(start, start + 3)) AS place
    FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
),
repeats AS (SELECT doc_id, count(DISTINCT place) AS repeated FROM covered GROUP BY ALL)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN repeats USING (doc_id)
"""
