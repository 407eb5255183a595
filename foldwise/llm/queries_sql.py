"""DuckDB reference implementations of the corpus queries, where they can be expressed in SQL."""

_LOWERCASED_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_SPLIT_WORDS = (
    rf"regexp_extract_all({_LOWERCASED_TEXT}, '[^\x20\x09-\x0D]+')"
)
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (
    SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 13) AS n FROM benchmark
), windows AS (
    SELECT item_id, n,
        unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)])
            AS phrase
    FROM items WHERE n > 0
), runs AS (
    SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS place,
        unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)])
            AS phrase
    FROM docs JOIN (SELECT DISTINCT n FROM windows) ON n <= len(words)
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + n)) AS word
    FROM runs JOIN windows USING (n, phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS listed
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256,
    coalesce(20 * hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

# DuckDB has no CRC-32, so the documents table must include a precomputed held_out column.
UNIGRAM_BASELINE = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WHITESPACE_SPLIT_WORDS}, ' ')) AS token FROM documents
), counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c), 0) + count(*) + 1 FROM counts)))
        AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""

EXACT_NEAREST_NEIGHBOURS = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_or([x <> 0 FOR x IN embedding])
        AND list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
)
SELECT asked.vec_id AS query_id, found.vec_id
FROM usable asked JOIN usable found ON asked.vec_id % 20 = 0 AND asked.vec_id <> found.vec_id
QUALIFY 20 >= row_number() OVER (
    PARTITION BY query_id ORDER BY list_dot_product(asked.vector, found.vector) DESC, found.vec_id
)
"""
