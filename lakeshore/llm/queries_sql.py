"""DuckDB reference implementations of the queries that can be expressed in SQL."""

_WORDS_SQL_TEMPLATE = r"""
    regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^{separators}]+')"""
_WHITESPACE_WORDS_SQL = _WORDS_SQL_TEMPLATE.format(separators=r"\x20\x09-\x0D")
_ALPHANUMERIC_WORDS_SQL = _WORDS_SQL_TEMPLATE.format(
    separators=r"\x00-\x2F\x3A-\x60\x7B-\x7F"
)

# Bitwise CRC-32 of the id's decimal string, using the reversed polynomial 0xEDB88320.
_ID_CHECKSUM_SQL = """
    xor(4294967295, list_reduce(
        flatten([[(ascii(c) >> b) & 1 FOR b IN range(8)] FOR c IN split(doc_id::VARCHAR, '')]),
        lambda crc, b: xor(crc >> 1, 3988292384 * (xor(crc, b) & 1)), 4294967295))"""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.steps, v.steps)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""

# The language model output columns that do not depend on sampling.
WORD_COUNT_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WHITESPACE_WORDS_SQL}, ' end')) AS token
    FROM (SELECT *, {_ID_CHECKSUM_SQL} % 5 = 1 AS held_out FROM documents)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5)
        / (SELECT coalesce(sum(c), 0) + 0.5 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

BALANCED_SHARDS = """
WITH sized AS (
    SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents
), cut AS (
    SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * 4 // sum(size) OVER ())::INT AS shard
    FROM sized
)
SELECT *, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot FROM cut
"""

BENCHMARK_HITS = f"""
WITH texts AS (
    SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS_SQL} AS words, least(len(words), 13) AS width
    FROM benchmark
    WHERE len(words) > 0
), windows AS (
    SELECT item, unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items
), ahead AS (
    SELECT doc_id, first, list(word) OVER (
        PARTITION BY doc_id ORDER BY first ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS first FROM texts)
), runs AS (
    SELECT doc_id, width, first, words[:width] AS run
    FROM ahead JOIN (SELECT DISTINCT width FROM items) ON width <= len(words)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS found
    FROM (SELECT *, unnest(range(first, first + width)) AS place FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM (SELECT doc_id, {_WHITESPACE_WORDS_SQL} AS words FROM documents)
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed
    QUALIFY place = 0 OR place + 5 <= n_words
), sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), held AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM held a JOIN held b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
)
SELECT doc_id, size AS n_shingles, min(origin) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY ALL
"""
