"""DuckDB reference SQL for the document queries."""

from lakeshore.plans.api_sql import ENVELOPES_CTE
from lakeshore.plans.common_sql import LOAD_TIME

LATEST_UPLOADS = """(
    FROM support_docs
    QUALIFY row_number() OVER (PARTITION BY source_uri ORDER BY upload_id DESC) = 1)"""

IS_VALID_EMBEDDING = """coalesce(len(embedding) = 64
    AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
    AND len(list_filter(embedding, lambda x: x != 0)) > 0, false)"""


def hash_embedding_sql(text: str) -> str:
    """Return SQL that computes the offline hashing model's embedding of ``text``."""
    token_hashes = rf"""list_transform(regexp_extract_all(lower({text}), '[\pL\pN]+'),
        lambda word: ('0x' || md5(word)[:8])::BIGINT)"""
    return f"""CASE WHEN {text} IS NOT NULL THEN list_transform([{token_hashes}], lambda hashes:
        list_transform(range(64), lambda component: coalesce(list_sum(list_transform(
            list_filter(hashes, lambda h: h % 64 = component),
            lambda h: CASE WHEN h >= 2147483648 THEN -1 ELSE 1 END)), 0)::DOUBLE))[1] END"""


def _split_oversized_sql(texts_expr: str, separator: str, chunk_size: int) -> str:
    """Return SQL that splits oversized texts and greedily packs the pieces into chunks.

    The accumulator's last element is the chunk being built.
    """
    return f"""flatten(list_transform({texts_expr}, lambda whole: CASE
        WHEN length(whole) <= {chunk_size} THEN [whole]
        ELSE list_filter(
            list_reduce(
                list_transform(string_split(whole, {separator}), lambda piece: [piece]),
                lambda done, piece: CASE
                    WHEN done[-1] = '' THEN done[:-2] || piece
                    WHEN length(done[-1] || {separator} || piece[1]) <= {chunk_size}
                    THEN done[:-2] || [done[-1] || {separator} || piece[1]]
                    ELSE done || piece END),
            lambda chunk: chunk != '') END))"""


def chunks(uploads_relation: str, chunk_size: int, overlap: int) -> str:
    """Return the CTEs that split the uploads into a ``chunks`` relation."""
    texts_expr = "[body]"
    for separator in ("chr(10) || chr(10)", "chr(10)", "' '"):
        texts_expr = _split_oversized_sql(texts_expr, separator, chunk_size)
    return f"""cut AS (
    SELECT upload_id, source_uri, unnest(list) AS chunk,
           generate_subscripts(list, 1) - 1 AS chunk_index
    FROM (SELECT *, flatten(list_transform({texts_expr}, lambda word: list_transform(
              range(0, length(word), {chunk_size}), lambda n: word[n + 1:n + {chunk_size}]))) AS list
          FROM {uploads_relation})),
chunks AS (
    SELECT *, coalesce(right(lag(chunk) OVER (PARTITION BY upload_id ORDER BY chunk_index),
                             {overlap}), '') AS prefix,
           prefix || chunk AS content, string_split(source_uri, '/')[-1] AS doc_id,
           doc_id || '_chunk_' || chunk_index AS chunk_id
    FROM cut)"""


INDEX_SUPPORT_DOCUMENTS = f"""
WITH {chunks(LATEST_UPLOADS, 800, 100)}
SELECT source_uri, chunk_index, chunk_id AS id, content AS text,
       length(content) AS character_count, {hash_embedding_sql("content")} AS embedding
FROM chunks
"""

BUILD_VECTOR_TABLE = f"""
WITH {chunks("support_docs", 800, 100)}
SELECT chunk_id, doc_id, source_uri, chunk_index, content, {hash_embedding_sql("content")} AS embedding
FROM chunks
"""

STREAM_INDEX_UPLOADS = f"""
WITH {chunks(LATEST_UPLOADS, 800, 100)}
SELECT source_uri, chunk_index, upload_id, chunk_id, doc_id, content,
       {hash_embedding_sql("content")} AS embedding
FROM chunks
"""

CHUNK_DOCUMENTS = f"""
WITH {chunks("support_docs", 800, 0)}
SELECT upload_id, chunk_index, chunk AS text, length(chunk) AS n_chars FROM chunks
"""

CHUNK_WITH_OVERLAP = f"""
WITH {chunks("support_docs", 200, 30)}
SELECT upload_id, chunk_index, content AS text, length(prefix) AS overlap_chars,
       length(content) AS character_count
FROM chunks
"""

EMBED_CHUNKS = f"SELECT vector_id, {hash_embedding_sql('content')} AS embedding FROM doc_embeddings"

EMBED_CHUNKS_WITH_MODEL = f"""
SELECT 'passage' AS kind, vector_id AS id, {hash_embedding_sql("content")} AS embedding FROM doc_embeddings
UNION ALL SELECT 'question', query_id, {hash_embedding_sql("content")} FROM support_questions
"""

LOAD_COUNTS = f"""
WITH {ENVELOPES_CTE}, {chunks("support_docs", 800, 0)}
SELECT 'records' AS stage, response_id::VARCHAR AS unit, len(data) AS n
FROM envelopes WHERE data IS NOT NULL
UNION ALL SELECT 'vectors', source_uri, count(*) FROM doc_embeddings GROUP BY source_uri
UNION ALL SELECT 'chunks', upload_id::VARCHAR, count(chunk)
FROM support_docs LEFT JOIN chunks USING (upload_id) GROUP BY upload_id
"""

EXPORT_EMBEDDINGS_JSONL = """
SELECT 'embeddings/' || replace(doc_id, '.', '_') || '_embeddings.jsonl' AS output_name,
       chunk_id AS id, content AS text, embedding, source_uri, chunk_index,
       length(content) AS character_count
FROM doc_embeddings
"""

COMPACT_VECTOR_TABLE = """
SELECT source_uri, chunk_index, vector_id, chunk_id, content, embedding FROM doc_embeddings
WHERE source_uri IS NOT NULL AND chunk_index IS NOT NULL
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY source_uri)
    AND vector_id = max(vector_id) OVER (PARTITION BY source_uri, loaded_at, chunk_index)
"""

AUDIT_VECTOR_TABLE = f"""
SELECT source_uri, count(*) AS n_rows, count(DISTINCT loaded_at) AS n_loads,
       count(*) FILTER (NOT usable) AS n_unusable,
       count(chunk_index) - count(DISTINCT chunk_index) AS n_repeated,
       greatest(max(chunk_index) + 1, 0) - count(DISTINCT chunk_index) FILTER (chunk_index >= 0)
           AS n_missing,
       count(*) FILTER (collides) AS n_colliding
FROM (SELECT *, {IS_VALID_EMBEDDING} AS usable, EXISTS (
          FROM doc_embeddings o WHERE o.chunk_id = v.chunk_id AND o.source_uri IS NOT NULL
          AND o.source_uri IS DISTINCT FROM v.source_uri) AS collides
      FROM doc_embeddings v)
GROUP BY source_uri
"""

PLAN_INDEX_REFRESH = f"""
WITH loads AS (
    SELECT source_uri, count(*) AS n, max(loaded_at) AS loaded_at
    FROM doc_embeddings WHERE source_uri IS NOT NULL GROUP BY source_uri),
indexed AS (
    SELECT source_uri, n, (SELECT body FROM support_docs d
                           WHERE d.source_uri = l.source_uri AND uploaded_at <= loaded_at
                           ORDER BY upload_id DESC LIMIT 1) AS indexed_body
    FROM loads l)
SELECT source_uri, upload_id, coalesce(n, 0) AS n_vectors,
       CASE WHEN coalesce(body, '') = '' THEN CASE WHEN n > 0 THEN 'delete' ELSE 'none' END
            WHEN n IS NULL THEN 'index' WHEN body = indexed_body THEN 'none'
            ELSE 'reindex' END AS action
FROM {LATEST_UPLOADS} FULL JOIN indexed USING (source_uri)
"""

# The vector table after applying the refresh plan. New row ids are arbitrary, so left null.
VECTORS_AFTER_REFRESH = f"""
WITH plan AS ({PLAN_INDEX_REFRESH}),
changed AS (FROM support_docs SEMI JOIN (FROM plan WHERE action LIKE '%index') USING (upload_id)),
{chunks("changed", 800, 100)}
FROM (FROM doc_embeddings ANTI JOIN (FROM plan WHERE action != 'none') USING (source_uri)
      QUALIFY source_uri IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY source_uri))
UNION ALL
SELECT NULL, chunk_id, doc_id, source_uri, chunk_index, content, {hash_embedding_sql("content")},
       greatest(uploaded_at, {LOAD_TIME})
FROM chunks JOIN changed USING (upload_id, source_uri)
"""
