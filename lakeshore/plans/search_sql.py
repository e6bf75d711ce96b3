"""DuckDB reference SQL for the exact search queries, using brute-force pairwise scoring."""

from lakeshore.plans.common_sql import CURRENT_VERSIONS_CTE
from lakeshore.plans.documents_sql import (
    STREAM_INDEX_UPLOADS,
    IS_VALID_EMBEDDING,
    hash_embedding_sql,
)

_HIT_COLUMNS = "query_id, rank, vector_id, doc_id, chunk_id, content, distance"


def _scoring_ctes(
    questions: str = "support_questions",
    passages: str = "doc_embeddings",
    allowed: str = "true",
) -> str:
    return f"""asked AS MATERIALIZED (FROM {questions}), stored AS MATERIALIZED (FROM {passages}),
scored AS (
    SELECT query_id, p.* EXCLUDE (embedding),
           round(1 - list_cosine_similarity(q.embedding, p.embedding), 6) AS distance
    FROM (FROM asked WHERE {IS_VALID_EMBEDDING}) q JOIN (FROM stored WHERE {IS_VALID_EMBEDDING}) p ON {allowed})"""


def _hits_cte(candidates: str = "scored", tie_break: str = "vector_id") -> str:
    return f"""hits AS (
    SELECT *, row_number() OVER (
        PARTITION BY query_id ORDER BY distance, {tie_break})::INTEGER AS rank
    FROM {candidates} QUALIFY rank <= 5)"""


def _embedding_subquery(table: str) -> str:
    return f"(SELECT * REPLACE ({hash_embedding_sql('content')} AS embedding) FROM {table})"


VECTOR_TOPK = f"WITH {_scoring_ctes()}, {_hits_cte()} SELECT {_HIT_COLUMNS} FROM hits"

SEMANTIC_SEARCH = f"""
WITH {_scoring_ctes(_embedding_subquery("support_questions"), _embedding_subquery("doc_embeddings"))}, {_hits_cte()}
SELECT {_HIT_COLUMNS} FROM hits
"""

DOCUMENTS_TO_SEARCH_HITS = f"""
WITH {_scoring_ctes(_embedding_subquery("support_questions"), f"({STREAM_INDEX_UPLOADS})")},
{_hits_cte(tie_break="source_uri, chunk_index")}
SELECT query_id, rank, source_uri, doc_id, chunk_id, content, distance FROM hits
"""

COSINE_RANGE_JOIN = f"""
WITH {_scoring_ctes()} SELECT query_id, vector_id, chunk_id, distance FROM scored WHERE distance <= 0.2
"""

SEARCH_WITHIN_AREA = f"""
WITH {_scoring_ctes(allowed="area IS NULL OR area = string_split(source_uri, '/')[2]")}, {_hits_cte()}
SELECT {_HIT_COLUMNS} FROM hits
"""

STREAM_QUESTION_SEARCH = f"""
WITH {_scoring_ctes(allowed="loaded_at <= asked_at")}, {_hits_cte()} SELECT {_HIT_COLUMNS} FROM hits
"""

SEARCH_TOP_DOCUMENTS = f"""
WITH {_scoring_ctes()},
best AS (
    FROM scored WHERE source_uri IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY query_id, source_uri ORDER BY distance, vector_id) = 1),
{_hits_cte("best")}
SELECT query_id, rank, source_uri, vector_id, chunk_id, distance FROM hits
"""

EXPAND_HIT_PASSAGES = f"""
WITH {_scoring_ctes()}, {_hits_cte()}
SELECT query_id, p.vector_id, bool_or(p.vector_id = h.vector_id) AS is_hit, min(rank) AS best_rank,
       p.source_uri, p.chunk_index, p.content
FROM hits h JOIN doc_embeddings p ON p.vector_id = h.vector_id OR (
    p.source_uri = h.source_uri AND p.loaded_at = h.loaded_at
    AND abs(p.chunk_index - h.chunk_index) = 1)
GROUP BY ALL
"""

RETRIEVAL_CONTEXT = f"""
WITH {_scoring_ctes()}, {_hits_cte()}, {CURRENT_VERSIONS_CTE}
SELECT query_id, q.content AS question, count(rank)::INTEGER AS n_passages,
       coalesce(string_agg(h.content, chr(10) || chr(10) ORDER BY rank), '') AS context,
       min(distance) AS best_distance, segment, country
FROM support_questions q LEFT JOIN hits h USING (query_id)
LEFT JOIN current_versions USING (customer_id)
GROUP BY query_id, q.content, segment, country
"""
