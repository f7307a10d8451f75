"""DuckDB SQL reference queries for :mod:`scoped_retrieval.jobs.serving` on parsed requests."""

from scoped_retrieval.jobs.shared_sql import (
    DECODED_RESPONSES,
    DISTINCT_REQUESTS,
    VALIDATED_COLUMNS,
    cosine_scores,
    ranked_top_k,
    with_text_vectors,
)

REQUEST_VALIDATE = f"SELECT request_id, {VALIDATED_COLUMNS} FROM {DISTINCT_REQUESTS} r"

_TEXT_COSINES = cosine_scores(
    with_text_vectors(DISTINCT_REQUESTS, "messages[-1].content"),
    with_text_vectors("passages", "chunk"),
    dimension=256,
)

RETRIEVE = f"""
    SELECT request_id, CASE WHEN error IS NULL THEN coalesce(texts, []) END AS chunks, error
    FROM ({REQUEST_VALIDATE})
    LEFT JOIN (
        SELECT request_id, list(chunk ORDER BY rank) AS texts
        FROM {ranked_top_k(_TEXT_COSINES)} JOIN passages USING (id) GROUP BY request_id
    ) USING (request_id)"""

_QUERY_VARIANTS = f"""(
    SELECT request_id, 'last' AS choice, messages[-1].content AS query FROM {DISTINCT_REQUESTS}
    UNION ALL
    SELECT request_id, 'last_user', list_filter(messages, lambda m: m.role = 'user')[-1].content
    FROM {DISTINCT_REQUESTS})"""

EMBED_QUERIES = f"""
    SELECT request_id, choice, query, CASE WHEN query IS NOT NULL THEN embedding END AS embedding
    FROM {with_text_vectors(_QUERY_VARIANTS, "query")}"""

RESPONSE_DECODE = f"SELECT * FROM {DECODED_RESPONSES}"
