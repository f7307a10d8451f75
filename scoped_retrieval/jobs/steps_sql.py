"""DuckDB SQL reference queries for the :mod:`scoped_retrieval.jobs.steps` that need no tokenizer."""

from scoped_retrieval.jobs.indexing_sql import INDEX_CREATE
from scoped_retrieval.jobs.ingest_sql import CHUNK_WORDS, word_windows
from scoped_retrieval.jobs.shared_sql import (
    DECODED_RESPONSES,
    DISTINCT_ARTICLES,
    DISTINCT_LATER_ARTICLES,
    DISTINCT_REQUESTS,
    NEAREST_TWO,
    normalize_names,
)


def _regex_chunks_sql(pattern: str, extra_columns: str = "") -> str:
    return f"""
        SELECT id || '_' || chunk_no AS id, id AS parent_id, chunk_no, {extra_columns} chunk
        FROM (
            SELECT *, unnest(pieces) AS chunk, generate_subscripts(pieces, 1)::INT - 1 AS chunk_no
            FROM (
                SELECT *, regexp_extract_all(text, '{pattern}') AS pieces
                FROM {DISTINCT_ARTICLES}))"""


SOURCE_SCAN = "SELECT * FROM articles"

NEW_ROWS = "SELECT * FROM articles_next EXCEPT ALL SELECT * FROM articles"

CHUNK_UDF = _regex_chunks_sql(r"[^ \t\r\n.!?][^\r\n.!?]*[.!?]*")

CHUNK_EXPLODE = _regex_chunks_sql(r"[^\r\n]+", "title,")

CHUNK_ORDINAL = f"""
    SELECT id, chunk_no, chunk_no * 380 AS first_word, chunk_no * 380 + n_words - 1 AS last_word
    FROM ({CHUNK_WORDS})"""

CHUNK_PARENT = f"""
    SELECT c.id, parent_id, revision_id
    FROM ({CHUNK_WORDS}) c JOIN {DISTINCT_ARTICLES} a ON a.id = c.parent_id"""

CHUNK_KEY = """
    SELECT id, parent_id || '_' || chunk_no AS expected_id, expected_id = id AS matches
    FROM passages"""

ACL_STAMP = f"""
    SELECT id, a.site, readers AS access_list,
        CASE
            WHEN a.site IS NULL THEN 'no_site'
            WHEN s.site IS NULL THEN 'unknown_site'
            WHEN len(readers) = 0 THEN 'no_readers'
        END AS reason
    FROM {DISTINCT_ARTICLES} a
    LEFT JOIN (SELECT site, {normalize_names("access_list")} AS readers FROM sites) s ON s.site = a.site"""

TABLE_OVERWRITE = word_windows(DISTINCT_LATER_ARTICLES)

TABLE_APPEND = word_windows(f"""(
    SELECT * FROM {DISTINCT_ARTICLES}
    UNION ALL
    SELECT * FROM {DISTINCT_LATER_ARTICLES} ANTI JOIN articles USING (id))""")

TABLE_DROP = f"""
    SELECT parent_id, count(*) AS chunks, true AS dropped FROM ({CHUNK_WORDS}) GROUP BY parent_id"""

EMBED_CHUNKS = f"SELECT id, embedding FROM ({INDEX_CREATE})"

INDEX_OPEN = f"""
    SELECT site, embedder_id, len(embedding)::INT AS dimension, count(*) AS chunks
    FROM ({INDEX_CREATE}) GROUP BY ALL"""

REQUEST_PROJECT = f"""
    SELECT request_id, messages,
        list_sort(list_transform(
            map_entries(filters), lambda f: struct_pack(name := f.key, accepted := f.value)
        )) AS filters
    FROM {DISTINCT_REQUESTS}"""

REQUEST_JSON = REQUEST_PROJECT

LAST_MESSAGE = f"""
    SELECT request_id, messages[-1].content AS query,
        list_filter(messages, lambda m: m.role = 'user')[-1].content AS user_query
    FROM {DISTINCT_REQUESTS}"""

RESPONSE_JSON = f"SELECT request_id, chunks, error FROM {DECODED_RESPONSES}"

RESULT_PROJECT = f"""
    SELECT request_id, rank, id, score, title, chunk FROM {NEAREST_TWO} JOIN passages USING (id)"""

COLLECT_CHUNKS = f"""
    SELECT request_id, coalesce(texts, []) AS chunks
    FROM {DISTINCT_REQUESTS} LEFT JOIN (
        SELECT request_id, list(chunk ORDER BY rank) AS texts
        FROM ({RESULT_PROJECT}) GROUP BY request_id
    ) USING (request_id)"""
