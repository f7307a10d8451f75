"""DuckDB reference SQL for the jobs in :mod:`scoped_retrieval.jobs.ingest` that need no tokenizer."""

from scoped_retrieval.jobs.shared_sql import (
    DISTINCT_ARTICLES,
    DISTINCT_LATER_ARTICLES,
    normalize_names,
)


def word_windows(articles: str) -> str:
    """Return SQL that splits the ``articles`` relation into 400-word windows with a 20-word overlap."""
    return rf"""
        SELECT id || '_' || (start // 380) AS id, id AS parent_id, (start // 380)::INT AS chunk_no,
            array_to_string(words[start + 1 : start + 400], ' ') AS chunk,
            len(words[start + 1 : start + 400])::INT AS n_words
        FROM (
            SELECT id, words, unnest(range(0, len(words), 380)) AS start
            FROM (SELECT id, regexp_extract_all(text, '[^ \t\n\r\f]+') AS words FROM {articles}))
        WHERE start = 0 OR start + 20 < len(words)"""


CHUNK_WORDS = word_windows(DISTINCT_ARTICLES)

SOURCE_LIMIT = f"""
    SELECT id, CASE WHEN row_number() OVER (ORDER BY id) <= 10 THEN 1 ELSE 2 END AS batch,
        title, text
    FROM {DISTINCT_ARTICLES} ORDER BY id LIMIT 20"""

EXPORT_DIFF = f"""
    SELECT coalesce(a.id, b.id) AS id,
        CASE
            WHEN a.id IS NULL THEN 'new'
            WHEN b.id IS NULL THEN 'removed'
            WHEN a.text IS DISTINCT FROM b.text THEN 'text_changed'
            WHEN a IS DISTINCT FROM b THEN 'metadata_changed'
            ELSE 'unchanged'
        END AS state,
        a.revision_id AS old_revision_id, b.revision_id AS new_revision_id
    FROM {DISTINCT_ARTICLES} a FULL JOIN {DISTINCT_LATER_ARTICLES} b ON a.id = b.id"""

CHUNK_INTEGRITY_CHECK = f"""
    SELECT *, missing_chunks = 0 AND blank_chunks = 0 AND reader_sets = 1 AS sound
    FROM (
        SELECT parent_id, count(*) AS chunks,
            greatest(max(chunk_no)::BIGINT + 1, 0)
                - count(DISTINCT chunk_no) FILTER (chunk_no >= 0) AS missing_chunks,
            count(*) FILTER (chunk IS NULL OR chunk = '') AS blank_chunks,
            count(DISTINCT {normalize_names("access_list")}) AS reader_sets
        FROM passages GROUP BY parent_id)"""
