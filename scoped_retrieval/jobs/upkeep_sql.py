"""DuckDB reference queries for the :mod:`scoped_retrieval.jobs.upkeep` jobs with no tokenizer."""

from scoped_retrieval.jobs.serving_sql import REQUEST_VALIDATE
from scoped_retrieval.jobs.shared_sql import (
    CURRENT_ROWS,
    LATEST_GRANT_DECISIONS,
    DISTINCT_REQUESTS,
    VERSIONS,
    cosine_scores,
    ranked_top_k,
    with_text_vectors,
)

_ROWS_AFTER_GRANTS = f"""(
    WITH merged AS MATERIALIZED {CURRENT_ROWS},
    decided AS (SELECT id, principal, granted FROM merged JOIN {LATEST_GRANT_DECISIONS} USING (parent_id))
    SELECT merged.* REPLACE (names AS access_list)
    FROM merged JOIN (
        SELECT id, list(principal) AS names
        FROM (
            SELECT id, unnest(access_list) AS principal FROM merged
            UNION SELECT id, principal FROM decided WHERE granted
            EXCEPT SELECT id, principal FROM decided WHERE NOT granted)
        GROUP BY id) USING (id))"""

_TEXT_COSINES = cosine_scores(
    with_text_vectors(DISTINCT_REQUESTS, "messages[-1].content"),
    with_text_vectors(_ROWS_AFTER_GRANTS, "chunk"),
    dimension=256,
)

UPDATES_TO_ANSWERS = f"""
    SELECT request_id,
        CASE WHEN error IS NULL THEN coalesce(ids, []) END AS hit_ids,
        CASE WHEN error IS NULL THEN coalesce(texts, []) END AS chunks,
        error
    FROM ({REQUEST_VALIDATE})
    LEFT JOIN (
        SELECT request_id, list(id ORDER BY rank) AS ids, list(chunk ORDER BY rank) AS texts
        FROM {ranked_top_k(_TEXT_COSINES)} JOIN {CURRENT_ROWS} USING (id) GROUP BY request_id
    ) USING (request_id)"""

HISTORY_PURGE = f"""
    SELECT id, commit_version, deleted,
        CASE WHEN NOT marker THEN title END AS title,
        CASE WHEN NOT marker THEN chunk END AS chunk,
        CASE WHEN NOT marker THEN access_list END AS access_list
    FROM (
        SELECT *,
            change_type = 'delete' AS deleted,
            max(commit_version) FILTER (
                committed_at IS NULL OR committed_at <= TIMESTAMPTZ '2025-02-15 00:00:00+00'
            ) OVER (PARTITION BY id) AS base,
            deleted AND commit_version IS NOT DISTINCT FROM base AS marker
        FROM {VERSIONS})
    WHERE base IS NULL OR commit_version >= base"""
