"""DuckDB reference SQL for the jobs in :mod:`scoped_retrieval.jobs.indexing` that need no training."""

from scoped_retrieval.jobs.shared_sql import (
    CURRENT_ROWS,
    VERSIONS,
    normalize_names,
    with_text_vectors,
)

INDEX_CREATE = f"""
    SELECT id, chunk, lang, site, access_list, embedding, 'word-hash-md5-256' AS embedder_id
    FROM {with_text_vectors("passages", "chunk")}"""

INDEX_SYNC = f"""
    SELECT id, chunk, lang, site, access_list, commit_version, embedding
    FROM {with_text_vectors(CURRENT_ROWS, "chunk")}"""

INDEX_DESCRIBE = f"""
    SELECT count(i.id) AS indexed_rows, count(s.id) AS source_rows,
        count(*) FILTER (i.id IS NULL) AS missing_rows,
        count(*) FILTER (s.id IS NULL) AS surplus_rows,
        count(*) FILTER (i.id = s.id AND i.chunk IS DISTINCT FROM s.chunk) AS stale_text,
        count(*) FILTER (
            i.id = s.id AND {normalize_names("i.access_list")} <> {normalize_names("s.access_list")}
        ) AS stale_access,
        (SELECT len(embedding)::INT AS n FROM passages WHERE embedding IS NOT NULL
            GROUP BY n ORDER BY count(*) DESC, n LIMIT 1) AS dimension,
        max(i.commit_version) AS indexed_version,
        (SELECT max(commit_version) FROM {VERSIONS}) AS source_version
    FROM passages i FULL JOIN {CURRENT_ROWS} s ON i.id = s.id"""

SYNC_PLAN = """
    WITH last AS (
        SELECT c.*, count(*) OVER (PARTITION BY c.id) AS pending
        FROM (SELECT DISTINCT ON (id, commit_version) * FROM passage_changes) c
        LEFT JOIN passages p USING (id)
        WHERE p.id IS NULL OR c.commit_version > p.commit_version
        QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY c.commit_version DESC) = 1)
    SELECT ids.id, coalesce(c.pending, 0) AS pending, c.commit_version,
        CASE
            WHEN c.id IS NULL OR (c.change_type = 'delete' AND p.id IS NULL) THEN 'none'
            WHEN c.change_type = 'delete' THEN 'delete'
            WHEN p.id IS NULL THEN 'insert'
            WHEN c.chunk IS DISTINCT FROM p.chunk THEN 'embed'
            WHEN (c.title, c.lang, c.site, c.access_list)
                IS DISTINCT FROM (p.title, p.lang, p.site, p.access_list) THEN 'metadata'
            ELSE 'none'
        END AS net_action
    FROM (SELECT DISTINCT id FROM passage_changes) ids
    LEFT JOIN last c ON c.id = ids.id LEFT JOIN passages p ON p.id = ids.id"""

CHUNK_TABLE_RESTORE = f"""
    SELECT id, parent_id, chunk_no, title, lang, site, chunk, access_list, commit_version
    FROM {VERSIONS}
    WHERE committed_at IS NULL OR committed_at <= TIMESTAMPTZ '2025-02-15 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY commit_version DESC) = 1
        AND change_type <> 'delete'"""

INDEX_VECTOR_CHECK = """
    SELECT site, state, count(*) AS chunks, count(DISTINCT parent_id) AS articles,
        state IN ('ok', 'not_unit') AS searchable
    FROM (
        SELECT site, parent_id,
            CASE
                WHEN embedding IS NULL THEN 'missing'
                WHEN len(embedding) <> 64 THEN 'wrong_dimension'
                WHEN len(list_filter(embedding, lambda x: isfinite(x))) < 64 THEN 'not_finite'
                WHEN len(list_filter(embedding, lambda x: x <> 0)) = 0 THEN 'zero'
                WHEN abs(sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x))) - 1)
                    > 0.01 THEN 'not_unit'
                ELSE 'ok'
            END AS state
        FROM passages)
    GROUP BY site, state"""
