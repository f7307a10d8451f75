"""DuckDB reference SQL for the jobs in :mod:`scoped_retrieval.jobs.quality` that need no training."""

from scoped_retrieval.jobs.shared_sql import (
    CURRENT_ROWS,
    DISTINCT_REQUESTS,
    NEAREST_TWO,
    TEST_USERS,
    cosine_scores,
    permitted,
    ranked_top_k,
    with_text_vectors,
)

RETRIEVAL_QUALITY = f"""
    SELECT request_id, count(*) AS relevant, count(*) FILTER ({permitted()}) AS reachable,
        count(rank) AS found, found / nullif(reachable, 0) AS recall,
        coalesce(1 / min(rank), 0) AS reciprocal_rank
    FROM (
        SELECT request_id, passage_id AS id FROM judgments GROUP BY request_id, passage_id
        HAVING count(*) FILTER (relevant) > count(*) FILTER (NOT relevant))
    JOIN {DISTINCT_REQUESTS} r USING (request_id) JOIN passages p USING (id)
    LEFT JOIN {NEAREST_TWO} USING (request_id, id)
    GROUP BY request_id"""

ANSWER_DRIFT_AFTER_SYNC = f"""
    WITH earlier AS (
        SELECT request_id, list(id ORDER BY rank) AS ids,
            count(*) FILTER (NOT {permitted()}) AS gone,
            count(*) FILTER ({permitted()} AND p.chunk IS DISTINCT FROM old.chunk) AS edited
        FROM {NEAREST_TWO} JOIN {DISTINCT_REQUESTS} r USING (request_id)
        JOIN passages old USING (id) LEFT JOIN {CURRENT_ROWS} p USING (id)
        GROUP BY request_id),
    later AS (
        SELECT request_id, list(id ORDER BY rank) AS ids
        FROM {ranked_top_k(cosine_scores(passages=CURRENT_ROWS))} GROUP BY request_id)
    SELECT request_id,
        coalesce(earlier.ids, []) AS before_ids, coalesce(later.ids, []) AS after_ids,
        coalesce(gone, 0)::INT AS withdrawn, coalesce(edited, 0)::INT AS rewritten,
        before_ids <> after_ids OR rewritten > 0 AS changed
    FROM {DISTINCT_REQUESTS}
    LEFT JOIN earlier USING (request_id) LEFT JOIN later USING (request_id)"""


def _probe_hits_sql(probes: str, passages: str, dimension: int) -> str:
    keys = "probe_id, principal"
    queries = f"(SELECT * FROM {probes}, {TEST_USERS})"
    scored = cosine_scores(
        queries, passages, "list_contains(p.access_list, principal)", keys, dimension
    )
    hits = ranked_top_k(scored, 2, keys)
    return f"(SELECT {keys}, list(id ORDER BY rank) AS ids FROM {hits} GROUP BY ALL)"


_TEXT_PROBE_HITS = _probe_hits_sql(
    with_text_vectors("probes", "question"), with_text_vectors("passages", "chunk"), 256
)

EMBEDDER_SWAP_COMPARE = f"""
    SELECT probe_id, principal, coalesce(m.ids, []) AS model_ids, coalesce(t.ids, []) AS text_ids,
        len(list_intersect(model_ids, text_ids))::INT AS shared,
        coalesce(model_ids[1] = text_ids[1], false) AS same_top
    FROM (SELECT * FROM probes, {TEST_USERS})
    LEFT JOIN {_probe_hits_sql("probes", "passages", 64)} m USING (probe_id, principal)
    LEFT JOIN {_TEXT_PROBE_HITS} t USING (probe_id, principal)"""
