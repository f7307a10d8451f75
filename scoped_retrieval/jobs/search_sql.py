"""DuckDB SQL reference queries for the exact results of :mod:`scoped_retrieval.jobs.search`."""

from scoped_retrieval.jobs.shared_sql import (
    DISTINCT_REQUESTS,
    NEAREST_TWO,
    VERSIONS,
    claims,
    cosine_scores,
    effective_principals,
    matches_metadata_filters,
    permitted,
    ranked_top_k,
    readable,
    usable,
    words,
)

KNN_JOIN = f"SELECT request_id, rank, id, score FROM {NEAREST_TWO}"

RETRIEVE_ABOVE_THRESHOLD = f"""
    SELECT request_id, rank, id, score FROM {ranked_top_k(cosine_scores(), k=None)}
    WHERE round(score, 9) >= 0.75"""

_BEST_OF_ARTICLE = f"(SELECT * EXCLUDE (rank) FROM {ranked_top_k(cosine_scores(), 1, 'request_id, parent_id')})"

RETRIEVE_DISTINCT_ARTICLES = f"""
    SELECT request_id, rank, id, parent_id, score FROM {ranked_top_k(_BEST_OF_ARTICLE)}"""

SIMILARITY_TOPK = f"""
    WITH q AS MATERIALIZED {usable("probes")}, p AS MATERIALIZED {usable("passages")},
    scored AS (
        SELECT probe_id, metric, id, chunk,
            CASE metric
                WHEN 'cosine' THEN list_cosine_similarity(q.vector, p.vector)
                WHEN 'dot' THEN list_dot_product(q.vector, p.vector)
                ELSE list_distance(q.vector, p.vector) ** 2
            END AS score
        FROM q, p, (SELECT unnest(['cosine', 'dot', 'l2']) AS metric)
        WHERE list_contains(p.access_list, 'user_b'))
    SELECT probe_id, metric,
        (row_number() OVER (
            PARTITION BY probe_id, metric
            ORDER BY round(CASE metric WHEN 'l2' THEN score ELSE -score END, 9), id))::INT AS rank,
        id, score, chunk
    FROM scored QUALIFY rank <= 2"""

RETRIEVE_WITH_CONTEXT = f"""
    SELECT request_id, rank, p.id, p.parent_id, p.title, p.site, p.chunk,
        CASE WHEN {permitted("earlier")} THEN earlier.chunk END AS chunk_before,
        CASE WHEN {permitted("later")} THEN later.chunk END AS chunk_after
    FROM {NEAREST_TWO} h
    JOIN {DISTINCT_REQUESTS} r USING (request_id)
    JOIN passages p ON p.id = h.id
    LEFT JOIN passages earlier
        ON earlier.parent_id = p.parent_id AND earlier.chunk_no = p.chunk_no::BIGINT - 1
    LEFT JOIN passages later
        ON later.parent_id = p.parent_id AND later.chunk_no = p.chunk_no::BIGINT + 1"""

_TRUSTED_REQUESTS = f"""(
    SELECT r.*, effective FROM {DISTINCT_REQUESTS} r JOIN (
        SELECT request_id, list(principal) AS effective
        FROM {DISTINCT_REQUESTS} r
        JOIN {effective_principals("(SELECT caller AS member_name FROM requests)")} ON member_name = caller
        WHERE len({claims()}) = 0 OR list_contains({claims()}, principal)
        GROUP BY request_id
    ) USING (request_id))"""

_TRUSTED = f"list_has_any(p.access_list, r.effective) AND {matches_metadata_filters()}"

RETRIEVE_TRUSTED = f"""
    SELECT request_id, rank, id, score
    FROM {ranked_top_k(cosine_scores(_TRUSTED_REQUESTS, condition=_TRUSTED))}"""

_SUPERSEDED_VERSIONS = f"""(
    SELECT *, (
        SELECT min(coalesce(later.committed_at, TIMESTAMPTZ '-infinity')) FROM {VERSIONS} later
        WHERE later.id = v.id AND later.commit_version > v.commit_version) AS superseded_at
    FROM {VERSIONS} v WHERE change_type <> 'delete')"""

_IN_FORCE = f"""{permitted()}
    AND coalesce(p.committed_at <= r.received_at, true)
    AND coalesce(p.superseded_at > r.received_at, true)"""

RETRIEVE_AS_OF = f"""
    SELECT request_id, rank, id, commit_version, score
    FROM {ranked_top_k(cosine_scores(passages=_SUPERSEDED_VERSIONS, condition=_IN_FORCE))}"""

RETRIEVE_DIVERSE = f"""
    WITH pool AS MATERIALIZED (
        SELECT request_id, rank, id, score, embedding::DOUBLE[] AS vector
        FROM {ranked_top_k(cosine_scores(), k=20)} JOIN passages USING (id))
    SELECT request_id, rank, id, score FROM pool WHERE rank = 1
    UNION ALL
    SELECT request_id, 2, other.id, other.score
    FROM pool other JOIN pool best USING (request_id)
    WHERE other.rank > 1 AND best.rank = 1
    QUALIFY row_number() OVER (
        PARTITION BY request_id
        ORDER BY
            round((other.score - list_cosine_similarity(other.vector, best.vector)) / 2, 9) DESC,
            other.id) = 1"""

_BM25_SCORES = f"""(
    WITH occurrences AS (SELECT id, unnest({words("chunk")}) AS word FROM passages),
    lengths AS (SELECT id, count(*) AS length FROM occurrences GROUP BY id),
    corpus AS (SELECT count(*) AS size, avg(length) AS mean_length FROM lengths),
    postings AS (
        SELECT id, word, count(*)::DOUBLE AS f, count(*) OVER (PARTITION BY word)::DOUBLE AS n
        FROM occurrences GROUP BY id, word),
    asked AS (
        SELECT request_id, unnest(list_distinct({words("messages[-1].content")})) AS word
        FROM {DISTINCT_REQUESTS}),
    allowed AS MATERIALIZED (
        SELECT request_id, id FROM {DISTINCT_REQUESTS} r JOIN passages p ON {permitted()})
    SELECT request_id, id,
        sum(ln(1 + (size - n + 0.5) / (n + 0.5))
            * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
    FROM allowed JOIN asked USING (request_id) JOIN postings USING (id, word)
        JOIN lengths USING (id), corpus
    GROUP BY request_id, id)"""

RETRIEVE_KEYWORD = (
    f"SELECT request_id, rank, id, score FROM {ranked_top_k(_BM25_SCORES)}"
)

_FUSED_SCORES = f"""(
    WITH v AS MATERIALIZED {ranked_top_k(cosine_scores(), k=20)}, k AS MATERIALIZED {ranked_top_k(_BM25_SCORES, k=20)}
    SELECT request_id, id, v.rank AS vector_rank, k.rank AS keyword_rank,
        coalesce(1 / (60 + v.rank), 0) + coalesce(1 / (60 + k.rank), 0) AS score
    FROM v FULL JOIN k USING (request_id, id))"""

RETRIEVE_HYBRID = f"""
    SELECT request_id, rank, id, score, vector_rank, keyword_rank FROM {ranked_top_k(_FUSED_SCORES)}"""

_NARROWED = f"""(
    SELECT judgment_id, filter_column, r.filters, r.embedding,
        if(filter_column = 'title', p.title, p.parent_id::VARCHAR) AS wanted
    FROM judgments JOIN {DISTINCT_REQUESTS} r USING (request_id)
        JOIN passages p ON p.id = passage_id,
        (VALUES ('title'), ('parent_id')) AS columns(filter_column))"""

_VALUES = """MAP {
    'lang': p.lang, 'site': p.site, 'title': p.title, 'parent_id': p.parent_id::VARCHAR}"""

_WITHIN = f"""r.wanted IN (p.title, p.parent_id::VARCHAR) AND {readable()}
    AND ({_VALUES})[r.filter_column] = r.wanted
    AND len(list_filter(map_entries(r.filters), lambda f:
        f.key NOT IN ('access_list', r.filter_column)
        AND NOT coalesce(list_contains(f.value, ({_VALUES})[f.key]), false))) = 0"""

_JUDGMENT_KEYS = "judgment_id, filter_column"

RETRIEVE_BY_COLUMNS = f"""
    SELECT {_JUDGMENT_KEYS}, coalesce(ids, []) AS hit_ids
    FROM {_NARROWED} LEFT JOIN (
        SELECT {_JUDGMENT_KEYS}, list(id ORDER BY rank) AS ids
        FROM {ranked_top_k(cosine_scores(_NARROWED, condition=_WITHIN, keys=_JUDGMENT_KEYS), 2, _JUDGMENT_KEYS)}
        GROUP BY ALL) USING ({_JUDGMENT_KEYS})"""
