"""DuckDB reference SQL for the jobs in :mod:`scoped_retrieval.jobs.audits` with exact results."""

from scoped_retrieval.jobs.access_sql import GROUP_CLOSURE
from scoped_retrieval.jobs.search_sql import RETRIEVE_TRUSTED
from scoped_retrieval.jobs.shared_sql import (
    CURRENT_ROWS,
    DECODED_RESPONSES,
    DISTINCT_REQUESTS,
    DISTINCT_RESPONSES,
    TEST_USERS,
    VERSIONS,
    claims,
    cosine_scores,
    effective_principals,
    ranked_top_k,
    readable,
)

_USER_PROBES = f"(SELECT * FROM probes, {TEST_USERS})"
_PROBE_KEYS = "probe_id, principal"
_USER_IN_ACL = "coalesce(list_contains(p.access_list, principal), false)"

ACL_AUDIT = f"""
    WITH hits AS (
        SELECT probe_id, principal, list(id ORDER BY rank) AS ids,
            count(*) FILTER (NOT {_USER_IN_ACL}) AS leaks
        FROM {ranked_top_k(cosine_scores(_USER_PROBES, "passages", _USER_IN_ACL, _PROBE_KEYS), 2, _PROBE_KEYS)}
        LEFT JOIN {CURRENT_ROWS} p USING (id)
        GROUP BY probe_id, principal),
    ideal AS (
        SELECT probe_id, principal, count(*) FILTER (NOT {_USER_IN_ACL}) AS denials
        FROM {ranked_top_k(cosine_scores("probes", "passages", "true", "probe_id"), 2, "probe_id")}
        JOIN passages p USING (id), {TEST_USERS}
        GROUP BY probe_id, principal)
    SELECT probe_id, principal, coalesce(ids, []) AS hit_ids,
        coalesce(denials, 0)::INT AS withheld, coalesce(leaks, 0)::INT AS leaked
    FROM {_USER_PROBES} LEFT JOIN hits USING ({_PROBE_KEYS}) LEFT JOIN ideal USING ({_PROBE_KEYS})"""

ACCESS_EXPLAIN = f"""
    SELECT request_id, rank, id, caller, first(group_name ORDER BY depth, group_name) AS via,
        min(depth) AS steps, count(*) AS routes
    FROM ({RETRIEVE_TRUSTED})
    JOIN {DISTINCT_REQUESTS} USING (request_id) JOIN passages USING (id)
    JOIN (SELECT * FROM ({GROUP_CLOSURE}) UNION SELECT caller, caller, 0 FROM requests)
        ON member_name = caller AND list_contains(access_list, group_name)
    GROUP BY request_id, rank, id, caller"""

CLAIM_AUDIT = f"""
    SELECT request_id, caller, unheld,
        CASE
            WHEN len({claims()}) = 0 THEN 'no_claim'
            WHEN caller IS NULL THEN 'anonymous'
            WHEN len(unheld) > 0 THEN 'overreach'
            ELSE 'ok'
        END AS verdict
    FROM (
        SELECT r.*,
            [name FOR name IN {claims()} IF NOT list_contains(coalesce(held, []), name)] AS unheld
        FROM {DISTINCT_REQUESTS} r LEFT JOIN (
            SELECT member_name AS caller, list(principal) AS held
            FROM {effective_principals("(SELECT caller AS member_name FROM requests)")} GROUP BY member_name
        ) USING (caller)) r"""

SERVED_LEAK_AUDIT = f"""
    SELECT response_id, rank, h.request_id, h.id, p.commit_version,
        CASE
            WHEN r.request_id IS NULL THEN 'no_request'
            WHEN p.id IS NULL THEN 'unknown_passage'
            WHEN p.change_type = 'delete' THEN 'deleted'
            WHEN {readable()} THEN 'allowed'
            ELSE 'leak'
        END AS verdict
    FROM (
        SELECT response_id, request_id, served_at, unnest(hit_ids) AS id,
            generate_subscripts(hit_ids, 1)::INT AS rank
        FROM {DISTINCT_RESPONSES}) h
    LEFT JOIN {DISTINCT_REQUESTS} r ON r.request_id = h.request_id
    LEFT JOIN {VERSIONS} p ON p.id = h.id AND coalesce(p.committed_at <= h.served_at, true)
    QUALIFY row_number() OVER (PARTITION BY response_id, rank ORDER BY p.commit_version DESC) = 1"""

SERVED_TEXT_AUDIT = f"""
    SELECT response_id, rank, h.request_id, count(p.id) AS matches,
        count(*) FILTER ({readable()}) AS readable,
        CASE
            WHEN count(r.request_id) = 0 THEN 'no_request'
            WHEN matches = 0 THEN 'unknown_text'
            WHEN readable > 0 THEN 'allowed'
            ELSE 'leak'
        END AS verdict
    FROM (
        SELECT response_id, request_id, unnest(chunks) AS text,
            generate_subscripts(chunks, 1)::INT AS rank
        FROM {DECODED_RESPONSES}) h
    LEFT JOIN {DISTINCT_REQUESTS} r ON r.request_id = h.request_id
    LEFT JOIN passages p ON p.chunk = h.text
    GROUP BY response_id, rank, h.request_id"""

WITHHELD_DEMAND = f"""
    SELECT p.parent_id, count(*) AS ideal_hits,
        count(*) FILTER (NOT {readable()}) AS withheld_hits,
        count(DISTINCT request_id) FILTER (NOT {readable()}) AS requests,
        count(DISTINCT caller) FILTER (NOT {readable()}) AS callers
    FROM {ranked_top_k(cosine_scores(condition=f"len({claims()}) > 0"))}
    JOIN {DISTINCT_REQUESTS} r USING (request_id) JOIN passages p USING (id)
    GROUP BY p.parent_id HAVING withheld_hits > 0"""

FREQUENT_QUERIES = rf"""
    WITH questions AS (
        SELECT lower(messages[-1].content) AS typed,
            trim(regexp_replace(typed, '[ \t\r\n]+', ' ', 'g'), ' ') AS query
        FROM {DISTINCT_REQUESTS} WHERE query <> '')
    SELECT query, count(*) AS asked FROM questions GROUP BY query
    HAVING count(*) >= 0.003::DOUBLE * (SELECT count(*) FROM questions)"""
