"""DuckDB SQL reference queries for the final states of :mod:`scoped_retrieval.jobs.streams`."""

from scoped_retrieval.jobs.shared_sql import (
    CURRENT_ROWS,
    LATEST_GRANT_DECISIONS,
    DISTINCT_REQUESTS,
    DISTINCT_RESPONSES,
    LATEST_VERSIONS,
    VALIDATED_COLUMNS,
    claims,
    normalize_names,
    readable,
    with_text_vectors,
)

STREAM_INDEX_SYNC = f"""
    SELECT id, commit_version, change_type = 'delete' AS deleted,
        CASE WHEN NOT deleted THEN chunk END AS chunk,
        CASE WHEN NOT deleted THEN access_list END AS access_list,
        CASE WHEN NOT deleted THEN embedding END AS embedding
    FROM {with_text_vectors(LATEST_VERSIONS, "chunk")}"""

STREAM_GRANT_STATE = f"SELECT * FROM {LATEST_GRANT_DECISIONS}"

STREAM_ACL_COVERAGE = f"""
    SELECT principal, count(*) AS chunks, count(DISTINCT parent_id) AS articles
    FROM (SELECT parent_id, unnest({normalize_names("access_list")}) AS principal FROM {CURRENT_ROWS})
    GROUP BY principal"""

STREAM_LEAK_ALERTS = f"""
    SELECT response_id, rank, request_id, caller, id, served_at
    FROM (
        SELECT response_id, request_id, served_at, unnest(hit_ids) AS id,
            generate_subscripts(hit_ids, 1)::INT AS rank
        FROM {DISTINCT_RESPONSES})
    JOIN {DISTINCT_REQUESTS} r USING (request_id) JOIN passages p USING (id)
    WHERE served_at BETWEEN received_at - INTERVAL 1 MINUTE AND received_at + INTERVAL 10 MINUTE
        AND NOT {readable()}"""

STREAM_UNANSWERED_REQUESTS = f"""
    SELECT r.request_id, received_at, caller, count(response_id) AS failures,
        last(status_code ORDER BY served_at, response_id) AS last_status
    FROM {DISTINCT_REQUESTS} r LEFT JOIN {DISTINCT_RESPONSES} s ON s.request_id = r.request_id
        AND served_at BETWEEN received_at - INTERVAL 1 MINUTE AND received_at + INTERVAL 2 MINUTE
    GROUP BY r.request_id, received_at, caller
    HAVING count(*) FILTER (status_code = 200) = 0"""

STREAM_REQUEST_WINDOWS = f"""
    SELECT to_timestamp((floor(epoch_us(received_at) / 1800e6) - back) * 1800) AS window_start,
        principal, count(*) AS requests, count(DISTINCT caller) AS callers, count(error) AS rejected
    FROM (
        SELECT *, unnest(CASE WHEN len(principals) = 0 THEN [NULL] ELSE principals END) AS principal
        FROM (SELECT received_at, caller, {VALIDATED_COLUMNS} FROM {DISTINCT_REQUESTS} r)
    ), (SELECT unnest([0, 1]) AS back)
    GROUP BY window_start, principal"""

STREAM_CALLER_SESSIONS = f"""
    SELECT caller, min(received_at) AS started_at, max(received_at) AS ended_at,
        count(*) AS requests, count(DISTINCT claim) FILTER (len(claim) > 0) AS claims,
        {normalize_names("flatten(list(claim))")} AS principals
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY caller ORDER BY received_at) AS session
        FROM (
            SELECT caller, received_at, {claims()} AS claim,
                received_at - INTERVAL 30 MINUTE
                    > lag(received_at) OVER (PARTITION BY caller ORDER BY received_at) AS opens
            FROM {DISTINCT_REQUESTS} r WHERE caller IS NOT NULL))
    GROUP BY caller, session"""
