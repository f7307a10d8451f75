"""DuckDB SQL reference queries for :mod:`scoped_retrieval.jobs.access`."""

from scoped_retrieval.jobs.shared_sql import (
    CURRENT_ROWS,
    LATEST_GRANT_DECISIONS,
    DISTINCT_REQUESTS,
    USERS,
    VERSIONS,
    effective_principals,
    normalize_names,
    matches_metadata_filters,
    readable,
)

_READERS = normalize_names("access_list")
_PASSAGE_PRINCIPALS = (
    f"(SELECT id, parent_id, chunk, unnest({_READERS}) AS principal FROM passages)"
)

ACL_FILTER = """
    SELECT audience, id, parent_id, chunk
    FROM passages JOIN (VALUES
        ('user_a', ['user_a']), ('user_b', ['user_b']), ('user_c', ['user_c']),
        ('user_a_staff', ['user_a', 'all_staff'])
    ) audiences(audience, names) ON list_has_any(access_list, names)"""

METADATA_FILTER = f"""
    SELECT request_id, count(p.id) AS readable,
        count(p.id) FILTER ({matches_metadata_filters()}) AS permitted
    FROM {DISTINCT_REQUESTS} r LEFT JOIN passages p ON {readable()}
    GROUP BY request_id"""

ACL_COVERAGE = f"""
    SELECT principal, count(*) AS chunks, count(DISTINCT parent_id) AS articles,
        count(*) / (SELECT count(*) FROM passages) AS share,
        count(*) = (SELECT count(*) FROM passages) AS reads_all
    FROM {_PASSAGE_PRINCIPALS} GROUP BY principal"""

ACL_CLASSES = f"""
    SELECT {_READERS} AS readers, count(*) AS chunks, count(DISTINCT parent_id) AS articles,
        count(DISTINCT site) AS sites
    FROM passages GROUP BY readers"""

ACL_APPLY_GRANTS = f"""
    WITH decided AS (
        SELECT id, principal, granted FROM passages JOIN {LATEST_GRANT_DECISIONS} USING (parent_id)),
    after AS (
        SELECT id, list(principal ORDER BY principal) AS names
        FROM (
            SELECT id, principal FROM {_PASSAGE_PRINCIPALS}
            UNION SELECT id, principal FROM decided WHERE granted
            EXCEPT SELECT id, principal FROM decided WHERE NOT granted)
        GROUP BY id)
    SELECT id, parent_id, coalesce(names, []) AS access_list,
        coalesce(names, []) <> {normalize_names("p.access_list")} AS changed
    FROM passages p LEFT JOIN after USING (id)"""

ACL_HISTORY = f"""
    WITH states AS (
        SELECT v.id, v.commit_version, v.committed_at,
            CASE WHEN change_type <> 'delete' THEN {normalize_names("v.access_list")} END AS readers,
            row_number() OVER (PARTITION BY v.id ORDER BY v.commit_version) AS step
        FROM {VERSIONS} v LEFT JOIN passages p USING (id)
        WHERE p.id IS NULL OR v.commit_version >= p.commit_version),
    runs AS (
        SELECT id, principal, min(step) AS first_step, max(step) AS last_step
        FROM (
            SELECT *, step - row_number() OVER (PARTITION BY id, principal ORDER BY step) AS run
            FROM (SELECT id, step, unnest(readers) AS principal FROM states))
        GROUP BY id, principal, run)
    SELECT runs.id, principal, opening.commit_version AS from_version,
        closing.commit_version AS to_version, opening.committed_at AS granted_at,
        closing.committed_at AS revoked_at
    FROM runs
    JOIN states opening ON opening.id = runs.id AND opening.step = first_step
    LEFT JOIN states closing ON closing.id = runs.id AND closing.step = last_step + 1"""

ACL_STALE_EXPOSURE = f"""
    SELECT principal, count(old.id) AS indexed, count(new.id) AS entitled,
        count(*) FILTER (new.id IS NULL) AS exposed,
        count(old.id) FILTER (old.id NOT IN (SELECT id FROM {CURRENT_ROWS})) AS exposed_deleted,
        count(*) FILTER (old.id IS NULL) AS awaiting
    FROM {_PASSAGE_PRINCIPALS} old
    FULL JOIN (SELECT id, unnest({_READERS}) AS principal FROM {CURRENT_ROWS}) new
        USING (id, principal)
    GROUP BY principal"""

ACL_ORPHANS = f"""
    SELECT id, parent_id, site, {_READERS} AS dead_names,
        CASE WHEN len({_READERS}) = 0 THEN 'no_names' ELSE 'no_users' END AS reason
    FROM passages
    WHERE id NOT IN (SELECT id FROM {_PASSAGE_PRINCIPALS} SEMI JOIN {effective_principals(USERS)} USING (principal))"""

ACL_COPY_CONFLICTS = f"""
    SELECT id, parent_id, copies, count(*) AS extra_readers, min(principal) AS first_extra
    FROM (SELECT *, count(*) OVER (PARTITION BY chunk) AS copies FROM passages WHERE chunk <> '')
    JOIN (SELECT DISTINCT chunk, principal FROM {_PASSAGE_PRINCIPALS}) USING (chunk)
    WHERE NOT list_contains({_READERS}, principal)
    GROUP BY id, parent_id, copies"""

ACCESS_DOMAINS = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT DISTINCT a.principal AS name, b.principal AS other
        FROM {_PASSAGE_PRINCIPALS} a JOIN {_PASSAGE_PRINCIPALS} b USING (id)),
    reached(origin, name) AS (
        SELECT name, name FROM links GROUP BY name HAVING name = min(other)
        UNION
        SELECT origin, other FROM reached JOIN links USING (name)),
    domains AS (
        SELECT name, min(origin) AS domain_name,
            count(*) OVER (PARTITION BY min(origin)) AS principals
        FROM reached GROUP BY name)
    SELECT id, domain_name, coalesce(principals, 0) AS principals
    FROM passages LEFT JOIN domains ON name = list_max(access_list)"""

GROUP_CLOSURE = """
    WITH RECURSIVE paths(member_name, group_name, depth) USING KEY (member_name, group_name) AS (
        SELECT DISTINCT member_name, group_name, 1 FROM memberships WHERE group_name IS NOT NULL
        UNION ALL
        SELECT DISTINCT paths.member_name, m.group_name, paths.depth + 1
        FROM paths JOIN memberships m ON m.member_name = paths.group_name
        ANTI JOIN recurring.paths known
            ON known.member_name = paths.member_name AND known.group_name = m.group_name
        WHERE m.group_name IS NOT NULL)
    SELECT * FROM paths WHERE member_name <> group_name"""

EFFECTIVE_COVERAGE = f"""
    SELECT member_name, count(DISTINCT principal) - 1 AS groups_held,
        count(id) FILTER (principal = member_name) AS direct_chunks,
        count(DISTINCT id) AS chunks, count(DISTINCT parent_id) AS articles
    FROM {effective_principals(USERS)} LEFT JOIN {_PASSAGE_PRINCIPALS} USING (principal)
    GROUP BY member_name"""
