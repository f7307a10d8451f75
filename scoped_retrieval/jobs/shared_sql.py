"""DuckDB SQL fragments shared by the reference queries of several jobs.

These queries favour readability over speed: they compare every request with every passage.
"""

DISTINCT_ARTICLES = "(SELECT DISTINCT ON (id) * FROM articles)"
DISTINCT_LATER_ARTICLES = "(SELECT DISTINCT ON (id) * FROM articles_next)"
DISTINCT_REQUESTS = "(SELECT DISTINCT ON (request_id) * FROM requests)"
DISTINCT_RESPONSES = "(SELECT DISTINCT ON (response_id) * FROM responses)"
TEST_USERS = "(SELECT unnest(['user_a', 'user_b', 'user_c']) AS principal)"

# Version history per id. The snapshot row has no commit time and takes precedence on version ties.
VERSIONS = """(
    SELECT * FROM (
        SELECT *, 'snapshot' AS change_type, NULL::TIMESTAMPTZ AS committed_at FROM passages
        UNION ALL BY NAME
        SELECT * FROM passage_changes)
    QUALIFY row_number() OVER (
        PARTITION BY id, commit_version ORDER BY committed_at NULLS FIRST) = 1)"""

LATEST_VERSIONS = f"""(
    SELECT * FROM {VERSIONS}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY commit_version DESC) = 1)"""

CURRENT_ROWS = f"(SELECT * FROM {LATEST_VERSIONS} WHERE change_type <> 'delete')"

USERS = (
    "(SELECT member_name FROM memberships EXCEPT SELECT group_name FROM memberships)"
)

LATEST_GRANT_DECISIONS = """(
    SELECT parent_id, principal, op = 'grant' AS granted, event_id, happened_at
    FROM grant_events
    WHERE principal IS NOT NULL AND op IN ('grant', 'revoke')
    QUALIFY row_number() OVER (
        PARTITION BY parent_id, principal ORDER BY happened_at DESC, event_id DESC) = 1)"""


def normalize_names(names_expr: str) -> str:
    """Return SQL that sorts and deduplicates a list of names, dropping nulls."""
    return f"list_sort(list_distinct(coalesce({names_expr}, []::VARCHAR[])))"


def claims(request_alias: str = "r") -> str:
    """Return SQL for the normalized list of principals claimed by a request."""
    return normalize_names(f"{request_alias}.filters['access_list']")


def readable(passage_alias: str = "p", request_alias: str = "r") -> str:
    """Return a predicate: the passage's access list contains a principal the request claims."""
    return f"coalesce(list_has_any({passage_alias}.access_list, {request_alias}.filters['access_list']), false)"


def matches_metadata_filters(passage_alias: str = "p", request_alias: str = "r") -> str:
    """Return a predicate: the passage matches all request filters, ignoring the access list."""
    return f"""len(list_filter(coalesce(map_entries({request_alias}.filters), []), lambda f: NOT coalesce(
        CASE f.key
            WHEN 'access_list' THEN true
            WHEN 'lang' THEN list_contains(f.value, {passage_alias}.lang)
            WHEN 'site' THEN list_contains(f.value, {passage_alias}.site)
        END, false))) = 0"""


def permitted(passage_alias: str = "p", request_alias: str = "r") -> str:
    """Return a predicate: the passage matches the request's access and metadata filters."""
    return f"({readable(passage_alias, request_alias)} AND {matches_metadata_filters(passage_alias, request_alias)})"


def effective_principals(members: str) -> str:
    """Return SQL pairing each ``member_name`` with itself and its transitive groups as ``principal``."""
    return f"""(
        WITH RECURSIVE held(member_name, principal) AS (
            SELECT member_name, member_name FROM {members} WHERE member_name IS NOT NULL
            UNION
            SELECT held.member_name, m.group_name
            FROM held JOIN memberships m ON m.member_name = held.principal
            WHERE m.group_name IS NOT NULL)
        SELECT DISTINCT * FROM held)"""


def usable(relation: str, dimension: int = 64) -> str:
    """Return SQL selecting rows with a valid embedding, cast to double precision as ``vector``."""
    return f"""(
        SELECT *, embedding::DOUBLE[] AS vector FROM {relation}
        WHERE len(embedding) = {dimension}
          AND len(list_filter(embedding, lambda x: isfinite(x))) = {dimension}
          AND len(list_filter(embedding, lambda x: x <> 0)) > 0)"""


def with_text_vectors(relation: str, text_expr: str) -> str:
    """Return SQL that adds or replaces ``embedding`` with the feature-hashed ``text_expr``."""
    return f"""(
        SELECT COLUMNS(lambda name: name NOT IN ('embedding', 'hashes')),
            list_transform(range(256), lambda position: coalesce(list_sum(list_transform(
                list_filter(hashes, lambda h: h % 256 = position),
                lambda h: CASE WHEN h < 2147483648 THEN 1 ELSE -1 END)), 0)::FLOAT) AS embedding
        FROM (
            SELECT *, [('0x' || md5(word)[:8])::BIGINT FOR word IN {words(text_expr)}] AS hashes
            FROM {relation}))"""


def words(text_expr: str) -> str:
    """Return SQL that splits text into lowercase alphanumeric tokens."""
    return rf"regexp_extract_all(lower({text_expr}), '[\p{{L}}\p{{N}}]+')"


def ranked_top_k(
    scored_relation: str, k: int | None = 2, keys: str = "request_id"
) -> str:
    """Return SQL selecting the top ``k`` rows by score per key, with their ``rank``."""
    return f"""(
        SELECT *,
            (row_number() OVER (PARTITION BY {keys} ORDER BY round(score, 9) DESC, id))::INT AS rank
        FROM {scored_relation} {f"QUALIFY rank <= {k}" if k else ""})"""


def cosine_scores(
    queries: str = DISTINCT_REQUESTS,
    passages: str = "passages",
    condition: str = permitted(),
    keys: str = "request_id",
    dimension: int = 64,
) -> str:
    """Return SQL for the cosine ``score`` of queries ``r`` and passages ``p`` joined on ``condition``."""
    return f"""(
        WITH r AS MATERIALIZED {usable(queries, dimension)},
            p AS MATERIALIZED {usable(passages, dimension)}
        SELECT {keys}, p.id, p.parent_id, p.commit_version,
            list_cosine_similarity(r.vector, p.vector) AS score
        FROM r JOIN p ON {condition})"""


NEAREST_TWO = ranked_top_k(cosine_scores())

VALIDATED_COLUMNS = f"""
    r.messages[-1].content AS query,
    {claims()} AS principals,
    CASE
        WHEN r.messages[-1].content IS NULL THEN 'missing_query'
        WHEN len({claims()}) = 0 THEN 'missing_principal'
        WHEN NOT list_has_all(['access_list', 'lang', 'site'], map_keys(r.filters))
            THEN 'unknown_filter'
    END AS error"""

DECODED_RESPONSES = f"""(
    SELECT response_id, request_id, chunks,
        CASE
            WHEN status_code <> 200 THEN coalesce(body, '')
            WHEN chunks IS NULL THEN 'malformed_response'
        END AS error
    FROM (
        SELECT *,
            CASE WHEN json_type(document) = 'ARRAY'
                AND list_has_all(['VARCHAR'], json_type(document, '$[*]'))
            THEN json_extract_string(document, '$[*]') END AS chunks
        FROM (
            SELECT *, CASE WHEN status_code = 200 AND json_valid(body) THEN body END AS document
            FROM {DISTINCT_RESPONSES})))"""
