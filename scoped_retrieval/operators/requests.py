"""Build, parse and validate requests, and decode responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from scoped_retrieval.functions import access
from scoped_retrieval.functions.messages import (
    filters_for_user,
    last_message,
    single_message_conversation,
)
from scoped_retrieval.functions.strict_json import (
    parse_strict_json,
    parse_json_string_list,
)

_MESSAGE_SCHEMA = StructType().add("role", StringType()).add("content", StringType())

REQUEST_BODY_SCHEMA = (
    StructType()
    .add("messages", ArrayType(_MESSAGE_SCHEMA))
    .add("filters", MapType(StringType(), ArrayType(StringType())))
)
REQUEST_LINE_SCHEMA = StructType(
    [StructField("request_id", LongType()), *REQUEST_BODY_SCHEMA]
)
ANSWER_SCHEMA = "request_id BIGINT, chunks ARRAY<STRING>, error STRING"
STATUS_OK = 200


def select_search_fields(
    requests: DataFrame, keys: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Select only the request columns that search may read: keys, messages and filters."""
    return requests.select(*keys, *REQUEST_BODY_SCHEMA.names)


def build_user_requests(questions: DataFrame, users: Sequence[str]) -> DataFrame:
    """Build one request per ``question`` and user, with the user name in ``principal``."""
    return questions.withColumn("principal", F.explode(F.lit(list(users)))).withColumns(
        {
            "messages": single_message_conversation(F.col("question")),
            "filters": filters_for_user(F.col("principal")),
        }
    )


def build_requests_from_turns(turns: DataFrame, user: str) -> DataFrame:
    """Build one request from ``user`` per conversation, given a log with one row per turn."""
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("turn", "role", F.col("text").alias("content")))
    )
    return (
        turns.groupBy(F.col("conv_id").alias("request_id"))
        .agg(
            F.transform(sorted_turns, lambda turn: turn.dropFields("turn")).alias(
                "messages"
            )
        )
        .withColumn("filters", filters_for_user(F.lit(user)))
    )


def to_json_body() -> Column:
    """Serialize a request's messages and filters as a single line of JSON."""
    return F.to_json(F.struct(*REQUEST_BODY_SCHEMA.names))


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse each JSON ``body`` into ``malformed``, ``messages`` and ``filters`` columns.

    A body that only partially matches the request schema is flagged as malformed, and both its
    ``messages`` and ``filters`` are null.
    """
    parsed = lines.withColumn(
        "_request", parse_strict_json("body", REQUEST_BODY_SCHEMA)
    )
    is_malformed = F.col("_request").isNull().alias("malformed")
    return parsed.select(*lines.columns, is_malformed, "_request.*")


def validate_requests(
    requests: DataFrame,
    filter_columns: Sequence[str] = access.FILTER_COLUMNS,
    trusted: Column | str | None = None,
    role: str | None = None,
) -> DataFrame:
    """Add ``query``, ``principals`` and ``error`` columns. ``error`` is null for valid requests.

    By default, the principals are those claimed in the request's filters. ``trusted`` lists the
    caller's verified principals; if given, claims are intersected with it, and a request without
    claims gets all of them. The query is the last message, or the last one with ``role`` if set.
    """
    principals = claims = access.claimed_principals()
    is_anonymous = F.size(claims) == 0
    if trusted is not None:
        verified = access.normalize_names(trusted)
        principals = F.when(is_anonymous, verified).otherwise(
            F.array_intersect(claims, verified)
        )
        is_anonymous &= F.size(verified) == 0
    query = last_message(role=role)
    is_malformed = (
        F.col("malformed") if "malformed" in requests.columns else F.lit(False)
    )
    error = (
        F.when(is_malformed, "malformed_request")
        .when(query.isNull(), "missing_query")
        .when(is_anonymous, "missing_principal")
        .when(access.has_unknown_filter(columns=filter_columns), "unknown_filter")
    )
    return requests.withColumns(
        {"query": query, "principals": principals, "error": error}
    )


def decode_responses(responses: DataFrame) -> DataFrame:
    """Add ``chunks`` to successful responses and ``error`` to failed or malformed ones."""
    is_success = F.col("status_code") == STATUS_OK
    error = F.when(~is_success, F.coalesce("body", F.lit(""))).when(
        F.col("chunks").isNull(), "malformed_response"
    )
    chunks = F.when(is_success, parse_json_string_list(F.col("body")))
    return responses.withColumn("chunks", chunks).withColumn("error", error)
