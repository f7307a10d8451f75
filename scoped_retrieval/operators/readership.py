"""Count the items accessible to multi-principal readers without listing every reader-item pair."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoped_retrieval.functions import access
from scoped_retrieval.functions.text import row_digest
from scoped_retrieval.operators import groups
from scoped_retrieval.plans import sizing
from scoped_retrieval.plans.skew import find_skewed_keys, salted_join, skew_join

_SALTS = 16


def sum_readable(
    readers: DataFrame,
    items: DataFrame,
    measures: Mapping[str, Column],
    on: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum the weights of each reader's accessible items that satisfy each measure's predicate.

    ``readers`` has one row per ``reader`` and ``principal``. ``items`` has one row per ``item`` and
    ``principal``, with the item's ``weight``. Measures may reference any other column of either.
    ``on`` lists additional join keys, and ``by`` lists item columns to group by. An item is counted
    once regardless of how many principals match, and readers with no matches are omitted.

    A skewed principal would join most readers to most items. Both sides are therefore grouped by
    their sets of skewed principals, and only those groups are joined. The remaining principals are
    joined directly, excluding pairs that already share a skewed principal.
    """
    readers = sizing.materialize(readers)
    items = sizing.materialize(items)
    keys = ["principal", *on]
    aggregations = [
        F.sum(F.when(predicate, F.col("weight")).otherwise(0)).alias(name)
        for name, predicate in measures.items()
    ]

    def aggregate_pairs(pairs: DataFrame) -> DataFrame:
        return (
            pairs.drop("principal").distinct().groupBy("reader", *by).agg(*aggregations)
        )

    skewed_keys = find_skewed_keys(readers, items, keys)
    if skewed_keys.count == 0:
        return aggregate_pairs(skew_join(readers, items, keys))

    def split_by_skew(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        principal_set = F.sort_array(F.collect_list("principal")).alias(f"{key}_names")
        skewed, non_skewed = (
            skew_join(df, skewed_keys.for_join(), keys, how)
            for how in ("left_semi", "left_anti")
        )
        skewed_sets = skewed.groupBy(df.drop("principal").columns).agg(principal_set)
        non_skewed_with_sets = skew_join(
            non_skewed, skewed_sets.select(key, f"{key}_names"), key, "left"
        )
        return skewed_sets, non_skewed_with_sets

    skewed_readers, non_skewed_readers = split_by_skew(readers, "reader")
    skewed_items, non_skewed_items = split_by_skew(items, "item")
    skewed_sums = _sum_by_principal_sets(
        skewed_readers, skewed_items, keys, by, aggregations
    )
    not_already_counted = ~access.has_read_access("item_names", "reader_names")
    non_skewed_sums = aggregate_pairs(
        skew_join(non_skewed_readers, non_skewed_items, keys).filter(
            not_already_counted
        )
    )
    totals = [F.sum(name).alias(name) for name in measures]
    return skewed_sums.unionByName(non_skewed_sums).groupBy("reader", *by).agg(*totals)


def _sum_by_principal_sets(
    readers: DataFrame,
    items: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    aggregations: list[Column],
) -> DataFrame:
    """Aggregate, per reader, the items whose ``item_names`` overlap its ``reader_names``."""
    readers = readers.withColumn("pool", row_digest(*readers.drop("reader").columns))
    reader_pools = readers.drop("reader").distinct()
    item_pools = items.groupBy(items.drop("item", "weight").columns).agg(
        F.sum("weight").alias("weight")
    )
    # The join emits one row per shared principal, so keep only the first to avoid double counting.
    first_shared_principal = F.array_min(
        F.array_intersect("reader_names", "item_names")
    )
    pairs = salted_join(
        reader_pools.withColumn("principal", F.explode("reader_names")),
        item_pools.withColumn("principal", F.explode("item_names")),
        keys,
        _SALTS,
    )
    pool_sums = (
        pairs.filter(F.col("principal") == first_shared_principal)
        .groupBy("pool", *by)
        .agg(*aggregations)
    )
    return salted_join(
        readers.select("reader", "pool"), pool_sums, ["pool"], _SALTS
    ).drop("pool")


def group_by_access_list(passages: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Group passages by access list and ``columns`` into items for :func:`sum_readable`."""
    return (
        passages.groupBy(access.normalize_names("access_list").alias("names"), *columns)
        .agg(F.count("*").alias("weight"))
        .withColumn("item", row_digest("names", *columns))
        .select("item", F.explode("names").alias("principal"), "weight", *columns)
    )


def count_permitted(
    requests: DataFrame,
    passages: DataFrame,
    filter_columns: Sequence[str] = access.FILTER_COLUMNS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the passages each request's principals can read, and those passing all its filters.

    Counts are computed once per distinct set of filters. ``by`` lists passage columns to group by.
    """
    filter_exprs = {
        "names": access.claimed_principals(),
        "refused": access.has_unknown_filter(columns=filter_columns),
        **{f"accepted_{name}": access.accepted_values(name) for name in filter_columns},
    }
    keyed_requests = requests.withColumns(filter_exprs).withColumn(
        "reader", row_digest(*filter_exprs)
    )
    readers = (
        keyed_requests.select("reader", *filter_exprs)
        .distinct()
        .withColumn("principal", F.explode("names"))
    )

    is_permitted = ~F.col("refused")
    for name in filter_columns:
        is_permitted &= access.matches_any_value(
            F.col(f"accepted_{name}"), access.filter_column_values(passages, name)
        )
    measures = {"readable": F.lit(True), "permitted": is_permitted}
    items = group_by_access_list(passages, [*filter_columns, *by])
    counts = sum_readable(readers.drop("names"), items, measures, by=by)
    return (
        skew_join(
            keyed_requests.select("request_id", "reader"), counts, "reader", "left"
        )
        .select("request_id", *by, *measures)
        .fillna(0, list(measures))
    )


def effective_coverage(memberships: DataFrame, passages: DataFrame) -> DataFrame:
    """Count the chunks and articles each user can read, directly or through group membership."""
    user_principals = sizing.materialize(
        groups.resolve_member_principals(memberships, groups.get_users(memberships))
    )
    readers = user_principals.select(F.col("member_name").alias("reader"), "principal")

    chunk_items = group_by_access_list(passages)
    article_items = passages.select(
        F.col("parent_id").cast("string").cast("binary").alias("item"),
        F.explode(access.normalize_names("access_list")).alias("principal"),
        F.lit(1).cast("long").alias("weight"),
    ).distinct()
    items = chunk_items.withColumn("is_article", F.lit(False)).unionByName(
        article_items.withColumn("is_article", F.lit(True))
    )
    measures = {"chunks": ~F.col("is_article"), "articles": F.col("is_article")}
    direct_counts = chunk_items.groupBy(F.col("principal").alias("reader")).agg(
        F.sum("weight").alias("direct_chunks")
    )
    return (
        readers.groupBy("reader")
        .agg((F.count("*") - 1).alias("groups_held"))
        .join(direct_counts, "reader", "left")
        .join(sum_readable(readers, items, measures), "reader", "left")
        .withColumnRenamed("reader", "member_name")
        .fillna(0)
    )
