"""BM25 keyword search (Robertson and Zaragoza, 2009) with per-query access control.

Passages are tokenized once into postings, which queries join on principal and word. Common words
would make this nearly a cross join, so it is pruned with exact MaxScore bounds (Turtle and Flood,
1995). Each term's top postings give a lower bound on the score of a query's hits. Non-essential
terms, which cannot reach that bound even combined, only add to the scores of candidates matched by
the essential terms.

The pruned join still grows with queries times passages. If it could exceed the per-task row limit,
queries and passages are scored in tiles instead, and each tile emits only its top hits.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoped_retrieval.functions import access
from scoped_retrieval.functions.words import word_counts
from scoped_retrieval.operators.search import (
    ScoringMethod,
    SearchConfig,
    find_top_matches,
    merge_hits,
    get_query_principals,
)
from scoped_retrieval.operators.word_scoring import KeywordScorer
from scoped_retrieval.plans import sizing
from scoped_retrieval.plans.skew import (
    fan_out_join,
    top_k_per_key,
    reduce_duplicate_keys,
    skew_join,
)

# BM25 parameters: term frequency saturation (K1) and document length normalization (B).
K1 = 1.2
B = 0.75

# Number of impact tiers that postings are bucketed into, so joins can skip low-impact postings.
_TIERS = 16
# Tolerance on score bounds, covering rounding error and the margin within which scores tie.
_SLACK = 1e-6


def keyword_join(
    queries: DataFrame, passages: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the top-k permitted passages whose ``chunk`` shares a term with each ``query``.

    Queries must have unique keys and a ``filters`` column. Term statistics are computed over the
    whole corpus, regardless of access rights.
    """
    if config != SearchConfig(
        config.keys, config.k, filter_columns=config.filter_columns
    ):
        raise ValueError("Keyword search takes only keys, k and filter columns.")
    access.require_columns(passages, config.filter_columns)
    bags, num_passages = _build_bags_of_words(passages, config)
    postings = bags.select("id", "names", "held", "damping", F.inline("words"))
    postings = postings.withColumn(
        "strength", _saturated_tf(F.col("repeats"), F.col("damping"))
    )
    terms, max_join_rows = _build_query_terms(queries, postings, num_passages, config)
    if max_join_rows > sizing.limit(passages.sparkSession, sizing.TASK_ROWS):
        return _search_tiles(terms, bags, config)
    return _search_postings(terms, postings, config)


def _search_tiles(terms: DataFrame, bags: DataFrame, config: SearchConfig) -> DataFrame:
    """Find the top hits by scoring blocks of queries against the passages they can access."""
    # Alias filter columns by position to avoid name collisions with internal columns.
    filter_aliases = [f"filter_{i}" for i in range(len(config.filter_columns))]
    filters = F.map_from_arrays(F.lit(filter_aliases).cast("ARRAY<STRING>"), "accepted")
    sorted_terms = F.sort_array(F.collect_list(F.struct("word", "weight")))
    terms_by_query = terms.groupBy(*config.keys, "names", "accepted").agg(
        sorted_terms.alias("terms")
    )
    queries = terms_by_query.select(
        *config.keys,
        F.col("names").alias("principals"),
        F.map_filter(filters, lambda _, values: values.isNotNull()).alias("filters"),
        F.col("terms.word").alias("words"),
        F.col("terms.weight").alias("weights"),
    )
    filter_values = {name: F.col("held")[i] for i, name in enumerate(filter_aliases)}
    term_arrays = {
        "words": F.col("words.word"),
        "repeats": F.col("words.repeats").cast("ARRAY<STRING>"),
    }
    passages = (
        reduce_duplicate_keys(bags, "id", lambda duplicates: duplicates.distinct())
        .withColumns(
            {name: F.concat_ws(" ", items) for name, items in term_arrays.items()}
        )
        .withColumns({"access_list": F.col("names"), **filter_values})
    )
    scorer_factory = functools.partial(
        KeywordScorer, strength=_saturated_tf, strongest=K1 + 1
    )
    method = ScoringMethod(
        scorer_factory, ["words", "weights"], ["words", "repeats", "damping"]
    )
    aliased_config = SearchConfig(config.keys, config.k, filter_columns=filter_aliases)
    return find_top_matches(queries, passages, method, aliased_config)


def _search_postings(
    terms: DataFrame, postings: DataFrame, config: SearchConfig
) -> DataFrame:
    """Find the top hits by joining query terms to postings with MaxScore pruning."""
    keys = list(config.keys)
    partial_score = F.col("partial")
    lookup_keys = sizing.materialize_with_size(
        _explode_principals(terms, "word").distinct()
    ).for_join()
    postings_by_principal = _disable_auto_broadcast(
        _explode_principals(postings, "word", "id", "strength", "held")
    )
    posting_lists = sizing.materialize(
        skew_join(
            postings_by_principal, lookup_keys, ["principal", "word"], "left_semi"
        )
    )
    terms = sizing.materialize(
        _with_score_lower_bounds(
            _with_score_upper_bounds(terms, config), posting_lists, config
        )
    )

    is_essential = F.col("with_weaker") >= F.col("floor")
    min_impact = (F.col("floor") - F.col("others")) / F.col("weight")
    essential_terms = terms.filter(is_essential).withColumn(
        "tier", F.explode(F.sequence(_impact_tier(min_impact), F.lit(_TIERS - 1)))
    )
    matches = fan_out_join(
        _disable_auto_broadcast(
            _explode_principals(
                essential_terms, *keys, "word", "tier", "weight", "accepted"
            )
        ),
        posting_lists.withColumn("tier", _impact_tier(F.col("strength"))),
        ["principal", "word", "tier"],
    )
    non_essential_terms = terms.filter(~is_essential)
    min_partial_score = F.min(F.col("floor") - F.col("with_weaker"))
    thresholds = non_essential_terms.groupBy(keys).agg(
        min_partial_score.alias("needed")
    )
    candidates = sizing.materialize(
        skew_join(
            _compute_partial_scores(matches, config),
            _disable_auto_broadcast(thresholds),
            keys,
            "left",
        )
        .filter(F.coalesce(partial_score >= F.col("needed"), F.lit(True)))
        .drop("needed")
    )

    weights = _disable_auto_broadcast(
        non_essential_terms.select(*keys, "word", "weight")
    )
    candidate_terms = skew_join(candidates.drop("partial"), weights, keys)
    impacts = _disable_auto_broadcast(
        posting_lists.select("id", "word", "strength").distinct()
    )
    non_essential_scores = skew_join(candidate_terms, impacts, ["id", "word"]).select(
        *keys, "id", _term_score()
    )
    scores = (
        candidates.unionByName(non_essential_scores)
        .groupBy(*keys, "id")
        .agg(F.sum(partial_score).alias("score"))
    )
    return merge_hits(scores, config).select(*keys, "rank", "id", "score")


def _build_bags_of_words(
    passages: DataFrame, config: SearchConfig
) -> tuple[DataFrame, int]:
    """Tokenize passages and return the non-empty ones along with their count.

    ``words`` holds the term frequencies and ``damping`` the BM25 length normalization factor.
    """
    filter_values = F.array(
        *(access.filter_column_values(passages, name) for name in config.filter_columns)
    )
    length = F.aggregate("words.repeats", F.lit(0).cast("long"), lambda acc, x: acc + x)
    tokenized, corpus_stats = sizing.materialize_with_aggregates(
        passages.select(
            "id",
            access.normalize_names("access_list").alias("names"),
            filter_values.cast("ARRAY<ARRAY<STRING>>").alias("held"),
            word_counts("chunk").alias("words"),
        ).withColumn("length", length),
        texts=F.count_if(F.col("length") > 0),
        words=F.sum("length"),
    )
    relative_length = (
        F.col("length") * corpus_stats["texts"] / (corpus_stats["words"] or 1)
    )
    length_norm = K1 * (1 - B + B * relative_length)
    bags = tokenized.filter(F.col("length") > 0).withColumn("damping", length_norm)
    return bags, corpus_stats["texts"]


def _build_query_terms(
    queries: DataFrame, postings: DataFrame, texts: int, config: SearchConfig
) -> tuple[DataFrame, float]:
    """Return one row per query and in-vocabulary term, and an upper bound on the postings join size.

    ``texts`` is the number of non-empty passages. In the result, ``weight`` is the term's IDF and
    ``most`` is its maximum contribution to any passage's score.
    """
    idf = F.log(1 + (texts - F.count("*") + 0.5) / (F.count("*") + 0.5))
    term_stats = postings.groupBy("word").agg(
        idf.alias("weight"),
        (idf * F.max("strength")).alias("most"),
        F.sum(F.size("names")).cast("double").alias("listings"),
    )
    accepted_values = F.array(*map(access.accepted_values, config.filter_columns))
    tokenized_queries = queries.filter(
        ~access.has_unknown_filter(columns=config.filter_columns)
    ).select(
        *config.keys,
        get_query_principals(queries).alias("names"),
        accepted_values.cast("ARRAY<ARRAY<STRING>>").alias("accepted"),
        word_counts("query").alias("words"),
    )
    query_terms = tokenized_queries.withColumn("word", F.explode("words.word")).drop(
        "words"
    )
    known_terms = skew_join(query_terms, _disable_auto_broadcast(term_stats), "word")
    # Even a rare term is replicated in the join for each of its principals and tiers.
    replication_factor = F.size("names") * _TIERS
    terms, totals = sizing.materialize_with_aggregates(
        known_terms, pairs=F.sum(F.greatest("listings", replication_factor))
    )
    return terms, totals["pairs"] or 0


def _with_score_upper_bounds(terms: DataFrame, config: SearchConfig) -> DataFrame:
    """Add two score upper bounds to each query term.

    ``others`` is the maximum total contribution of the query's other terms. ``with_weaker`` is the
    maximum total contribution of this term and all terms with a smaller maximum score.
    """
    query_window = Window.partitionBy(*config.keys)
    bounds = {
        "others": F.sum("most").over(query_window) - F.col("most"),
        "with_weaker": F.sum("most").over(query_window.orderBy("most", "word")),
    }
    return terms.withColumns(bounds)


def _with_score_lower_bounds(
    terms: DataFrame, posting_lists: DataFrame, config: SearchConfig
) -> DataFrame:
    """Add ``floor``, a lower bound on the query's k-th best score, from its terms' top postings."""
    keys = list(config.keys)
    order = [F.desc("strength"), "id"]
    # A query with column filters needs the top postings for every value it might accept.
    top_by_value = top_k_per_key(
        posting_lists, ["principal", "word", "held"], order, config.k
    ).drop("rank")
    top_overall = top_k_per_key(
        top_by_value, ["principal", "word"], order, config.k
    ).drop("rank")
    top_postings = top_by_value.withColumn("narrowed", F.lit(True)).union(
        top_overall.withColumn("narrowed", F.lit(False))
    )
    has_filters = F.exists("accepted", lambda values: values.isNotNull()).alias(
        "narrowed"
    )
    terms_by_principal = _disable_auto_broadcast(
        _explode_principals(terms, *keys, "word", "weight", "accepted", has_filters)
    )
    partial_scores = _compute_partial_scores(
        skew_join(terms_by_principal, top_postings, ["principal", "word", "narrowed"]),
        config,
    )
    kth_hits = top_k_per_key(
        partial_scores, keys, [F.desc("partial")], config.k
    ).filter(F.col("rank") == config.k)
    lower_bounds = kth_hits.select(*keys, (F.col("partial") - _SLACK).alias("floor"))
    return terms.join(_disable_auto_broadcast(lower_bounds), keys, "left").fillna(
        0, ["floor"]
    )


def _compute_partial_scores(matches: DataFrame, config: SearchConfig) -> DataFrame:
    """Sum the matched term scores for each query and passage that passes the query's filters."""
    for i in range(len(config.filter_columns)):
        matches = matches.filter(
            access.matches_any_value(F.col("accepted")[i], F.col("held")[i])
        )
    term_scores = matches.select(*config.keys, "id", "word", _term_score()).distinct()
    return term_scores.groupBy(*config.keys, "id").agg(
        F.sum("partial").alias("partial")
    )


def _explode_principals(rows: DataFrame, *columns: Column | str) -> DataFrame:
    return rows.select(F.explode("names").alias("principal"), *columns)


def _disable_auto_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, so that only a side measured and marked as small is broadcast.

    Spark estimates the size of exploded rows from their compressed source files, and could
    otherwise collect hundreds of times that much data on the driver.
    """
    return rows.hint("merge")


def _saturated_tf(repeats, damping):
    """Compute the BM25 saturated term frequency from Spark columns or NumPy arrays."""
    return repeats * (K1 + 1) / (repeats + damping)


def _term_score() -> Column:
    return (F.col("weight") * F.col("strength")).alias("partial")


def _impact_tier(strength: Column) -> Column:
    tier = F.floor(strength * (_TIERS / (K1 + 1)))
    return F.least(F.greatest(tier, F.lit(0)), F.lit(_TIERS - 1)).cast("int")
