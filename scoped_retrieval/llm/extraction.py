"""Main text extraction from web pages using per-host template inference.

A token's occurrence vector holds its count in each page of a host. Tokens generated by the same
part of a template have equal vectors, so large and frequent equivalence classes of tokens identify
the template (Arasu and Garcia-Molina, 2003). A class is valid if its tokens are consistently
ordered and it nests within the other classes. The gaps between the tokens of valid classes are the
slots. The article is the prose in the slots of the container with the most prose across the host's
pages.

Vectors are compared by a sum of hashes, which supports partial aggregation, so no task has to
process all pages of a host.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoped_retrieval.llm import arrays, batches, page_slots
from scoped_retrieval.llm.page_tokens import KIND_MASK, TEXT, read_page
from scoped_retrieval.llm.url_filter import extract_host
from scoped_retrieval.plans import sizing
from scoped_retrieval.plans.skew import skew_join

# Fraction of its pages in which a class must be ordered and nested, to tolerate malformed pages.
MIN_VALID_FRACTION = 0.9

_INT64_LIST_TYPE = pa.list_(pa.int64())
_TOKENS_TYPE = pa.struct({"tokens": _INT64_LIST_TYPE, "prose": pa.list_(pa.int32())})
_OCCURRENCE_TYPE = pa.struct(
    {
        "vector": pa.int64(),
        "order": _INT64_LIST_TYPE,
        "parent": pa.int64(),
        "main": _INT64_LIST_TYPE,
    }
)


def extract_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks in order, joined by newlines.

    Character references are decoded, and whitespace within a block is collapsed to one space.
    Template text, scripts, styles, link lists and elements marked as menus, headers, footers,
    sidebars, notices, adverts, forms or comments are removed. By default, ``templates`` are
    inferred from ``pages``.

    A page with a null URL or no host template is treated as a single slot. Null or empty HTML
    yields an empty string, malformed HTML is parsed on a best-effort basis, and duplicate rows are
    preserved. Empty input produces empty output.
    """
    if templates is None:
        templates = infer_templates(pages, url, html)
    host_col = batches.unique_column_name(pages, "host")
    template_col = batches.unique_column_name(pages, "template")
    text_tokens = F.filter("order", _is_text)
    merged_template = F.struct(
        F.flatten(F.collect_list(text_tokens)).alias("fixed"),
        F.flatten(F.collect_list("main")).alias("main"),
    )
    host_templates = templates.groupBy(F.col("host").alias(host_col)).agg(
        merged_template.alias(template_col)
    )

    def extract(
        html_docs: pa.Array, fixed_tokens: pa.Array, main_containers: pa.Array
    ) -> pa.Array:
        rows = zip(
            arrays.objects(html_docs),
            fixed_tokens.to_pylist(),
            main_containers.to_pylist(),
        )
        return pa.array(
            [
                page_slots.extract_main_text(read_page(h), set(f or ()), set(m or ()))
                for h, f, m in rows
            ]
        )

    text = batches.sliced_udf(extract, "STRING")(
        batches.sanitize_text(html),
        F.col(template_col)["fixed"],
        F.col(template_col)["main"],
    )
    return (
        pages.withColumn(host_col, extract_host(F.col(url)))
        .join(sizing.materialize_with_size(host_templates).for_join(), host_col, "left")
        .withColumn("text", text)
        .drop(host_col, template_col)
    )


def infer_templates(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    min_pages: int = 3,
    min_page_fraction: float = 0.4,
) -> DataFrame:
    """Return one row per valid equivalence class per ``host``, inferred from its distinct pages.

    Each row has the class's occurrence ``vector``, its page count (``pages``), its token ``order``,
    the ``parent`` class it nests in, and its ``main`` containers, which hold the article in most
    pages. A class must have at least two tokens, include markup, and occur in at least
    ``min_pages`` and ``min_page_fraction`` of the host's pages. This bounds the template size in
    proportion to the average page size.
    """
    tokenized = sizing.materialize(_tokenize(pages, url, html))
    classes = _equivalence_classes(tokenized, min_pages, min_page_fraction)
    candidates = classes.groupBy("host").agg(
        F.collect_list(F.struct("vector", "pages", "tokens")).alias("classes")
    )

    def find_occurrences(
        tokens: pa.Array, prose: pa.Array, hosts: pa.Array, classes: pa.Array
    ) -> pa.Array:
        classes_by_host, occurrences = {}, []
        rows = zip(*map(arrays.objects, (tokens, prose, hosts)))
        for i, (page_tokens, page_prose, host) in enumerate(rows):
            if host not in classes_by_host:
                classes_by_host[host] = {
                    token: page_slots.TokenClass(
                        cls["pages"], len(cls["tokens"]), cls["vector"]
                    )
                    for cls in classes[i].as_py()
                    for token in cls["tokens"]
                }
            occurrences.append(
                page_slots.find_class_occurrences(
                    page_tokens.tolist(), page_prose.tolist(), classes_by_host[host]
                )
            )
        return pa.array(occurrences, pa.list_(_OCCURRENCE_TYPE))

    return_type = "ARRAY<STRUCT<vector: LONG, order: ARRAY<LONG>, parent: LONG, main: ARRAY<LONG>>>"
    page_occurrences = batches.sliced_udf(find_occurrences, return_type, 1 << 17)(
        "tokens", "prose", "host", "classes"
    )
    occurrence_counts = sizing.materialize(
        tokenized.join(sizing.materialize_with_size(candidates).for_join(), "host")
        .select("host", page_occurrences.alias("sighted"))
        .select("host", F.inline("sighted"))
        .groupBy("host", "vector", "order", "parent", "main")
        .count()
    )
    return _valid_classes(occurrence_counts)


def _tokenize(pages: DataFrame, url: str, html: str) -> DataFrame:
    def tokenize(html_docs: pa.Array) -> pa.Array:
        parsed_pages = map(read_page, arrays.objects(html_docs))
        return pa.array(
            [(page.tokens, page.prose) for page in parsed_pages], _TOKENS_TYPE
        )

    tokenize_udf = batches.sliced_udf(tokenize, "tokens ARRAY<LONG>, prose ARRAY<INT>")
    return (
        pages.select(
            extract_host(F.col(url)).alias("host"),
            batches.sanitize_text(html).alias("html"),
        )
        .filter(F.col("host") != "")
        .select("host", tokenize_udf("html").alias("read"))
        .select("host", "read.*")
        .filter(F.array_size("tokens") > 0)
        .distinct()
    )


def _equivalence_classes(
    tokenized: DataFrame, min_pages: int, min_page_fraction: float
) -> DataFrame:
    """Group tokens by occurrence vector and return the large and frequent classes."""
    sorted_tokens = tokenized.select(
        "host",
        F.xxhash64("tokens", "prose").alias("page"),
        F.sort_array("tokens").alias("token"),
    ).withColumn("before", F.array_prepend("token", -1))
    occurrences = sorted_tokens.select(
        "host", "page", F.inline(F.arrays_zip("token", "before"))
    )
    # Sum the high and low 32 bits of the page hash separately to avoid overflow.
    hash_halves = (F.shiftright(F.shiftleft("page", shift), 32) for shift in (0, 32))
    vectors = (
        occurrences.filter(F.col("token").isNotNull())
        .groupBy("host", "token")
        .agg(
            F.xxhash64(*map(F.sum, hash_halves)).alias("vector"),
            F.count_if(F.col("token") != F.col("before")).alias("pages"),
        )
        .filter(F.col("pages") >= min_pages)
    )
    return (
        skew_join(vectors, tokenized.groupBy("host").count(), "host")
        .filter(F.col("pages") >= min_page_fraction * F.col("count"))
        .groupBy("host", "vector", "pages")
        .agg(F.collect_list("token").alias("tokens"))
        .filter((F.array_size("tokens") >= 2) & ~F.forall("tokens", _is_text))
    )


def _valid_classes(occurrence_counts: DataFrame) -> DataFrame:
    keys = ["host", "vector"]
    page_count = F.sum("count").alias("count")
    most_common_order = F.max(F.struct("count", "order", "parent")).alias("usual")
    valid_classes = (
        occurrence_counts.groupBy(*keys, "order")
        .agg(page_count, F.max(F.struct("count", "parent"))["parent"].alias("parent"))
        .groupBy(*keys)
        .agg(F.sum("count").alias("pages"), most_common_order)
        .filter(F.col("usual.order").isNotNull())
        .filter(F.col("usual.count") >= MIN_VALID_FRACTION * F.col("pages"))
    )
    votes = (
        occurrence_counts.withColumn("token", F.explode("main"))
        .groupBy(*keys, "token")
        .agg(page_count)
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("token", "count")).alias("votes"))
    )
    majority_tokens = F.filter(
        "votes", lambda vote: 2 * vote["count"] > F.col("pages")
    )["token"]
    main_containers = F.coalesce(F.sort_array(majority_tokens), F.array()).alias("main")
    with_votes = valid_classes.join(votes, keys, "left")
    return with_votes.select(
        *keys, "pages", "usual.order", "usual.parent", main_containers
    )


def _is_text(token: Column) -> Column:
    return token.bitwiseAND(KIND_MASK) == TEXT
