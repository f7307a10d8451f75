"""Allows or blocks URLs using site rules and a URL blocklist, entirely in the JVM.

The blocklist may be far too large to broadcast, so a blocked Bloom filter (Putze, Sanders and
Singler, 2007) is broadcast instead. It rules out nearly all unlisted rows without a shuffle. Only
candidate matches are shuffled, for a hash join with the blocklist that removes false positives.
"""

from __future__ import annotations

import functools
import math
import operator
import string
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoped_retrieval.llm import batches
from scoped_retrieval.plans import sizing

ALLOW, BLOCK = "allow", "block"

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|$)"

# A Bloom filter block is one cache line of eight 64-bit words. Each URL sets one bit per word.
_BLOCK_WORDS = 8
_BLOCK_BYTES = 8 * _BLOCK_WORDS


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}."
            )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, credentials, ``www.``, default ports, duplicate and trailing slashes,
    tracking parameters and the fragment, and sorts the remaining query parameters.
    """
    url = F.trim(url)
    host = F.regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = F.regexp_replace(extract_path(url), "/(?=/|$)", "")
    parameters = F.filter(
        F.split(F.regexp_extract(url, r"://[^?#]*\??([^#]*)", 1), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(TRACKING_PARAMETER),
    )
    query = F.concat_ws("&", F.sort_array(parameters))
    return F.rtrim(
        F.concat(F.nullif(host, F.lit("")), path, F.lit("?"), query), F.lit("?")
    )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Iterable[SiteRule] = (),
    url: str = "url",
    bits_per_url: float = 16,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` columns to ``pages``.

    ``rule`` is the longest matching site rule (host plus path), or null; ties go to the blocking
    rule. ``listed`` is true if the canonical URL matches a canonicalized ``url`` in ``blocklist``.
    A matching rule determines the verdict; otherwise only listed rows are blocked.

    A URL that is null or lacks ``://`` has an empty host and path and is never listed. Such
    blocklist entries are ignored, as are duplicate entries. Duplicate pages are preserved, and
    either input may be empty. The Bloom filter is capped at the broadcast limit, so a larger
    blocklist only sends more rows to the exact join. Site rules are inlined into the query plan,
    so keep their number small.
    """
    key = batches.unique_column_name(pages, "address")
    listed_col = batches.unique_column_name(pages, "listed")
    blocked_urls = blocklist.select(
        canonicalize_url(F.col("url")).alias(key)
    ).distinct()
    blocked_urls, stats = sizing.materialize_with_aggregates(
        blocked_urls, count=F.count(key)
    )

    probed_df = _probe(
        pages.withColumn(key, canonicalize_url(F.col(url))),
        blocked_urls,
        key,
        listed_col,
        filter_bytes=stats["count"] * bits_per_url / 8,
    )
    verified_df = (
        probed_df.filter(F.col(listed_col))
        .drop(listed_col)
        .join(
            blocked_urls.withColumn(listed_col, F.lit(True)).hint("shuffle_hash"),
            key,
            "left",
        )
        .withColumn(listed_col, F.col(listed_col).isNotNull())
    )
    flagged_df = probed_df.filter(~F.col(listed_col)).unionByName(verified_df).drop(key)

    rule = _match_longest_rule(rules, F.col("host"), F.col("path"))
    blocklist_verdict = F.when(F.col(listed_col), BLOCK).otherwise(ALLOW)
    verdict = F.coalesce(rule["verdict"], blocklist_verdict)
    return (
        flagged_df.withColumns(
            {"host": extract_host(F.col(url)), "path": extract_path(F.col(url))}
        )
        .withColumns(
            {"rule": rule["name"], "listed": F.col(listed_col), "verdict": verdict}
        )
        .drop(listed_col)
    )


def _probe(
    rows: DataFrame, addresses: DataFrame, key: str, flag: str, filter_bytes: float
) -> DataFrame:
    """Add a ``flag`` column by probing a Bloom filter of ``addresses`` with each row's key.

    False positives are possible, but false negatives are not.
    """
    max_bytes = sizing.limit(rows.sparkSession, sizing.BROADCAST_BYTES)
    num_blocks = max(1, math.ceil(min(filter_bytes, max_bytes) / _BLOCK_BYTES))
    block_col = batches.unique_column_name(rows, "block")
    words_col = batches.unique_column_name(rows, "words")
    block_id = F.pmod(F.xxhash64(key), F.lit(num_blocks))
    bit_hash = F.xxhash64(F.lit("bits"), key)
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
        for position in (
            F.shiftright(bit_hash, 6 * i).bitwiseAND(63) for i in range(_BLOCK_WORDS)
        )
    ]

    bloom_df = addresses.groupBy(block_id.alias(block_col)).agg(
        F.array(*map(F.bit_or, masks)).alias(words_col)
    )
    is_set = (F.col(words_col)[i].bitwiseAND(mask) != 0 for i, mask in enumerate(masks))
    might_contain = functools.reduce(operator.and_, is_set, F.col(key).isNotNull())
    return (
        rows.withColumn(block_col, block_id)
        .join(F.broadcast(bloom_df), block_col, "left")
        .withColumn(flag, F.coalesce(might_contain, F.lit(False)))
        .drop(block_col, words_col)
    )


def _match_longest_rule(
    rules: Iterable[SiteRule], host: Column, path: Column
) -> Column:
    def precedence(rule: SiteRule):
        return -len(rule.host + rule.path), rule.verdict != BLOCK, rule.host, rule.path

    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host.lower()}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=precedence)
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("STRUCT<name: STRING, verdict: STRING>")
    )
