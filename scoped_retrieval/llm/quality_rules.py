"""Rejects poor documents by a cascade of rules, in which a rule sees only what earlier ones kept.

Each rule's cost and rejections are measured on a sample. The cascade then starts with the rule
that rejects most per second, and goes on with the best one for what is left (Babu et al., 2004).
The order changes the work and never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoped_retrieval.llm import arrays, batches
from scoped_retrieval.llm.text_measures import (
    n_capital_words,
    n_dup_lines,
    n_letter_words,
    n_lines,
    n_repeat_words,
    n_symbols,
    n_words,
    word_chars,
)

MetricFn = Callable[[pa.Array], np.ndarray]


class Measured:
    """Texts whose measures are computed when first asked for, as in ``texts[n_words]``."""

    def __init__(
        self, texts: pa.Array, known: dict[MetricFn, np.ndarray] | None = None
    ):
        self.texts = texts
        self._known = known or {}

    def __getitem__(self, measure: MetricFn) -> np.ndarray:
        if measure not in self._known:
            self._known[measure] = measure(self.texts)
        return self._known[measure]

    def only(self, kept: np.ndarray) -> Measured:
        """The marked texts, with what is already known of them."""
        known = {measure: values[kept] for measure, values in self._known.items()}
        return Measured(self.texts.filter(kept), known)


@dataclass(frozen=True)
class Rule:
    """A named test that marks the texts to reject."""

    name: str
    rejects: Callable[[Measured], np.ndarray]


MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# These assume a script that puts spaces between words, but no particular language.
DEFAULT_RULES = (
    Rule("too_short", lambda t: t[n_words] < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda t: 100 * t[n_repeat_words] > MAX_REPEATED_PERCENT * t[n_words],
    ),
    Rule("repeated_lines", lambda t: 100 * t[n_dup_lines] > 50 * t[n_lines]),
    Rule("many_symbols", lambda t: 100 * t[n_symbols] > 25 * t[n_words]),
    Rule("short_words", lambda t: t[word_chars] < 2 * t[n_words]),
    Rule("long_words", lambda t: t[word_chars] > 15 * t[n_words]),
    Rule("few_letters", lambda t: 100 * t[n_letter_words] < 70 * t[n_words]),
    Rule("shouting", lambda t: 100 * t[n_capital_words] > 50 * t[n_words]),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    text: str = "text",
    report: Sequence[MetricFn] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and one count for each measure in ``report``.

    A document is kept if no rule rejects its whole text. ``rejected_by`` names the first rule that
    did, in the order that :func:`order_rules` found; for a text that breaks several rules it may
    differ between runs. Reported measures are taken of every text, all others only when a rule
    needs them. A null text counts as empty, repeated rows are each judged, and an empty table
    stays empty.
    """
    ordered = order_rules(docs, rules, text, sample_rows)
    return batches.with_struct_fields(docs, _rule_result_column(ordered, text, report))


def filter_by_rules(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text: str = "text"
) -> DataFrame:
    """The rows that :func:`apply_rules` keeps, with unchanged columns."""
    return docs.filter(
        _rule_result_column(order_rules(docs, rules, text), text, ())["kept"]
    )


def order_rules(
    docs: DataFrame, rules: Sequence[Rule], text: str = "text", sample_rows: int = 2000
) -> list[Rule]:
    """The rules by falling rejections per cost, as tried on about ``sample_rows`` random rows.

    A rule is credited only with rows that no rule before it rejects, so of two that catch the same
    texts the dearer moves to the back. Rules that reject nothing more come cheapest first.
    """
    trials = _profile_rules(docs, rules, text, sample_rows) if rules else []
    if not trials:
        return list(rules)
    rejects = np.array([trial.rejects for trial in trials])
    rows = np.array([trial.rows for trial in trials])
    seconds = np.sum([trial.seconds for trial in trials], axis=0) + 1e-9

    order, waiting = [], list(range(len(rules)))
    while waiting:
        gain = rows @ rejects / seconds
        best = max(waiting, key=lambda rule: (gain[rule], -seconds[rule]))
        waiting.remove(best)
        order.append(rules[best])
        rows = rows * ~rejects[:, best]
    return order


def _rule_result_column(
    ordered: Sequence[Rule], text: str, report: Sequence[MetricFn]
) -> Column:
    names = [measure.__name__ for measure in report]

    def cascade(texts: pa.Array) -> pa.Array:
        left, rows = Measured(texts), np.arange(len(texts))
        counts = [pa.array(left[measure], pa.int64()) for measure in report]
        reasons = np.full(len(texts), None)
        for rule in ordered:
            rejected = rule.rejects(left)
            reasons[rows[rejected]] = rule.name
            if rejected.all():
                break
            left, rows = left.only(~rejected), rows[~rejected]
        reasons = pa.array(reasons, pa.string())
        fields = [*counts, reasons.is_null(), reasons]
        return pa.StructArray.from_arrays(fields, [*names, "kept", "rejected_by"])

    schema = (
        "".join(f"{name} LONG, " for name in names) + "kept BOOLEAN, rejected_by STRING"
    )
    return batches.sliced_udf(cascade, schema)(batches.sanitize_text(text))


def _profile_rules(
    docs: DataFrame, rules: Sequence[Rule], text: str, sample_rows: int
) -> list:
    """For each combination of verdicts in the sample, its rows and each rule's time on them."""

    def try_all(texts: pa.Array) -> pa.Array:
        verdicts, seconds = [], []
        for rule in rules:
            start = time.thread_time()
            verdicts.append(rule.rejects(Measured(texts)))
            seconds.append((time.thread_time() - start) / len(texts))
        bounds = np.arange(len(texts) + 1) * len(rules)
        fields = np.column_stack(verdicts).ravel(), np.tile(seconds, len(texts))
        lists = [arrays.list_array(field, bounds) for field in fields]
        return pa.StructArray.from_arrays(lists, ["rejects", "seconds"])

    trial = batches.sliced_udf(try_all, "rejects ARRAY<BOOLEAN>, seconds ARRAY<DOUBLE>")
    share = min(1.0, sample_rows / max(docs.count(), 1))
    # The sample is gathered so that rules are timed on full slices, as they will run later.
    sample = docs.select(text).sample(share, seed=0).repartition(1)
    seconds = F.array(*(F.sum(F.col("trial.seconds")[i]) for i in range(len(rules))))
    return (
        sample.select(trial(batches.sanitize_text(text)).alias("trial"))
        .groupBy(F.col("trial.rejects").alias("rejects"))
        .agg(F.count("*").alias("rows"), seconds.alias("seconds"))
        .collect()
    )
