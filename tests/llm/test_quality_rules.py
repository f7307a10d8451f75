import collections
import re
import time

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from scoped_retrieval.llm import jobs, jobs_sql, text_measures
from scoped_retrieval.llm.quality_rules import (
    DEFAULT_RULES,
    Measured,
    Rule,
    apply_rules,
    order_rules,
)
from scoped_retrieval.llm.text_measures import n_words
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support.compare import (
    assert_rows_equal,
    index_by_key,
    read_rows,
    collect_rows,
    run_sql,
)


def reference_metrics(text: str) -> dict[str, int]:
    word_pattern = re.compile(r"[^\x20\x09-\x0d]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = collections.Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


@given(
    st.lists(
        st.text() | st.text("ab é|  \n\n\r\x0b\x1c\u00a0", max_size=60), min_size=1
    )
)
@example([text or "" for text in EDGE_CASE_TEXTS])
@example(["a b c", "a b c", "a a a a"])
@settings(deadline=None, max_examples=300)
def test_metrics_match_reference_implementation(texts):
    sliced_array = pa.array(["before", *texts])[1:]
    for name in reference_metrics(""):
        expected = [reference_metrics(text)[name] for text in texts]
        assert getattr(text_measures, name)(sliced_array).tolist() == expected


def test_each_rule_rejects_violations_and_accepts_clean_text():
    # Each text deliberately violates the rule named by its key.
    words = prose(0).split()
    violations = {
        "too_short": " ".join(words[:49]),
        "repeated_phrases": " ".join(words[:40] * 3),
        "repeated_lines": prose(0) + "\nMenu" * 5,
        "many_symbols": " | ".join(words),
        "short_words": " ".join(prose(0).replace(" ", "")),
        "long_words": " ".join(word * 5 for word in words),
        "few_letters": " ".join(f"{word} {n}" for n, word in enumerate(words)),
        "shouting": prose(0).upper(),
    }
    for rule in DEFAULT_RULES:
        texts = pa.array([violations[rule.name], prose(1, 50), prose(2, 5000)])
        assert rule.rejects(Measured(texts)).tolist() == [True, False, False]


def test_rules_are_ordered_by_rejections_per_cost_and_short_circuit(spark):
    expensive_rule_row_count = spark.sparkContext.accumulator(0)

    def make_rule(name: str, rejected_word_counts: range, cpu_seconds: float) -> Rule:
        def rejects(metrics: Measured) -> np.ndarray:
            expensive_rule_row_count.add(len(metrics.texts) * (name == "dear"))
            deadline = time.thread_time() + cpu_seconds
            while time.thread_time() < deadline:
                pass
            return np.isin(metrics[n_words], rejected_word_counts)

        return Rule(name, rejects)

    rules = [
        make_rule("dear", range(95), 0.2),
        make_rule("shadowed", range(40), 0.01),
        make_rule("narrow", range(70, 80), 0.01),
        make_rule("broad", range(70), 0.01),
    ]
    docs_df = documents(spark, ["word " * n for n in range(100)])
    assert [r.name for r in order_rules(docs_df, rules)] == [
        "broad",
        "narrow",
        "dear",
        "shadowed",
    ]
    result_df = apply_rules(docs_df, rules)
    count_before = expensive_rule_row_count.value
    rejection_counts = collections.Counter(
        row.rejected_by for row in result_df.collect()
    )
    assert rejection_counts == {"broad": 70, "narrow": 10, "dear": 15, None: 5}
    assert expensive_rule_row_count.value - count_before == 20


def test_job_matches_reference_sql(spark, sample_dir, tmp_path):
    documents(spark, EDGE_CASE_TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    for input_dir in (sample_dir, str(tmp_path)):
        expected = run_sql(input_dir, jobs_sql.CHECK_QUALITY_RULES, ["documents"])
        assert_rows_equal(jobs.check_quality_rules(spark, input_dir), expected)


def test_job_keeps_only_high_quality_documents(spark, sample_dir):
    rows_by_id = index_by_key(
        collect_rows(jobs.check_quality_rules(spark, sample_dir)), "doc_id"
    )
    for document in read_rows(sample_dir, "documents"):
        row = rows_by_id[document["doc_id"]]
        metrics = reference_metrics(document["text"])
        base_failed = (
            metrics["n_words"] < 50
            or 2 * metrics["n_repeat_words"] > metrics["n_words"]
        )
        assert metrics.items() <= row.items() and row["base_failed"] == base_failed
    for label in read_rows(sample_dir, "labels"):
        row = rows_by_id[label["doc_id"]]
        assert row["kept"] == (label["quality"] == 1 and not row["base_failed"])
