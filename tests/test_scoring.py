"""Compare per-task search with a brute-force ranking, using coarse vectors to force ties."""

import math
from unittest import mock

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from scoped_retrieval.functions import ragged
from scoped_retrieval.operators import scoring

STRING_LIST_TYPE = pa.list_(pa.string())
COMMON_FIELDS = {
    "embedding": pa.list_(pa.float32()),
    "scopes": STRING_LIST_TYPE,
    "tags": STRING_LIST_TYPE,
}
QUERY_SCHEMA = pa.schema(
    COMMON_FIELDS | {"metric": pa.string(), "tags_is_open": pa.bool_()}
)
PASSAGE_SCHEMA = pa.schema(COMMON_FIELDS | {"id": pa.string(), "article": pa.int64()})

names = st.lists(st.sampled_from("abc"), unique=True)
vectors = st.lists(
    st.sampled_from([-1.0, 0.0, 1.0, 2.0]), min_size=2, max_size=2
).filter(any)
common = {"embedding": vectors, "scopes": names, "tags": names}
queries = st.fixed_dictionaries(
    common | {"metric": st.sampled_from(scoring.METRICS), "tags_is_open": st.booleans()}
)
passages = st.fixed_dictionaries(common | {"article": st.integers(0, 3)})


def compute_score(query: dict, passage: dict) -> float:
    a, b = query["embedding"], passage["embedding"]
    dot = math.sumprod(a, b)
    norm_product = math.hypot(*a) * math.hypot(*b)
    scores = {"dot": dot, "cosine": dot / norm_product, "l2": -(math.dist(a, b) ** 2)}
    return round(scores[query["metric"]], 9)


def top_k_ids(
    query: dict, candidates: list[dict], k: int | None, one_per: str | None
) -> list[str]:
    top_id_by_group = {}
    for passage in sorted(
        candidates, key=lambda passage: (-compute_score(query, passage), passage["id"])
    ):
        top_id_by_group.setdefault(passage[one_per or "id"], passage["id"])
    return list(top_id_by_group.values())[:k]


@given(
    query_rows=st.lists(queries, min_size=1, max_size=5),
    passage_counts=st.lists(st.tuples(passages, st.integers(1, 5)), max_size=15),
    cutoffs=st.sampled_from([(1, None), (2, None), (4, None), (2, 0.5), (None, 0.0)]),
    one_per=st.sampled_from([None, "article"]),
    matrix_pairs=st.sampled_from([1, 10, 1000]),
    batch_rows=st.sampled_from([7, 100]),
)
@settings(deadline=None, max_examples=500)
def test_block_search_candidates_match_filters_and_include_top_k(
    query_rows, passage_counts, cutoffs, one_per, matrix_pairs, batch_rows
):
    copies = [passage for passage, count in passage_counts for _ in range(count)]
    rows = [passage | {"id": str(i * 37 % 101)} for i, passage in enumerate(copies)]
    query_block, (k, min_score) = (
        pa.RecordBatch.from_pylist(query_rows, QUERY_SCHEMA),
        cutoffs,
    )
    searcher = scoring.BlockSearch(
        query_block,
        scoring.VectorScorer(query_block),
        [scoring.ValueFilter(query_block, "tags")],
        ["embedding", "tags", one_per or "tags"],
        k,
        min_score,
        one_per,
    )
    candidates_by_query = [[] for _ in query_rows]
    size_overrides = {"_MATRIX_HEIGHT": 2, "_MATRIX_WIDTH": 9, "_PAIRS_PER_OUTPUT": 4}
    with mock.patch.multiple(scoring, _MATRIX_PAIRS=matrix_pairs, **size_overrides):
        batches = pa.Table.from_pylist(rows, PASSAGE_SCHEMA).to_batches(batch_rows)
        for batch in filter(len, map(searcher.in_scope, batches)):
            for query_indices, row_indices, _ in searcher.search(batch):
                for query_index, passage in zip(
                    query_indices, batch.take(row_indices).to_pylist()
                ):
                    candidates_by_query[query_index].append(passage)

    for query, candidates in zip(query_rows, candidates_by_query):
        eligible = [
            row
            for row in rows
            if {*row["scopes"]} & {*query["scopes"]}
            and (query["tags_is_open"] or {*row["tags"]} & {*query["tags"]})
            and (min_score is None or compute_score(query, row) >= min_score)
        ]
        assert all(passage in eligible for passage in candidates)
        assert top_k_ids(query, candidates, k, one_per) == top_k_ids(
            query, eligible, k, one_per
        )


@given(
    st.lists(
        st.tuples(st.lists(st.sampled_from(["a", "", None])), st.none() | st.booleans())
    )
)
@settings(deadline=None)
def test_factorize_rows_assigns_one_code_per_distinct_row(rows):
    lists, flags = ([row[column] for row in rows] for column in (0, 1))
    codes = ragged.factorize_rows(
        pa.array(lists, STRING_LIST_TYPE), pa.array(flags, pa.bool_())
    )
    assert (
        len(set(codes))
        == len(set(map(str, rows)))
        == len(set(zip(codes, map(str, rows))))
    )
