import dataclasses
import json
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scoped_retrieval.embedders.base import embed
from scoped_retrieval.embedders.hashing import hashing_embedder
from scoped_retrieval.jobs import search, serving, streams
from scoped_retrieval.operators import requests, retrieval
from scoped_retrieval.workspace import Workspace
from tests.support import brute_force
from tests.support.compare import (
    assert_rows_equal,
    index_by_key,
    select_columns,
    read_deduplicated_rows,
    read_rows,
    collect_rows,
)
from tests.support.expected import expected_chunks_for_both_batches, expected_answers
from tests.support.faults import stopped_before_publishing

# Synthetic request bodies; most are intentionally malformed.
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[{}]",
    "{} {}",
    "{'filters': {}}",
    '{"filters": {},}',
    '{"extra": NaN}',
    '{"extra": 01}',
    '{"extra": "raw\ttab"}',
    '{"filters": {"access_list": "ana"}}',
    '{"filters": {"access_list": ""}}',
    '{"filters": {"access_list": [["ana"]]}}',
    '{"filters": []}',
    '{"messages": {"content": "hi"}}',
    '{"messages": [{"content": 1}]}',
    '{"messages": [{"role": false}]}',
    '{"messages": [], "messages": 1}',
    "[" * 200_000,
]
WELL_FORMED_BODIES = {
    " {}\n": (None, None),
    '{"Messages": 1, "extra": 1' + "0" * 5000 + "}": (None, None),
    '{"messages": 1, "messages": [null, {"name": 2}]}': ([None, (None, None)], None),
    '{"filters": {"a": 1, "a": [null, "x"], "": null}}': (
        None,
        {"a": [None, "x"], "": None},
    ),
    r'{"messages": [{"content": "\ud83d\ude42 \ud83d"}]}': (
        [(None, "\N{SLIGHTLY SMILING FACE} \N{REPLACEMENT CHARACTER}")],
        None,
    ),
}


def test_request_bodies_are_fully_parsed_or_marked_malformed(spark):
    bodies = spark.createDataFrame(
        [(body,) for body in (*MALFORMED_BODIES, *WELL_FORMED_BODIES)], "body STRING"
    )
    parsed = {row.body: row[1:] for row in requests.parse_requests(bodies).collect()}
    expected_valid = {
        body: (False, *content) for body, content in WELL_FORMED_BODIES.items()
    }
    assert (
        parsed == dict.fromkeys(MALFORMED_BODIES, (True, None, None)) | expected_valid
    )


def test_decode_responses_accepts_only_strict_json_string_arrays(spark):
    # Synthetic response bodies; the last group is intentionally malformed.
    bodies = {
        " [ ]\n": [],
        r'["a\"\\ud83d\/" , "\uD83D\ude42 \ud83d\u0041 \ude42"]': [
            'a"\\ud83d/',
            "\N{SLIGHTLY SMILING FACE} \N{REPLACEMENT CHARACTER}A \N{REPLACEMENT CHARACTER}",
        ],
        json.dumps(["é\n" * 50_000, *"x" * 50_000]): ["é\n" * 50_000, *"x" * 50_000],
    }
    bodies |= dict.fromkeys(
        [None, "", "[1]", "[null]", '["a",]', "['a']", '["\t"]', '["a"] x']
    )
    responses = spark.createDataFrame(
        [(200, body) for body in bodies], ["status_code", "body"]
    )
    assert (
        dict(requests.decode_responses(responses).select("body", "chunks").collect())
        == bodies
    )


def test_request_parse_quarantines_malformed_bodies(spark, data_dir, settings):
    expected, malformed = [], []
    for line in read_deduplicated_rows(data_dir, "request_lines"):
        request = brute_force.parse_body(line["body"])
        row = {"request_id": line["request_id"], "malformed": request is None}
        row |= request or {"messages": None, "filters": None}
        if row["filters"] is not None:
            row["filters"] = [
                {"name": k, "accepted": v} for k, v in sorted(row["filters"].items())
            ]
        expected.append(row)
        malformed += [] if request else [line]
    assert_rows_equal(serving.request_parse(spark, data_dir, settings), expected)
    quarantine_path = Workspace(spark, settings).folder("quarantine/request_lines/*")
    assert_rows_equal(spark.read.parquet(quarantine_path), malformed)


def test_serve_request_log_answers_requests_and_quarantines_errors(
    spark, data_dir, settings
):
    expected = expected_answers(data_dir)
    answers = serving.serve_request_log(spark, data_dir, settings)
    assert_rows_equal(
        answers, select_columns(expected, ["request_id", "chunks", "error"])
    )
    quarantined_df = spark.read.parquet(
        Workspace(spark, settings).folder("quarantine/requests/*")
    )
    assert_rows_equal(
        quarantined_df,
        select_columns(
            [row for row in expected if row["error"]], quarantined_df.columns
        ),
    )


def test_stream_retrieve_matches_batch_answers(spark, data_dir):
    expected = select_columns(
        expected_answers(data_dir), ["request_id", "received_at", "chunks", "error"]
    )
    assert_rows_equal(streams.stream_retrieve(spark, data_dir), expected)


def test_requests_built_from_turns_round_trip_through_json(spark, data_dir):
    turns = {}
    for row in read_rows(data_dir, "conversations"):
        turns.setdefault(row["conv_id"], set()).add(
            (row["turn"], row["role"], row["text"])
        )
    request_rows = collect_rows(serving.request_build(spark, data_dir, user="ana"))
    assert sorted(row["request_id"] for row in request_rows) == sorted(turns)
    for row in request_rows:
        sorted_turns = sorted(
            turns[row["request_id"]],
            key=lambda turn: [(v is not None, v) for v in turn],
        )
        messages = [{"role": role, "content": text} for _, role, text in sorted_turns]
        assert (row["messages"], row["query"]) == (messages, messages[-1]["content"])
        assert "\n" not in row["body"] and set(json.loads(row["body"])) == {
            "messages",
            "filters",
        }
        request = {"messages": messages, "filters": {"access_list": ["ana"]}}
        assert brute_force.parse_body(row["body"]) == request


def test_articles_to_answers_recovers_from_interrupted_run(spark, data_dir, settings):
    index = brute_force.build_text_index(
        list(index_by_key(expected_chunks_for_both_batches(data_dir)).values())
    )
    expected = [
        {"probe_id": probe["probe_id"], "principal": user}
        | brute_force.answer_request(
            {
                "messages": [{"content": probe["question"]}],
                "filters": {"access_list": [user]},
            },
            index,
        )
        for probe in read_rows(data_dir, "probes")
        for user in ("user_a", "user_b", "user_c")
    ]
    with stopped_before_publishing(4):
        serving.articles_to_answers(spark, data_dir, settings)
    assert_rows_equal(serving.articles_to_answers(spark, data_dir, settings), expected)


def test_filter_columns_are_read_from_settings(spark, sample_dir, settings, tmp_path):
    passages = read_rows(sample_dir, "passages")
    target = next(
        p
        for p in passages
        if p["title"] and p["chunk"] and "user_b" in p["access_list"]
    )
    filters = {"access_list": ["user_b"], "title": [target["title"]]}
    request = {
        "request_id": 1,
        "messages": [{"content": "anything"}],
        "filters": filters,
    }
    schema = pq.read_schema(f"{sample_dir}/requests.parquet")
    pq.write_table(
        pa.Table.from_pylist([request], schema), tmp_path / "requests.parquet"
    )
    shutil.copy(f"{sample_dir}/passages.parquet", tmp_path)

    assert (
        serving.retrieve(spark, str(tmp_path), settings).first().error
        == "unknown_filter"
    )
    title_settings = dataclasses.replace(settings, filter_columns=["title"])
    chunks = serving.retrieve(spark, str(tmp_path), title_settings).first().chunks
    assert chunks and set(chunks) <= {
        p["chunk"] for p in passages if p["title"] == target["title"]
    }
    with pytest.raises(ValueError, match="colour"):
        search.retrieve_by_columns(
            spark, sample_dir, dataclasses.replace(settings, filter_columns=["colour"])
        )


@pytest.fixture
def library(spark):
    passages = [
        ("1_0", "An old song about the harvest", ["ana", "ben"]),
        ("2_0", "The song of the thunder god", ["ben", "cy"]),
    ]
    df = spark.createDataFrame(
        passages, "id STRING, chunk STRING, access_list ARRAY<STRING>"
    )
    return df.withColumn("embedding", embed("chunk", hashing_embedder()))


def test_retrieve_falls_back_to_next_authorized_passage(spark, library):
    question_df = spark.createDataFrame(
        [("What is the song of the thunder god?",)], "question STRING"
    )
    requests_df = requests.build_user_requests(question_df, ["ana", "ben", "cy", "dee"])
    requests_df = requests_df.withColumnRenamed("principal", "request_id")
    answers = retrieval.retrieve(requests_df, library, hashing_embedder()).select(
        "request_id", "hit_ids"
    )
    expected = {"ana": ["1_0"], "ben": ["2_0", "1_0"], "cy": ["2_0"], "dee": []}
    assert dict(answers.collect()) == expected


def test_request_filters_can_only_narrow_trusted_principals(spark, library):
    # Synthetic conversation.
    messages = [("user", "song"), ("assistant", None)]
    cases = [
        (["ana"], {"access_list": ["ben"]}, [], None),
        (["ana", "cy"], {"access_list": ["cy", "ben"]}, ["2_0"], None),
        (["ana"], None, ["1_0"], None),
        (None, {"access_list": ["ben"]}, [], None),
        (None, None, None, "missing_principal"),
        (["ana"], {"lang": ["en"]}, None, "unknown_filter"),
    ]
    requests_df = spark.createDataFrame(
        [
            (request_id, messages, case[1], case[0])
            for request_id, case in enumerate(cases)
        ],
        f"{requests.REQUEST_LINE_SCHEMA.toDDL()}, held ARRAY<STRING>",
    )
    answers = retrieval.retrieve(
        requests_df, library, hashing_embedder(), trusted="held", role="user"
    )
    actual = answers.sort("request_id").select("hit_ids", "error").collect()
    assert actual == [case[2:] for case in cases]
