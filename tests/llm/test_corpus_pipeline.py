import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from scoped_retrieval.plans import sizing
from tests.llm.support import edited, reference_token_ids, prose


def test_each_stage_filters_out_expected_documents(spark, tmp_path):
    # The last three groups are deliberately low-quality or duplicated test data.
    clean = dict(enumerate(map(prose, range(40))))
    garbled = {
        100 + n: prose(100 + n).translate(str.maketrans("aeio", "xqzw"))
        for n in range(20)
    }
    rule_violations = {200: prose(200, 30), 201: " ".join([prose(201, 20)] * 5)}
    duplicates = {
        300: clean[1],
        301: edited(clean[2], 0, 1),
        302: edited(clean[2], 1, 1),
    }
    texts = clean | garbled | rule_violations | duplicates | {400: None, 401: ""}
    docs = [
        {"doc_id": n, "text": text, "score": "own", "kept": None}
        for n, text in texts.items()
    ]
    labels = [{"doc_id": n, "quality": int(n in clean)} for n in clean | garbled]
    schema = pa.schema(
        {"doc_id": "int64", "text": "string", "score": "string", "kept": "string"}
    )
    pq.write_table(
        pa.Table.from_pylist(docs + docs[:1], schema), tmp_path / "documents.parquet"
    )
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")

    df, ids_by_stage = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES:
        df = sizing.materialize(stage(spark, df, str(tmp_path)))
        assert name == "packing" or df.columns == schema.names
        ids_by_stage.append({row.doc_id for row in df.collect()})
    assert ids_by_stage[0] - {400, 401} == {*clean, *rule_violations, *duplicates}
    assert ids_by_stage[1:] == [{*clean, *duplicates}, {*clean}, {*clean}]
    packed = sorted(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in df.collect()
    )
    assert packed == [(n, reference_token_ids(text) + [1]) for n, text in clean.items()]
