"""Test that a worker loads an ONNX model once and reuses it across tasks."""

from types import SimpleNamespace
from unittest import mock

import numpy as np
import tokenizers

from scoped_retrieval.embedders.onnx_model import onnx_embedder


def test_onnx_session_is_cached_across_tasks(spark, tmp_path):
    # Use a stub vocabulary and model that map each token to a one-hot vector.
    path = str(tmp_path / "tokenizer.json")
    tokenizers.Tokenizer(tokenizers.models.WordLevel({"fox": 0, "sea": 1}, "fox")).save(
        path
    )
    session = SimpleNamespace(
        get_inputs=lambda: [SimpleNamespace(name="input_ids")],
        run=lambda _, feed: [np.eye(2)[feed["input_ids"]]],
    )
    embedder = onnx_embedder(spark, b"model", path, 2)
    with mock.patch(
        "onnxruntime.InferenceSession", return_value=session
    ) as mock_session_cls:
        for _ in range(3):
            assert embedder.load()(["sea", "fox"]).tolist() == [[0, 1], [1, 0]]
    assert mock_session_cls.call_count == 1
