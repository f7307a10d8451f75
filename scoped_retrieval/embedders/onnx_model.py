"""Embedder backed by a neural text encoder exported to ONNX."""

from __future__ import annotations

import hashlib
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession

from scoped_retrieval.embedders.base import Embedder, Model
from scoped_retrieval.functions.vectors import normalize_rows


def onnx_embedder(
    spark: SparkSession,
    model: bytes,
    tokenizer_path: str,
    dimension: int,
    max_tokens: int = 512,
    batch_size: int = 32,
) -> Embedder:
    """Create an embedder that mean-pools a model's token embeddings and L2-normalizes the result.

    ``model`` is the content of an ONNX file. It takes ``input_ids`` and, optionally,
    ``attention_mask`` and ``token_type_ids``; its first output holds one embedding per token.
    ``tokenizer_path`` points to the matching ``tokenizer.json``. Both are broadcast to the
    executors, which need the ``onnxruntime`` and ``tokenizers`` packages.

    Texts longer than ``max_tokens`` are split into segments and pooled across them, not truncated.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    model_hash = hashlib.sha256(model + tokenizer_json.encode()).hexdigest()[:12]
    model_broadcast = spark.sparkContext.broadcast(
        {"model": model, "tokenizer": tokenizer_json}
    )

    def load() -> Model:
        # Workers reuse a broadcast value across tasks, so cache the loaded model in it.
        # Reloading the model for every task leaks worker memory.
        cache = model_broadcast.value
        if "opened" not in cache:
            cache["opened"] = _load_session_and_tokenizer(
                cache["model"], cache["tokenizer"], max_tokens
            )
        session, tokenizer = cache["opened"]

        def embed_texts(texts: list[str]) -> np.ndarray:
            segments = [
                (row, segment.ids)
                for row, encoding in enumerate(map(tokenizer.encode, texts))
                for segment in (encoding, *encoding.overflowing)
                if len(segment)
            ]
            segments.sort(key=lambda segment: len(segment[1]))
            totals = np.zeros((len(texts), dimension))
            for start in range(0, len(segments), batch_size):
                rows, sequences = zip(*segments[start : start + batch_size])
                np.add.at(totals, list(rows), _sum_token_embeddings(session, sequences))
            return normalize_rows(totals)

        return embed_texts

    return Embedder(
        f"onnx-{model_hash}-{max_tokens}", dimension, load, batch_size=8 * batch_size
    )


def _load_session_and_tokenizer(model: bytes, tokenizer_json: str, max_tokens: int):
    import onnxruntime
    import tokenizers

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_padding()
    tokenizer.enable_truncation(max_tokens)
    return onnxruntime.InferenceSession(model, options), tokenizer


def _sum_token_embeddings(session, sequences: tuple[list[int], ...]) -> np.ndarray:
    lengths = np.array([len(sequence) for sequence in sequences])
    mask = np.arange(lengths.max()) < lengths[:, None]
    input_ids = np.zeros(mask.shape, np.int64)
    input_ids[mask] = np.concatenate(sequences)
    available_inputs = {
        "input_ids": input_ids,
        "attention_mask": mask.astype(np.int64),
        "token_type_ids": np.zeros_like(input_ids),
    }
    input_feed = {
        spec.name: available_inputs[spec.name] for spec in session.get_inputs()
    }
    return session.run(None, input_feed)[0].sum(
        axis=1, where=mask[:, :, None], dtype=np.float64
    )
