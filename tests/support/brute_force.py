"""Brute-force reference implementations of chunking and search, independent of the library."""

import functools
import hashlib
import itertools
import json
import math
import os
import unicodedata

import numpy as np
from tokenizers import Tokenizer


@functools.cache
def tokenizer() -> Tokenizer:
    instance = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    instance.encode_special_tokens = True
    return instance


@functools.cache
def tokens(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def windows(items: list, size: int = 400, overlap: int = 20) -> list[list]:
    result = []
    while items:
        result.append(items[:size])
        items = items[size - overlap :] if len(items) > size else []
    return result


def token_pieces(text: str | None) -> list[str]:
    return [
        tokenizer().decode(ids, skip_special_tokens=False)
        for ids in windows(tokens(text))
    ]


def chunks(articles: list[dict], split=token_pieces, **extra_columns) -> list[dict]:
    return [
        {
            "id": f"{article['id']}_{chunk_no}",
            "parent_id": article["id"],
            "chunk_no": chunk_no,
        }
        | {name: value for name, value in article.items() if name not in ("id", "text")}
        | {"chunk": chunk, **extra_columns}
        for article in articles
        for chunk_no, chunk in enumerate(split(article["text"]))
    ]


@functools.cache
def text_vector(text: str | None) -> list[float]:
    vector = [0.0] * 256
    runs = itertools.groupby(
        (text or "").lower(), lambda c: unicodedata.category(c)[0] in "LN"
    )
    for is_word, run in runs:
        if is_word:
            word_hash = int(hashlib.md5("".join(run).encode()).hexdigest()[:8], 16)
            vector[word_hash % 256] += 1 if word_hash < 2**31 else -1
    return vector


def names(values: list | None) -> set[str]:
    return set(values or []) - {None}


def usable(vector: list | None, dimension: int = 64) -> bool:
    finite = [x for x in vector or [] if x is not None and math.isfinite(x)]
    return len(vector or []) == len(finite) == dimension and any(finite)


def normalize(vector: list[float]) -> np.ndarray:
    return np.array(vector) / np.linalg.norm(vector)


def permitted(filters: dict | None, passage: dict) -> bool:
    filters = dict(filters or {})
    if not names(filters.pop("access_list", None)) & names(passage["access_list"]):
        return False
    return all(
        key in ("lang", "site") and passage[key] in names(filters[key])
        for key in filters
    )


def rank_passages(
    request: dict, passages: list[dict], dimension: int = 64
) -> list[dict]:
    """Return all permitted passages with a cosine similarity ``score``, highest first."""
    if not usable(request["embedding"], dimension):
        return []
    query = normalize(request["embedding"])
    scored = [
        passage | {"score": float(query @ normalize(passage["embedding"]))}
        for passage in passages
        if permitted(request["filters"], passage)
        and usable(passage["embedding"], dimension)
    ]
    return sorted(scored, key=lambda hit: (-round(hit["score"], 9), hit["id"]))


def build_text_index(passages: list[dict]) -> list[dict]:
    return [
        passage | {"embedding": text_vector(passage["chunk"])} for passage in passages
    ]


def answer_request(request: dict | None, index: list[dict]) -> dict:
    """Return ``hit_ids``, ``chunks`` and ``error`` for a request (``None`` means malformed)."""
    null_result = {"hit_ids": None, "chunks": None}
    if request is None:
        return null_result | {"error": "malformed_request"}
    query = ((request["messages"] or [None])[-1] or {}).get("content")
    filters = request["filters"] or {}
    if query is None:
        return null_result | {"error": "missing_query"}
    if not names(filters.get("access_list")):
        return null_result | {"error": "missing_principal"}
    if set(filters) - {"access_list", "lang", "site"}:
        return null_result | {"error": "unknown_filter"}
    hits = rank_passages(
        {"embedding": text_vector(query), "filters": filters}, index, 256
    )[:2]
    return {
        "hit_ids": [h["id"] for h in hits],
        "chunks": [h["chunk"] for h in hits],
        "error": None,
    }


def parse_body(body: str | None) -> dict | None:
    def check_type(value, expected_type):
        if value is not None and not isinstance(value, expected_type):
            raise ValueError(expected_type)
        return value

    def parse_message(value):
        if check_type(value, dict) is not None:
            return {key: check_type(value.get(key), str) for key in ("role", "content")}

    try:
        payload = check_type(json.loads(body or ""), dict)
        if payload is None:
            return None
        messages = check_type(payload.get("messages"), list)
        filters = payload.get("filters")
        for values in (check_type(filters, dict) or {}).values():
            for value in check_type(values, list) or []:
                check_type(value, str)
        return {
            "messages": messages and [parse_message(m) for m in messages],
            "filters": filters,
        }
    except ValueError:
        return None
