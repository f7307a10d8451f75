"""Generators for small input tables with a high proportion of edge cases.

All data is synthetic, including the chat turns and the malformed JSON. Values are drawn from
small pools, so ties, duplicates and boundary values are frequent.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 2, 14, 21, tzinfo=UTC)
TICK = timedelta(microseconds=1)

NAMES = [
    "user_a",
    "user_b",
    "user_b",
    "user_c",
    "User_A",
    "user_a ",
    "",
    "all_staff",
    "team_1",
]
NAMES += ["team_2", "ring_0", "level_9", "gone", "1:user_a"]
# These two sort in opposite orders by code point and by UTF-16 code unit.
NAMES += ["\N{FULLWIDTH LATIN CAPITAL LETTER A}", "\N{SLIGHTLY SMILING FACE}"]
LANGS = ["en", "en", "de", "", None]
SITES = ["main", "main", "help", "closed", "blank", "nowhere", None]
WORDS = [
    "red",
    "Red",
    "fox",
    "hen",
    "sea",
    "oak",
    "größe",
    "ЯСНО",
    "ねこ",
    "42",
    "½",
    "a_b",
    "it's",
]
SEPARATORS = [
    " ",
    " ",
    " ",
    "  ",
    "\t",
    "\n",
    "\r\n",
    "\n \t\n",
    ", ",
    '"',
    "\\",
    "\f",
    ". ",
]
SEPARATORS += ["\N{NO-BREAK SPACE}"]

_TEXTS = pa.list_(pa.string())
_VECTOR = pa.list_(pa.float32())
_INSTANT = pa.timestamp("us", "UTC")
_COLUMN_TYPES = {
    "chunk_no": pa.int32(),
    "status_code": pa.int32(),
    "access_list": _TEXTS,
    "hit_ids": _TEXTS,
    "embedding": _VECTOR,
    "filters": pa.map_(pa.string(), _TEXTS),
    "messages": pa.list_(pa.struct({"role": pa.string(), "content": pa.string()})),
    **dict.fromkeys(
        ["revised_at", "committed_at", "happened_at", "received_at"], _INSTANT
    ),
    "served_at": _INSTANT,
}


def write_tables(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_tables(seed: int = 0) -> dict[str, pa.Table]:
    generator = _RowGenerator(seed)
    articles = generator.articles()
    passages = generator.passages()
    requests = [generator.request(i) for i in range(90)]
    at_least_once = {
        "articles": articles,
        "articles_next": generator.later_export(articles),
        "passage_changes": generator.changes(passages),
        "grant_events": [generator.grant_event(i) for i in range(150)],
        "memberships": generator.memberships(),
        "requests": requests,
        "request_lines": [generator.request_line(i) for i in range(100, 190)],
        "responses": [generator.response(i, requests, passages) for i in range(160)],
        "conversations": [generator.turn() for _ in range(40)],
    }
    unique = {
        "sites": [
            {"site": "main", "access_list": ["user_b", None, "user_a", "user_b"]},
            {"site": "help", "access_list": [""]},
            {"site": "closed", "access_list": [None]},
            {"site": "blank", "access_list": None},
        ],
        "passages": passages,
        "judgments": [generator.judgment(i, passages) for i in range(400)],
        "probes": [
            {
                "probe_id": i,
                "question": generator.text(),
                "embedding": generator.vector(),
            }
            for i in range(16)
        ],
    }
    tables = unique | {
        name: generator.redelivered(rows) for name, rows in at_least_once.items()
    }
    return {
        name: pa.table(
            {
                col: pa.array([r[col] for r in rows], _COLUMN_TYPES.get(col))
                for col in rows[0]
            }
        )
        for name, rows in tables.items()
    }


class _RowGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.topics = [[self.gauss(0, 0.125) for _ in range(64)] for _ in range(3)]
        self.stock_texts = [None, "", " \n", "?!", *[self.prose(4) for _ in range(3)]]

    def one(self, *options):
        return self.choice(options)

    def redelivered(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 4)
        return self.sample(rows, len(rows))

    def prose(self, num_words: int) -> str:
        return "".join(
            self.choice(WORDS) + self.choice(SEPARATORS) for _ in range(num_words)
        )

    def text(self) -> str | None:
        return self.one(self.choice(self.stock_texts), self.prose(self.randint(1, 9)))

    def names(self) -> list[str | None] | None:
        if self.random() < 0.06:
            return None
        return self.choices([*NAMES, None], k=self.one(0, 1, 1, 2, 2, 3, 3, 5))

    def instant(self) -> datetime:
        return (
            START
            + timedelta(minutes=30 * self.randrange(12))
            + self.one(-1, 0, 0, 1) * TICK
        )

    def vector(self) -> list[float | None] | None:
        topic = self.choice(self.topics)
        if self.random() < 0.15:
            invalid = [
                [value, *topic[1:]] for value in (None, math.nan, math.inf, -math.inf)
            ]
            return self.one(
                None, [], topic[:63], [*topic, 0.0], [0.0] * 64, [-0.0] * 64, *invalid
            )
        axis = self.randrange(4)
        noisy = [[x + self.gauss(0, 0.07) for x in topic] for _ in range(3)]
        return self.one(
            topic, [4 * x for x in topic], [float(i == axis) for i in range(64)], *noisy
        )

    def article(self, article_id: int, text: str | None) -> dict:
        return {
            "id": article_id,
            "title": self.text(),
            "revision_id": self.randrange(100),
            "revised_at": self.one(None, self.instant(), self.instant()),
            "lang": self.choice(LANGS),
            "site": self.choice(SITES),
            "text": text,
        }

    def articles(self) -> list[dict]:
        texts = [" a" * count for count in (1, 20, 21, 380, 381, 400, 401, 780, 781)]
        texts += [
            " a" * 399 + "\U0001f642",
            "one <|endoftext|> two",
            "x" * 4100 + "\n\ny",
            " ",
        ]
        texts += [
            None,
            None,
            None,
            "",
            "",
            *[self.prose(self.randint(50, 900)) for _ in range(14)],
        ]
        return [self.article(7 * i - 20, text) for i, text in enumerate(texts)]

    def later_export(self, articles: list[dict]) -> list[dict]:
        def mutate(article: dict) -> dict:
            text = article["text"] or ""
            timestamp_edit = {"revised_at": (article["revised_at"] or START) + TICK}
            text_edits = [
                {"text": new} for new in (text[:300], text + self.prose(200), None, "")
            ]
            metadata_edits = {"site": "help"}, {"title": ""}
            return article | self.one(
                {}, {}, *metadata_edits, timestamp_edit, *text_edits
            )

        retained = [
            mutate(article) for article in articles[3:] if article["text"] is not None
        ]
        backfilled = [
            row | {"text": "now written"} for row in articles if row["text"] is None
        ]
        return (
            retained
            + backfilled
            + [self.article(1000 + n, self.prose(200)) for n in range(4)]
        )

    def passage(self, parent_id: int, chunk_no: int) -> dict:
        return {
            "id": f"{parent_id}_{chunk_no}",
            "parent_id": parent_id,
            "chunk_no": chunk_no,
            "title": self.one(None, "", "Title"),
            "lang": self.choice(LANGS),
            "site": self.choice(SITES),
            "chunk": self.text(),
            "access_list": self.names(),
            "embedding": self.vector(),
            "commit_version": self.randint(3, 5),
        }

    def passages(self) -> list[dict]:
        keys = [(1, n) for n in range(45)] + [
            (p, n) for p in range(2, 30) for n in range(3)
        ]
        rows = [self.passage(*key) for key in keys if self.random() < 0.9]
        chain = [[f"link_{n * 7 % 23}", f"link_{(n + 1) * 7 % 23}"] for n in range(20)]
        access_lists = enumerate([*chain, ["alone"]])
        return rows + [
            self.passage(30, n) | {"access_list": names} for n, names in access_lists
        ]

    def changes(self, passages: list[dict]) -> list[dict]:
        changed = self.sample(passages, 50) + [
            self.passage(40 + n, 0) for n in range(10)
        ]
        versions = [2, 3, 4, 5, 6, 7, 8, 65_535, 65_536, 65_537, 200_000, 900_000]
        rows = []
        for row in changed:
            for version in sorted(self.sample(versions, self.one(1, 1, 2, 4, 9))):
                other = self.passage(row["parent_id"], row["chunk_no"])
                edits = [
                    {key: other[key]}
                    for key in ("access_list", "chunk", "site", "embedding")
                ]
                row = row | self.one({}, other, *edits)
                rows.append(
                    row
                    | {
                        "commit_version": version,
                        "change_type": self.one(
                            "insert", "update", "update", "delete", "DELETE"
                        ),
                        "committed_at": self.instant(),
                    }
                )
        return rows

    def grant_event(self, event_id: int) -> dict:
        return {
            "event_id": event_id,
            "happened_at": START + self.randrange(3) * TICK,
            "parent_id": self.one(1, self.randrange(36)),
            "principal": self.choice([*NAMES, None]),
            "op": self.one("grant", "revoke", "revoke", "Grant"),
        }

    def memberships(self) -> list[dict]:
        edges = [
            ("user_a", "team_1"),
            ("user_b", "team_1"),
            ("user_b", "team_2"),
            ("user_c", None),
        ]
        edges += [("team_1", "all_staff"), ("team_2", "team_1"), ("team_2", "team_2")]
        edges += [
            ("", "level_0"),
            ("self", "self"),
            ("self", "gone"),
            ("level_1", "level_3"),
        ]
        edges += [(f"level_{n}", f"level_{n + 1}") for n in range(12)]
        edges += [(f"ring_{n}", f"ring_{(n + 1) % 3}") for n in range(3)] + [
            ("ring_1", "team_2")
        ]
        return [{"member_name": member, "group_name": group} for member, group in edges]

    def message(self) -> dict | None:
        role = self.one("user", "user", "assistant", "User", None)
        message = {"role": role, "content": self.text()}
        return message if self.random() < 0.95 else None

    def filters(self) -> dict | None:
        if self.random() < 0.08:
            return self.one(None, {}, {"lang": ["en"]})
        lang = {
            "lang": self.one(None, [], self.sample(LANGS, 2), self.sample(LANGS, 3))
        }
        site = {"site": self.sample(SITES, 3)}
        unknown = {self.one("Lang", "title"): ["en"]}
        metadata_filters = self.one({}, {}, {}, {}, lang, site, site | lang, unknown)
        return metadata_filters | {"access_list": self.names()}

    def request(self, request_id: int) -> dict:
        messages = [self.message() for _ in range(self.one(0, 1, 1, 1, 1, 2, 2, 3, 3))]
        return {
            "request_id": request_id,
            "received_at": self.instant(),
            "caller": self.one(
                "user_a", "user_b", "user_b", "user_c", "", "ring_2", "guest", None
            ),
            "messages": messages if self.random() < 0.96 else None,
            "filters": self.filters(),
            "embedding": self.vector(),
        }

    def request_line(self, request_id: int) -> dict:
        request = self.request(request_id)
        payload = {"params": {"k": 5}} | {
            key: request[key] for key in ("filters", "messages")
        }
        body = json.dumps(
            payload, ensure_ascii=self.one(True, False), indent=self.one(None, 1)
        )
        if self.random() < 0.2:
            wrong_type = json.dumps(payload | {"filters": {"access_list": "user_b"}})
            body = self.one(
                None, "", "null", body[:-1], body + " x", f"[{body}]", wrong_type
            )
        envelope = {
            key: request[key] for key in ("request_id", "received_at", "caller")
        }
        return envelope | {"body": body}

    def response(
        self, response_id: int, requests: list[dict], passages: list[dict]
    ) -> dict:
        request = self.one(requests[0], self.choice(requests), self.choice(requests))
        delay = (
            timedelta(minutes=self.one(-1, 0, 0, 2, 10)) + self.one(-1, 0, 0, 1) * TICK
        )
        hits = self.choices(
            [*passages, {"id": None}, {"id": "41_0"}, {"id": "0_0"}] * 2, k=3
        )
        body = json.dumps(
            [hit.get("chunk") or "" for hit in hits] + self.one([], ["unknown"])
        )
        edge_case_bodies = None, "[]", "[1]", "[null]", body[:-1]
        return {
            "response_id": response_id,
            "request_id": request["request_id"] if self.random() < 0.93 else 999,
            "served_at": request["received_at"] + delay,
            "status_code": self.one(200, 200, 200, 429, 500),
            "body": body if self.random() < 0.8 else self.one(*edge_case_bodies),
            "hit_ids": self.one(
                None, [], ["41_0", None], *[[hit["id"] for hit in hits]] * 6
            ),
        }

    def judgment(self, judgment_id: int, passages: list[dict]) -> dict:
        return {
            "judgment_id": judgment_id,
            "request_id": self.one(self.randrange(4), self.randrange(95)),
            "passage_id": self.choice([*passages[:40], {"id": "0_0"}])["id"],
            "relevant": self.one(True, True, False, None),
        }

    def turn(self) -> dict:
        return {
            "conv_id": self.one(0, self.randrange(8)),
            "turn": self.one(None, 0, 1, 2, 10),
            "role": self.one(None, "user", "assistant"),
            "text": self.one(self.text(), *NAMES[-2:]),
        }
