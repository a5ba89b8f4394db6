"""Generate a small version of every table from edge-case values, so ties and boundary cases are common.

All text, names and malformed records here are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from chatlake.sources import schemas
from tests.builders import CUTOFF, MICROSECOND, RUN_TIME, make_arrow_table, id_at

SCHEMAS = {
    "chat_messages": schemas.MESSAGES,
    "bucketed_messages": schemas.BUCKETED_MESSAGES,
    "archived_messages": schemas.BUCKETED_MESSAGES,
    "message_writes": schemas.WRITES,
    "message_feed": schemas.FEED,
    "page_requests": schemas.PAGE_REQUESTS,
    "sentiment_labels": schemas.LABELS,
    "stopword_lines": schemas.STOPWORD_LINES,
    "compound_words": schemas.COMPOUND_ENTRIES,
    "sentiment_lexicon": schemas.LEXICON_ENTRIES,
}

# The last two sort differently by code point than by UTF-16 code unit.
ROOMS = ["room_999"] * 6 + ["room_1"] * 4 + ["Room_1", "", " room", "phòng", "Ｚ", "𝐚"]
USERS = [
    None,
    "",
    "Ｚ",
    "𝐚",
    *["user_1"] * 8,
    *(f"user_{number}" for number in range(2, 14)),
]
TYPES = [None, "", "text", "text", "image", "file", "link", "Text"]
DEVICES = [None, "", "ios", "iOS", " web", "web", "desktop", "android"]
INVALID_BUCKETS = ["2026-07", "2026-04", "", "a/b=c %41*+", "007"]

SENT_TIMES = [
    *[datetime(2026, 7, 20, 6)] * 5,
    CUTOFF,
    datetime(1970, 1, 1),
    datetime(2025, 10, 1),
    datetime(2026, 1, 1),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 6, 28, 10, 11, 12),
    datetime(2026, 7, 13),
    datetime(2026, 7, 19),
    datetime(2026, 8, 1),
    datetime(2031, 1, 1),
]
WRITE_TIMES = [
    *[datetime(2026, 10, 20, 9)] * 3,
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 10, 1),
    RUN_TIME - timedelta(days=30),
    RUN_TIME + timedelta(days=3),
]
GAPS = [0, 0, 5, 10, 20, 30, 60, 300, 600, 1800, 3600]

WORDS = [
    *"an binh chi dung em giang hoa hoa hoa the THE x 5 42 ½ 𝐚 𝐚𝐛 川 Đẹp an_binh _ chi_dung".split(),
    *"e-mail don't (hoa) a.b ?!? ??.?? <.3 =)) =()( :)) :( <33 ??? !! ! hoa=))an".split(),
    *"http://a.example/x?!! HTTPS://WWW.B.example. xwww.c-d.example:80 www. http:// www.www.é".split(),
    "an binh chi",
    "đe\N{COMBINING DOT BELOW}p",
    "a\N{ZERO WIDTH SPACE}n",
    "\N{THUMBS UP SIGN}",
]
SPACES = [*[" "] * 8, "", "\t", "\r\n", "\x1c", "\x85", "\xa0", "\N{LINE SEPARATOR}"]
STOPWORDS = [
    "the",
    " THE\xa0",
    "",
    "\t",
    "x",
    "!!",
    "chi_dung",
    "em giang",
    "em",
    "it's",
    "42\\",
]
COMPOUNDS = [
    "an binh",
    "AN_binh  chi",
    "binh chi",
    "chi dung",
    "em giang",
    "hoa hoa",
    "x 5",
    "hoa",
    "",
]
LEXICON = [
    ("Đẹp", 3),
    (" hoa", -1),
    ("hoa", 1),
    ("=))", 2),
    (":(", -2),
    ("an", 0),
    ("the", 3),
]


class _RandomDataGenerator(random.Random):
    def near(self, timestamps: list[datetime]) -> datetime:
        offset = timedelta(seconds=self.choice(GAPS) * self.choice([-1, 1]))
        return (
            self.choice(timestamps) + offset + self.choice([-1, 0, 0, 1]) * MICROSECOND
        )

    def mostly(self, value):
        return value if self.random() < 0.9 else None

    def text(self) -> str | None:
        if self.random() < 0.35:
            return self.choice([None, "", " \xa0", "hoa", "hoa", "hoa"])
        if self.random() < 0.03:
            return "rare pair"
        return "".join(
            self.choice(WORDS) + self.choice(SPACES) for _ in range(self.randint(1, 12))
        )

    def values(self) -> dict:
        return {
            "user_id": self.choice(USERS),
            "content": self.text(),
            "msg_type": self.choice(TYPES),
            "device": self.choice(DEVICES),
            "is_edited": self.choice([None, True, False, False]),
            "sent_at": self.mostly(self.near(SENT_TIMES)),
            "written_at": self.mostly(self.near(WRITE_TIMES)),
        }

    def message(self, number: int) -> dict:
        message_id = id_at(
            self.near(SENT_TIMES), node=number, extra_ticks=self.choice([0, 0, 9])
        )
        return {
            "room_id": self.choice(ROOMS),
            "message_id": message_id,
            **self.values(),
        }

    def version_of(self, message: dict) -> dict:
        row = message | {
            name: value for name, value in self.values().items() if self.random() < 0.15
        }
        use_valid_bucket = row["sent_at"] and self.random() < 0.9
        return row | {
            "bucket_id": (
                f"{row['sent_at']:%Y-%m}"
                if use_valid_bucket
                else self.choice(INVALID_BUCKETS)
            )
        }

    def payload(self, message: dict) -> str | None:
        timestamp = (message["sent_at"] or CUTOFF).isoformat()
        fields = message | {
            "message_id": self.choice([str.upper, str.lower])(message["message_id"]),
            "sent_at": timestamp
            + self.choice(["Z", "Z", "+07:00", "-00:30", "+23:59", "", "Z\n"]),
            "written_at": {"room_id": 5},
        }
        if self.random() < 0.3:
            fields[self.choice(list(fields))] = self.choice(
                [None, 7, True, "", "true", ["x"], {}]
            )
        text = json.dumps(fields, ensure_ascii=self.random() < 0.5)
        malformed = [
            None,
            "",
            "null",
            text[:-1],
            f"[{text}]",
            f"{text} x",
            f"{text},{text}",
            f"{text}]",
        ]
        return (
            self.choice(malformed)
            if self.random() < 0.15
            else self.choice([text, f" {text}\n"])
        )

    def request(self, row: dict) -> dict:
        cursors = [
            None,
            row["message_id"],
            row["message_id"].upper(),
            id_at(self.near(SENT_TIMES)),
            "z",
        ]
        return {
            "requested_at": RUN_TIME,
            "room_id": self.mostly(row["room_id"]),
            "bucket_id": self.choice([None, row["bucket_id"], row["bucket_id"], ""]),
            "before_id": self.choice(cursors),
            "page_size": self.choice([None, -1, 0, 1, 3, 64, 2**31 - 1]),
        }

    def redelivered(self, rows: list[dict]) -> list[dict]:
        return rows + self.sample(rows, len(rows) // 5)


def _deduplicate(rows, key_columns) -> list[dict]:
    return list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )


def generate_edge_case_tables(seed: int = 1, size: int = 900) -> dict[str, list[dict]]:
    """Generate rows for every table, guaranteeing only key and required-column constraints."""
    rng = _RandomDataGenerator(seed)
    messages = [rng.message(number) for number in range(size)]
    messages += [message | {"room_id": rng.choice(ROOMS)} for message in messages[:20]]

    def generate_versions(count: int, pool_size: int | None = None) -> list[dict]:
        return [
            rng.version_of(message)
            for message in rng.choices(messages[:pool_size], k=count)
        ]

    bucketed = _deduplicate(generate_versions(size), schemas.ROW_KEY)
    writes = [
        row | {"write_id": number, "written_at": row["written_at"] or WRITE_TIMES[0]}
        for number, row in enumerate(generate_versions(size, pool_size=size // 2))
    ]
    feed = [
        {
            "record_id": number,
            "received_at": rng.choice(WRITE_TIMES),
            "payload": rng.payload(row),
        }
        for number, row in enumerate(generate_versions(size // 2, pool_size=size // 6))
    ]
    requests = [
        rng.request(row) | {"request_id": number}
        for number, row in enumerate(bucketed[: size // 6])
    ]
    labels = [
        row
        | {
            "label_id": number,
            "sentiment": rng.choice([*schemas.SENTIMENTS, "Positive", None]),
        }
        for number, row in enumerate(
            rng.choices(bucketed, k=size) + generate_versions(10)
        )
    ]
    scores = [*LEXICON, ("em giang", 2), (None, 1), ("dung", None)]
    return {
        "chat_messages": _deduplicate(generate_versions(size), schemas.MESSAGE_KEY),
        "bucketed_messages": bucketed,
        "archived_messages": _deduplicate(
            (row for row in generate_versions(size // 2) if row["sent_at"]),
            schemas.ROW_KEY,
        ),
        "message_writes": rng.redelivered(writes),
        "message_feed": rng.redelivered(feed),
        "page_requests": rng.redelivered(requests),
        "sentiment_labels": labels,
        "stopword_lines": [{"raw_line": line} for line in STOPWORDS],
        "compound_words": [
            {"entry": entry} for entry in [*COMPOUNDS, "hoa =))", "a.b (hoa"]
        ],
        "sentiment_lexicon": [{"term": term, "score": score} for term, score in scores],
    }


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table as Parquet and return the directory. Tables not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
