"""Small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that operators use internally or in their output.
CLASHING_NAMES = (
    "doc tag row digest claim size winner beaten place node first rows verdict score start end spans words "
    "stream shard kept taken target count draw order features host path rule vector cell excerpt"
).split()
ALPHABETS = {"aa": ("ptk", "aiu"), "bb": ("bdgmn", "eo"), "cc": ("жшщ", "ыя")}


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate sentences of synthetic words, deterministically for the given arguments."""
    rng, (consonants, vowels) = random.Random(seed), ALPHABETS[language]

    def generate_word() -> str:
        syllables = (
            rng.choice(consonants) + rng.choice(vowels)
            for _ in range(rng.randint(1, 4))
        )
        return "".join(syllables) + ("." if rng.random() < 0.1 else "")

    return " ".join(generate_word() for _ in range(num_words))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` tuples with optional trailing ``lang`` and ``source``."""
    padded_rows = [(*row, *("aa", "web")[len(row) - 2 :]) for row in rows]
    records = [
        dict(zip(DOCUMENTS.names, (*row, row[1] and len(row[1]) or None)))
        for row in padded_rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's own columns."""
    extra_columns = [
        name for name in (*CLASHING_NAMES, "a.b c") if name not in df.columns
    ]
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in extra_columns),
        F.expr("map(1, 2) AS lookup"),
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty, blank and very long texts, ties, and duplicate ids and rows."""
    shared_text = generate_text(1, 60)
    long_text = generate_text(2, 40_000)
    return [
        (1, shared_text),
        (2, f"{generate_text(3, 20)}\n{shared_text}\t{generate_text(4, 20)}"),
        (3, None),
        (4, ""),
        (5, " \t\r\n\x0b\x0c"),
        (6, long_text),
        (7, long_text[100_000:103_000], None, None),
        (8, generate_text(5, 50, "cc"), "cc", ""),
        (8, generate_text(5, 50, "cc"), "cc", ""),
        (9, generate_text(6, 80, "bb"), "bb", "books"),
        (9, generate_text(7, 80, "bb"), "bb", "books"),
        (None, shared_text),
        (None, generate_text(8, 45)),
        (None, None, None, None),
        (-3, "no\u00a0break\u2003here \x00 \x1c 😀"),
        (10, "la " * 300),
        (16, "tic tac toe " * 13),
        (11, "x" * 9_000),
        (12, "x" * 70),
        (13, shared_text.replace(" ", "  ")),
        (14, shared_text.replace(" ", " \n")),
        (15, shared_text.upper()),
    ]


def last_if_null(doc_id: int | None) -> float:
    """Return a sort key that orders document ids ascending with nulls last."""
    return float("inf") if doc_id is None else doc_id


def count_row_values(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each combination of values in the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
