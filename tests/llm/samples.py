"""Documents that are made up for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key",
    "carried",
    "row",
    "node",
    "score",
    "Kept",
    "n_words",
    "n_tokens",
    "spans",
    "matches",
    "ids",
    "component_id",
    "redacted",
    "quality",
    "payload",
    "vector",
    "a.b",
    "back`tick",
)


def words(
    count: int,
    seed: object,
    syllables: str = "ba de fi go hu ja ke li mo nu pa re si to",
) -> list[str]:
    """Generate random words. Different seeds produce no long word sequences in common."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3))) for _ in range(count)
    ]


def generate_text(count: int, seed: object, **kwargs) -> str:
    """Generate random words separated by single spaces."""
    return " ".join(words(count, seed, **kwargs))


def make_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus columns that collide with the operators' column names."""
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows).repartition(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS))


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blanks, special characters, very long texts, and duplicate rows and IDs."""
    return [
        (900, None),
        (901, ""),
        (902, ""),
        (903, " \t\r\n\x0b\x0c"),
        (904, "one"),
        (905, "ONE"),
        (906, "Äpfel ÄPFEL İ ß \x00 \x1c \x85 ﻿😀 日本語"),
        (907, generate_text(60_000, "long")),
        (908, "x" * 300_000),
        (909, "ha " * 5_000),
        (910, "line\n" * 3_000),
        (911, generate_text(50, "twice")),
        (911, generate_text(50, "twice")),
        (912, generate_text(50, "one id")),
        (912, generate_text(50, "two texts")),
        (None, generate_text(50, "no id")),
        (None, generate_text(50, "twice")),
        (None, None),
    ]
