"""Synthetic text data for the corpus tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.frames import make_df

# Internal and output column names of the operators, plus one name that needs quoting.
CLASHING_COLUMNS = (
    "key doc count score start length n_words n_tokens set_id size token cleared host turn_no verdict best end a.b"
).split()

# Null, empty and whitespace-only texts, null and duplicate IDs, and an exact duplicate row.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (None, "no id at all"),
    (None, None),
    (9004, "one id"),
    (9004, "two texts"),
    (9005, "said twice \N{GRINNING FACE}"),
    (9005, "said twice \N{GRINNING FACE}"),
]


def words(
    seed: int,
    count: int,
    letters: str = "abcdefghijklmnopqrstuvwxyzé",
    longest: int = 11,
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(letters, k=rng.randint(1, longest))) for _ in range(count)
    ]


def generate_text(seed: int, count: int, **word_options) -> str:
    return " ".join(words(seed, count, **word_options))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("extra").alias(name) for name in CLASHING_COLUMNS])


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a two-partition DataFrame of ``doc_id`` and ``text``, with extra columns to test name collisions."""
    return with_clashing_columns(
        make_df(spark, "doc_id long, text string", rows).repartition(2)
    )
