"""Synthetic text and DataFrames for tests."""

import random
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfmill.llm.lookups import BROADCAST_ROWS_SETTING
from shelfmill.operators.frames import create_literal_df

SYLLABLES = (
    "ba",
    "den",
    "fi",
    "gor",
    "hu",
    "jal",
    "ke",
    "lom",
    "mi",
    "nur",
    "po",
    "ras",
    "ti",
)

# Names the operators use for output and intermediate columns.
CLASHING_COLUMNS = (
    "id key row row_key data words marks spans score label host rule kept root group members _salt"
).split()


def prose(words: int, seed: object, syllables: tuple[str, ...] = SYLLABLES) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to expose name collisions."""
    return with_clashing_columns(
        create_literal_df(spark, rows, "doc_id long, text string").repartition(3)
    )


@contextmanager
def broadcast_rows(spark: SparkSession, limit: int) -> Iterator[None]:
    spark.conf.set(BROADCAST_ROWS_SETTING, limit)
    try:
        yield
    finally:
        spark.conf.unset(BROADCAST_ROWS_SETTING)
