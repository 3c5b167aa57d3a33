"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seriesflow.runtime import create_small_dataframe

# Column names used by the operators themselves, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "id key row cell group block words payload weight label score lang_pred kept shard slot size topic tokens "
    "probability sampled position fingerprint tree edits value sha1 row_no place terms features rank"
).split()


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    return create_small_dataframe(spark, rows, StructType.fromDDL(schema))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) pairs."""
    return table(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def words(count: int, seed: int, vocab_size: int = 10**6) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def generate_text(word_count: int, seed: int) -> str:
    return " ".join(words(word_count, seed))


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
