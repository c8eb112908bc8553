"""Helpers for building small test corpora from synthetic text."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_df

TEXT_SCHEMA = "doc_id long, text string"
# Names that collide with the operators' intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "id",
    "count",
    "key",
    "hash",
    "first",
    "passage",
    "shingles",
    "window",
    "line",
    "cut",
    "draw",
    "rate",
    "weight",
    "digest",
    "vector",
    "cell",
    "stays",
    "url_key",
    "_salt",
    "a.b",
    "with space",
)


def texts(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(make_df(spark, TEXT_SCHEMA, rows))


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a column per conflicting name, with that name as its value, and a map column, which cannot be hashed."""
    literal_columns = [
        lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_names)
    ]
    return df.select("*", *literal_columns, create_map(lit(1), lit(2)).alias("tags"))


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    row = df.first()
    assert [row[name] for name in CONFLICTING_COLUMNS] == list(
        CONFLICTING_COLUMNS
    ) and row["tags"] == {1: 2}


def random_words(
    seed: int, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def read_input_table(input_dir: Path, table: str) -> list[dict]:
    return pq.read_table(input_dir / f"{table}.parquet").to_pylist()


def shingle_set(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").upper())
    return set(zip(*(words[start:] for start in range(shingle_size))))
