"""Turn raw documents into a training mix: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents.parquet`` and
``benchmark.parquet``, and processes the full output of the previous stage. Cheap filters run first. Boilerplate is
removed before fingerprinting so that it neither masks duplicates nor creates false ones. Source weights are applied
last, to the remaining text.

Every stage processes texts of any length without truncation, returns an empty DataFrame for empty input, and passes
extra columns through regardless of their names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from namesake.llm import boilerplate, decontamination, language, mixing, simhash
from namesake.llm.queries import SOURCE_WEIGHTS, read_table
from namesake.llm.rows import pack_rows, unpack_rows
from namesake.runtime import (
    build_session,
    escape_glob_path,
    parquet_checkpoint_scope,
    new_scratch_dir,
)


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has no clear best match among the labelled languages.

    Language dictionaries are trained on the rows that have a ``lang``. Unlabelled rows are classified like any other,
    and duplicate rows get the same result. A tie between two languages counts as unidentified.
    """
    return language.drop_unidentified(docs, language.train_dictionaries(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines repeated within a ``source``, recompute ``n_chars``, and drop rows that held only boilerplate.

    Exact and near-duplicate documents do not cause their own text to count as boilerplate. A null source is treated
    as a separate source. Null texts, blank texts and duplicate rows are kept.
    """
    packed = pack_rows(docs, doc_id="doc_id", source="source", text="text")
    cleaned = boilerplate.remove_boilerplate(packed, host_column="source")
    filtered = cleaned.filter((col("lines_removed") == 0) | col("text").rlike(r"\S"))
    return unpack_rows(filtered, text="text", n_chars=length("text").cast("long"))


def deduplicate_by_simhash(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a benchmark item of five or more words. Null texts and duplicate clean rows are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows according to their source's weight. ``copy`` is the only column added or replaced.

    A null source is treated as a separate source, a null text counts as zero words, and duplicate rows are emitted
    the same number of times.
    """
    packed = pack_rows(
        docs, doc_id="doc_id", source="source", words=mixing.word_count("text")
    )
    mix_plan = mixing.plan_mix(
        packed, mixing.round_robin_weights(SOURCE_WEIGHTS), "words"
    )
    return unpack_rows(mixing.emit_copies(mix_plan), copy="copy")


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", deduplicate_by_simhash),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all :data:`STAGES` to the documents, materializing each stage's output as Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_dir(spark, name)
        with parquet_checkpoint_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(escape_glob_path(path))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the mix, which is written as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
