"""Report queries that run the corpus operators with default settings on a directory of ``<table>.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    get,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
    when,
)

from namesake.llm import mixing
from namesake.llm.boilerplate import remove_boilerplate
from namesake.llm.collocations import find_collocations, top_collocations
from namesake.llm.decontamination import find_contamination
from namesake.llm.embeddings import find_near_duplicate_vectors
from namesake.llm.language import identify_languages, train_dictionaries
from namesake.llm.licenses import find_licenses
from namesake.llm.periodic_runs import collapse_runs
from namesake.llm.personal_data import find_personal_data
from namesake.llm.simhash import find_near_duplicate_groups
from namesake.llm.spans import SPAN_KINDS
from namesake.llm.substrings import remove_repeats
from namesake.llm.words import split_words, words_digest
from namesake.runtime import checkpoint_to_parquet

SOURCE_WEIGHTS = (5, 2, 1)
COLLOCATIONS_PER_LANGUAGE = 2000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII spans per document. The counts and digest cover only ``certain`` spans; ``spans`` lists all."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind.name) for kind in SPAN_KINDS if kind.check),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by their SimHash fingerprints."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents contaminated with benchmark items, and how much of each item they contain."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    predictions = identify_languages(
        documents, train_dictionaries(documents.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings and identify the one to keep from each group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect which license texts appear in each document."""
    return find_licenses(read_table(spark, data_dir, "documents"))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that repeat across documents from the same site (``source``)."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return remove_boilerplate(documents, host_column="source")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words taken from each document for a corpus-sized mix with round-robin :data:`SOURCE_WEIGHTS`."""
    documents = read_table(spark, data_dir, "documents")
    doc_sizes = checkpoint_to_parquet(
        documents.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )
    mix_plan = mixing.plan_mix(
        doc_sizes, mixing.round_robin_weights(SOURCE_WEIGHTS), "size"
    )
    # Duplicate rows emit the same copy indices, so the maximum index gives the number of copies per row.
    copies_by_doc = mixing.emit_copies(mix_plan).groupBy(
        struct("doc_id", "source").alias("document")
    )
    copy_counts = copies_by_doc.agg((F.max("copy") + 1).alias("emitted"))
    joined = mix_plan.withColumn("document", struct("doc_id", "source")).join(
        copy_counts, "document", "left"
    )
    return joined.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * coalesce(emitted, 0) AS taken",
        "source",
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier passages of 20 or more words, and report word counts and a digest of the remainder."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    num_words = size(split_words("text")) + col("n_removed")
    return deduplicated.select(
        "doc_id",
        num_words.alias("n_words"),
        "n_removed",
        words_digest("text").alias("kept_sha256"),
    )


def best_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top collocations per language. ``a`` counts the phrase; ``l`` and ``r`` count its two parts."""
    ranked = top_collocations(
        find_collocations(read_table(spark, data_dir, "documents")),
        COLLOCATIONS_PER_LANGUAGE,
    )
    count_exprs = "count AS a", "left_count AS l", "right_count AS r", "lang_words AS n"
    return ranked.selectExpr("lang", "rank", "phrase", *count_exprs, "score")


def summarise_runs(documents: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repeated run, and digests of its runs and collapsed text.

    Ties go to the first run. The four columns describing that run are null for documents with no runs.
    """

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    lines = transform(
        "runs",
        lambda run: format_string(
            "%s,%s,%s\n", run["start"], run["length"], run["period"]
        ),
    )
    collapsed = collapse_runs(documents.select("doc_id", "text"))
    return collapsed.withColumn(
        "best", aggregate("runs", get("runs", 0), pick_more_repetitive)
    ).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "best.*",
        expr("1000 * best.length DIV best.period AS exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        words_digest("text").alias("collapsed_sha256"),
    )
