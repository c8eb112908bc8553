"""Stage-by-stage tests of the corpus pipeline, using a corpus with known cases for each stage."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    random_words,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, to_multiset, make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSTHROUGH_COLUMNS = (
    "size",
    "target",
    "source_size",
    "copies",
    "words",
    "lines_removed",
    "score",
)
ALPHABETS = ("aeklmt", "ouprsü")
QUESTION = " ".join(random_words(900, 20, ALPHABETS[0]))
FOOTER = " ".join(random_words(901, 25, ALPHABETS[0]))


def make_document(
    doc_id: int | None, seed: int, *extra_lines: str, **overrides
) -> dict:
    text = "\n".join(
        [" ".join(random_words(seed, 600, ALPHABETS[seed % 2])), *extra_lines]
    )
    metadata = {"lang": "ab"[seed % 2], "source": "xy"[seed % 3 == 0]}
    return {"doc_id": doc_id, "text": text, **metadata, "n_chars": 0} | overrides


CLEAN_DOCUMENTS = [make_document(i, i, *[FOOTER] * (i < 20)) for i in range(40)]
ARTICLE = [" ".join(random_words(seed, 500, ALPHABETS[0])) for seed in range(100, 108)]
EDGE_CASE_DOCUMENTS = [
    make_document(None, 40),
    make_document(41, 41, lang=None, source=None, n_chars=None),
    make_document(42, 42, " ".join(random_words(200, 60_000, ALPHABETS[0]))),
    make_document(44, 44, *ARTICLE),
]
DROPPED_BY_STAGE = {
    "language_id": [
        make_document(50, 0, text=None),
        make_document(51, 0, text=""),
        make_document(52, 0, text="1234 5678"),
    ],
    "line_dedup": [make_document(55, 2, text=f"{FOOTER}\n \n{FOOTER}")],
    "simhash_near_dedup": [
        make_document(60, 30, text=CLEAN_DOCUMENTS[30]["text"].upper()),
        make_document(61, 2),
        CLEAN_DOCUMENTS[31],
        *(make_document(62 + day, 44, *ARTICLE, f"day{day}") for day in range(2)),
    ],
    "benchmark_decontamination": [make_document(70, 70, QUESTION)],
}
ROWS = [
    *CLEAN_DOCUMENTS,
    *EDGE_CASE_DOCUMENTS,
    *(row for rows in DROPPED_BY_STAGE.values() for row in rows),
]


def write_input_dir(tmp_path, rows) -> str:
    pq.write_table(
        make_arrow_table(StructType.fromDDL(DOCUMENT_SCHEMA), rows),
        tmp_path / "documents.parquet",
    )
    benchmark_table = make_arrow_table(
        StructType.fromDDL("item_id long, text string"), [(1, QUESTION)]
    )
    pq.write_table(benchmark_table, tmp_path / "benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    input_dir = write_input_dir(tmp_path, ROWS)
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, ROWS), *PASSTHROUGH_COLUMNS
    )
    expected_ids = to_multiset([row["doc_id"]] for row in ROWS)
    for stage_name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, input_dir).write.parquet(f"{input_dir}/{stage_name}")
        input_dtypes = docs_df.dtypes
        docs_df = spark.read.parquet(f"{input_dir}/{stage_name}")
        if stage_name in DROPPED_BY_STAGE:
            expected_ids -= to_multiset(
                [row["doc_id"]] for row in DROPPED_BY_STAGE[stage_name]
            )
            assert (
                docs_df.dtypes == input_dtypes
                and to_multiset(docs_df.select("doc_id")) == expected_ids
            )
            assert (
                docs_df.filter("doc_id = 44").first().text
                == EDGE_CASE_DOCUMENTS[-1]["text"]
            )
    assert_conflicting_columns_preserved(docs_df)
    output_rows = docs_df.collect()
    assert docs_df.dtypes == [*input_dtypes, ("copy", "int")] and all(
        output_rows[0][column] == column for column in PASSTHROUGH_COLUMNS
    )
    assert all(
        FOOTER not in row.text and row.n_chars == len(row.text) for row in output_rows
    )
    assert [row.copy for row in output_rows if row.source is None] == [0, 1, 2]
    assert to_multiset(
        corpus_pipeline.run(spark, input_dir).select("doc_id", "copy")
    ) == to_multiset(docs_df.select("doc_id", "copy"))


@pytest.mark.parametrize(
    "rows", [[], [dict.fromkeys(CLEAN_DOCUMENTS[0])]], ids=["no rows", "only nulls"]
)
def test_empty_or_all_null_input_returns_no_rows(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, write_input_dir(tmp_path, rows)).collect() == []
