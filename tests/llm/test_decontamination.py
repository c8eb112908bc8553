"""Tests for the containment search against a brute-force comparison of all item-document pairs."""

import random

import pytest

from namesake.llm import decontamination, queries, queries_sql
from namesake.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    read_input_table,
    random_words,
    shingle_set,
    texts,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, to_multiset, make_df

ITEM_SCHEMA = "item_id long, text string"


def reference_matches(documents, items, config: OverlapConfig) -> list[tuple]:
    matches = []
    for item_id, item_text in set(items):
        shingle_size = max(
            (
                size
                for size in range(1, config.shingle_words + 1)
                if shingle_set(item_text, size)
            ),
            default=0,
        )
        item_shingles = shingle_set(item_text, shingle_size)
        for doc_id, text in set(documents) if item_shingles else ():
            if (
                containment := len(item_shingles & shingle_set(text, shingle_size))
                / len(item_shingles)
            ) >= config.threshold:
                matches.append((doc_id, item_id, containment))
    return matches


@pytest.mark.parametrize("overlap", [OverlapConfig(), OverlapConfig(2, 0.5)])
def test_finds_all_matches_in_every_size_partition(spark, overlap):
    rng = random.Random(4)
    items = [
        random_words(size, size)
        for size in (1, 3, 5, 6, 9, 12, 13, 14, 20, 21, 29, 36, 37, 70, 200)
    ]
    documents = []
    for words in items:
        for num_missing in {
            0,
            1,
            *(max(0, (len(words) - 4) // 5 + delta) for delta in (-1, 0, 1)),
            len(words) // 2,
        }:
            start = rng.randint(0, num_missing)
            excerpt = words[start : len(words) - num_missing + start]
            documents.append(
                " ".join([*random_words(rng.random(), 20, "qrstuv"), *excerpt])
            )
        documents.append(
            " ".join(
                [*words[len(words) // 2 - 2 :], "apart", *words[: len(words) // 2 + 2]]
            )
        )
    documents = list(enumerate(documents))
    items = list(enumerate(map(" ".join, items)))
    expected = reference_matches(documents, items, overlap)
    assert overlap.threshold in {match[2] for match in expected}
    assert to_multiset(
        find_contamination(
            texts(spark, documents), make_df(spark, ITEM_SCHEMA, items), overlap
        )
    ) == to_multiset(expected)


def test_shared_instructions_do_not_generate_extra_candidates(spark, monkeypatch):
    candidate_counts = []
    original_verify = decontamination.verify

    def verify_spy(documents_df, pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_verify(documents_df, pairs_df, *args)

    monkeypatch.setattr(decontamination, "verify", verify_spy)
    instructions = " ".join(random_words(0, 30))
    items = [
        (item_id, " ".join([instructions, *random_words(item_id, 30)]))
        for item_id in range(1, 100)
    ] + [(0, instructions)]
    result_df = find_contamination(
        texts(spark, [(1, instructions), (2, items[6][1])]),
        make_df(spark, ITEM_SCHEMA, items),
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, 0, 1.0), (2, 0, 1.0), (2, 7, 1.0)]
    ) and candidate_counts == [3]


def test_handles_document_containing_entire_benchmark(spark):
    items = [(item_id, " ".join(random_words(item_id, 30))) for item_id in range(5000)]
    benchmark_dump = "\n".join(text for _, text in items[1:])
    result_df = find_contamination(
        texts(spark, [(1, benchmark_dump)]), make_df(spark, ITEM_SCHEMA, items)
    )
    assert to_multiset(result_df) == to_multiset(
        (1, item_id, 1.0) for item_id, _ in items[1:]
    )


def test_handles_edge_case_rows(spark, either_join):
    question = "Wie groß ist die Straße, die wir meinen?"
    items = [
        (1, question),
        (1, question),
        (None, question),
        (2, None),
        (3, "?!"),
        (4, ""),
    ]
    clean_rows = [
        (4, None),
        (5, ""),
        (6, "wie groß ist"),
        (6, "wie groß ist"),
        (1, "same id, other text"),
        (None, "clean"),
    ]
    contaminated_rows = [
        (1, f"{' '.join(random_words(1, 100_000))}\n{question.upper()}"),
        (2, question),
        (2, question),
        (None, question),
    ]
    documents_df = texts(spark, clean_rows + contaminated_rows)
    benchmark_df = with_conflicting_columns(make_df(spark, ITEM_SCHEMA, items))
    expected = [
        (doc_id, item_id, 1.0) for doc_id in (1, 2, None) for item_id in (1, None)
    ]
    assert to_multiset(find_contamination(documents_df, benchmark_df)) == to_multiset(
        expected
    )
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(clean_rows)
    assert_conflicting_columns_preserved(clean_df)


def test_matches_unsegmented_scripts_and_keeps_single_word_matches(spark):
    documents_df = texts(spark, [(1, "他问我地球到月球有多远然后走了"), (2, "The end")])
    items_df = make_df(spark, ITEM_SCHEMA, [(7, "地球到月球有多远？"), (8, "the")])
    assert to_multiset(find_contamination(documents_df, items_df)) == to_multiset(
        [(1, 7, 1.0), (2, 8, 1.0)]
    )
    assert drop_contaminated(documents_df, items_df).select("doc_id").collect() == [
        (2,)
    ]


def test_handles_empty_input(spark):
    assert (
        find_contamination(
            texts(spark, []), make_df(spark, ITEM_SCHEMA, [(1, "a b c")])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            texts(spark, [(1, "a b c")]), make_df(spark, ITEM_SCHEMA, [])
        ).count()
        == 1
    )


def test_report_matches_sql_and_reference(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    result_df = queries.benchmark_leaks(spark, input_dir)
    assert_matches_sql(result_df, queries_sql.BENCHMARK_LEAKS, input_dir)
    doc_shingles, item_shingles = (
        {
            row[id_column]: shingle_set(row["text"], 5)
            for row in read_input_table(data_dir / "sf0.01", table)
        }
        for table, id_column in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    containments = (
        (doc_id, item_id, len(shingles & doc_shingles[doc_id]) / len(shingles))
        for item_id, shingles in item_shingles.items()
        for doc_id in doc_shingles
    )
    assert to_multiset(result_df) == to_multiset(
        match for match in containments if match[2] >= 0.8
    )
