"""Test lookup results and file pruning for partitioned warehouse tables and their indexes."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from namesake import cli
from namesake.indexes.records import RecordIndex
from namesake.indexes.tokens import TokenIndex
from namesake.operators.joins import find_unprocessed_rows
from namesake.operators.matching import lookup_similar
from namesake.operators.rules import COUNTRY_RULE, GRAPH_RULE
from namesake.sources.stores import Edit
from namesake.tables import APPLICANT, CONTACT, FLAT_APPLICANT, LABELS
from tests import brute_force
from tests.samples import applicant, edge_case_applicants, random_applicants
from tests.support import (
    InjectedFailure,
    to_multiset,
    get_final_plan,
    make_df,
    capture_job_metrics,
    override_conf,
    make_failing_warehouse,
)

PARTITIONED_LABELS = replace(LABELS, partitioned_by="applicantid")


def labels(spark, start: int, stop: int):
    return spark.range(start, stop, numPartitions=1).selectExpr(
        "id AS applicantid", "id AS uapplicantid"
    )


def get_input_dirs(df) -> set[Path]:
    return {Path(file_path).parent for file_path in df.inputFiles()}


@pytest.mark.parametrize("broadcast_rows", [0, 100], ids=["shuffled", "broadcast"])
def test_small_key_set_prunes_partitions(spark, warehouse, monkeypatch, broadcast_rows):
    monkeypatch.setattr("namesake.operators.joins.BROADCAST_ROWS", broadcast_rows)
    warehouse.append(PARTITIONED_LABELS, labels(spark, 0, 50_000))
    warehouse.append(LABELS, labels(spark, 50_000, 50_005))
    matched_df = warehouse.read_matching(
        PARTITIONED_LABELS, make_df(spark, "applicantid int", zip([7, 7, 50_001, None]))
    )
    assert to_multiset(matched_df) == to_multiset([(7, 7), (50_001, 50_001)])
    assert (
        len(get_input_dirs(matched_df)) <= 4
        and len(get_input_dirs(warehouse.read(PARTITIONED_LABELS))) == 17
    )
    assert warehouse.read(LABELS).count() == 50_005


def test_skips_directories_whose_filter_matches_no_keys(spark, warehouse):
    table = replace(PARTITIONED_LABELS, filtered=True)
    for start in (0, 300, 600):
        warehouse.append(table, labels(spark, start, start + 300))
    matched_df = warehouse.read_matching(table, labels(spark, 310, 320))
    assert matched_df.count() == 10 and {
        input_dir.name for input_dir in get_input_dirs(matched_df)
    } == {"00000002-append"}
    assert (
        get_input_dirs(warehouse.read_matching(table, labels(spark, 1000, 1010)))
        == set()
    )
    assert warehouse.read_matching(table, labels(spark, 0, 2000)).count() == 900


def test_revise_rewrites_only_affected_files_and_is_atomic(spark, warehouse):
    replace(warehouse, file_rows=10).append(LABELS, labels(spark, 0, 100))
    original_df = warehouse.read(LABELS)
    edits = [
        Edit.assign("uapplicantid", "uapplicantid", make_df(spark, LABELS, [(15, 1)])),
        Edit.remove("applicantid", spark.range(30, 40)),
    ]
    with pytest.raises(InjectedFailure):
        make_failing_warehouse(warehouse, LABELS).revise(LABELS, *edits)
    assert to_multiset(warehouse.read(LABELS)) == to_multiset(original_df)
    warehouse.revise(LABELS, *edits, added=labels(spark, 100, 101))
    assert spark.read.parquet(warehouse.history(LABELS)[-1].path).count() == 11
    for _ in range(2):
        warehouse.revise(
            LABELS,
            Edit.remove_where(col("applicantid").isin(11, 99)),
            added=labels(spark, 0, 0),
        )
    expected = {
        key: key for key in range(101) if key not in (11, 99, *range(30, 40))
    } | {15: 1}
    assert to_multiset(warehouse.read(LABELS)) == to_multiset(expected.items())
    assert [write.mode for write in warehouse.history(LABELS)] == [
        "append",
        "revise",
        "revise",
    ]
    assert original_df.count() == 100


def test_finds_unprocessed_rows_below_max_processed_id(spark):
    def get_unprocessed_ids(
        input_ids: list[int], processed_ids: list[int]
    ) -> list[int]:
        unprocessed_df = find_unprocessed_rows(
            make_df(spark, "id long", zip(input_ids)),
            make_df(spark, "id long", zip(processed_ids)),
            "id",
        )
        return sorted(row.id for row in unprocessed_df.collect())

    assert (
        get_unprocessed_ids([1, 2, 5], [1, 2]),
        get_unprocessed_ids([1, 3, 4, 5], [1, 2, 4]),
        get_unprocessed_ids([1], []),
    ) == ([5], [3, 5], [1])


@pytest.mark.parametrize(
    ("rule", "plain"),
    [(GRAPH_RULE, brute_force.GRAPH), (COUNTRY_RULE, brute_force.COUNTRY)],
)
def test_token_index_has_no_false_negatives(spark, warehouse, rule, plain):
    rows = edge_case_applicants()
    index = TokenIndex(warehouse, "stored", rule)
    probe_ids = {row["applicantid"] for row in rows[::3]}
    index.build(rule.profile(make_df(spark, APPLICANT, rows[1::3])))
    index.add(rule.profile(make_df(spark, APPLICANT, rows[2::3])))
    probes_df = rule.profile(make_df(spark, APPLICANT, rows[::3])).distinct
    for scoring, pairs in (
        (rule.scoring, plain.links(rows)),
        (rule.scoring.at(0), plain.scores(rows)),
    ):
        candidates_df = index.near(probes_df, scoring)
        candidate_ids = {row.id for row in candidates_df.collect()} | {
            row.member for row in index.members(candidates_df).collect()
        }
        expected_ids = {
            key for pair in pairs if probe_ids & set(pair) for key in pair
        } - probe_ids
        assert (
            expected_ids
            and expected_ids <= candidate_ids
            and not candidate_ids & probe_ids
        )


def test_token_index_skips_frequent_tokens(spark, warehouse):
    rows = [
        applicant(key, f"FIRM{key} MEDICAL", f"{key} MAIN ST") for key in range(2000)
    ]
    index = TokenIndex(warehouse, "stored").build(
        GRAPH_RULE.profile(make_df(spark, APPLICANT, rows))
    )
    probe_df = GRAPH_RULE.profile(
        make_df(spark, APPLICANT, [applicant(9000, "FIRM7 MEDICAL INC", "8 MAIN ST")])
    ).distinct
    with capture_job_metrics(spark) as metrics:
        assert {
            row.id for row in index.near(probe_df, GRAPH_RULE.scoring).collect()
        } in ({7}, {7, 8})
    assert (
        metrics["shuffled"] < 100
        and metrics["read"]
        < sum(warehouse.read(table).count() for table in index.tables) / 2
    )
    assert (
        replace(index, rule=COUNTRY_RULE).near(probe_df, GRAPH_RULE.scoring).isEmpty()
    )


def test_single_id_lookup_reads_and_shuffles_only_its_block(spark, warehouse):
    rows = [
        applicant(key, f"FIRM{key // 800} LABS", state=f"S{key % 400}")
        for key in range(20_000)
    ]
    applicants_df = make_df(spark, FLAT_APPLICANT, rows)
    index = RecordIndex(warehouse).build(applicants_df)
    block_df = index.blocks_of(5)
    assert (
        len(get_input_dirs(block_df))
        == 1
        < len(get_input_dirs(warehouse.read(index.records)))
        and block_df.count() == 50
    )
    assert (
        "ShuffleQueryStage" not in (plan := get_final_plan(block_df))
        and "regexp" not in plan
    )
    for lookup_fn in (index.look_up, lambda ids: lookup_similar(applicants_df, ids)):
        with capture_job_metrics(spark) as metrics:
            assert sorted(row.applicantid for row in lookup_fn(5).collect()) == [5, 405]
        assert metrics["shuffled"] < 1000


def test_record_index_updates_incrementally_and_serves_cli_lookups(
    spark, warehouse, capsys
):
    rows = random_applicants(80, seed=3)
    with pytest.raises(ValueError, match="no index"):
        RecordIndex(warehouse).look_up(1)
    for batch in (rows[:50], rows[50:]):
        warehouse.append(FLAT_APPLICANT, make_df(spark, FLAT_APPLICANT, batch))
        cli.main(["index", warehouse.root, warehouse.root], spark)
    assert [
        write.mode for write in warehouse.history(RecordIndex(warehouse).records)
    ] == ["overwrite", "append"]
    cli.main(
        [
            "look-up",
            warehouse.root,
            *(str(row["applicantid"]) for row in rows),
            "--index",
            warehouse.root,
        ],
        spark,
    )
    output_rows = map(json.loads, capsys.readouterr().out.splitlines())
    scores = {
        (row["probe_id"], row["applicantid"]): row["score"] for row in output_rows
    }
    assert {
        pair: score for pair, score in scores.items() if pair[0] < pair[1]
    } == brute_force.COUNTRY.links(rows)


def make_hashed_labels_df(spark, start: int, stop: int):
    return labels(spark, start, stop).selectExpr(
        "xxhash64(applicantid) AS applicantid", "uapplicantid"
    )


def test_large_key_set_is_matched_exactly_without_collecting_to_driver(
    spark, warehouse
):
    warehouse.append(PARTITIONED_LABELS, make_hashed_labels_df(spark, 0, 20_000))
    with override_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), capture_job_metrics(spark) as metrics:
        matched_df = warehouse.read_matching(
            PARTITIONED_LABELS, make_hashed_labels_df(spark, 15_000, 315_000)
        )
        assert matched_df.selectExpr("count(*)", "min(uapplicantid)").first() == (
            5000,
            15_000,
        )
    assert metrics["result_bytes"] < 8 * 300_000


@pytest.mark.parametrize(
    "keys", [12_000, 300_000], ids=["filters asked", "filters passed over"]
)
def test_directory_pruning_does_not_collect_large_key_set_to_driver(
    spark, warehouse, keys
):
    table = replace(PARTITIONED_LABELS, filtered=True)
    for start in (0, 40_000):
        warehouse.append(table, make_hashed_labels_df(spark, start, start + 40_000))
    with capture_job_metrics(spark) as metrics:
        matched_df = warehouse.read_matching(
            table, make_hashed_labels_df(spark, 75_000, 75_000 + keys)
        )
    assert matched_df.selectExpr("count(*)", "min(uapplicantid)").first() == (
        5000,
        75_000,
    )
    assert metrics["result_bytes"] < 8 * 300_000


def test_edits_too_large_to_broadcast_avoid_full_table_shuffle(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("namesake.operators.joins.BROADCAST_ROWS", 100)
    warehouse.append(LABELS, labels(spark, 0, 30_000))
    remove_edit = Edit.remove(
        "applicantid", make_df(spark, "applicantid int", zip(range(400)))
    )
    assign_edit = Edit.assign(
        "uapplicantid",
        "applicantid",
        make_df(spark, LABELS, ((key, 7) for key in range(300, 700))),
    )
    with capture_job_metrics(spark) as metrics:
        warehouse.revise(LABELS, remove_edit, assign_edit)
    assert to_multiset(warehouse.read(LABELS)) == to_multiset(
        (key, 7 if key < 700 else key) for key in range(400, 30_000)
    )
    assert metrics["shuffled"] < 30_000
