"""Test the entity resolution and deduplication jobs, and the CLI."""

import json
from dataclasses import replace

import pytest

from namesake import cli
from namesake.graph.components import connected_components
from namesake.operators import companies, similarity
from namesake.operators.profiles import Profiles
from namesake.operators.rules import GRAPH_RULE
from namesake.plans import deduplicate, resolve
from namesake.queries import companies_sql, greedy_sql, matching_sql
from namesake.tables import (
    APPLICANT,
    APPLICANT_COLUMNS,
    CANONICAL_APPLICANT,
    CONTACT,
    FLAT_APPLICANT,
    LABELS,
    REQUEST,
    RESOLVED_APPLICANT,
    RESOLVED_REQUEST,
    SIMILARITY,
    ZIP_ARCHIVES,
)
from tests import brute_force, samples
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_final_plan,
    make_df,
    project_to_multiset,
    read_exported_rows,
)

SQL_BY_OUTPUT_TABLE = {
    SIMILARITY: matching_sql.APPLICANT_SIMILARITY,
    CANONICAL_APPLICANT: companies_sql.CANONICAL_APPLICANTS,
    RESOLVED_APPLICANT: companies_sql.APPLICANT_COMPONENTS,
    RESOLVED_REQUEST: companies_sql.RESOLVE_APPLICANTS,
}


def test_incremental_updates_match_full_resolution_and_track_retired_ids(
    spark, warehouse
):
    def make_chain_applicant(applicantid, step):
        return samples.applicant(
            applicantid, samples.numbered_words("W", step, step + 3), state="T4"
        )

    random_rows = samples.random_applicants(90, seed=6, first_id=100)
    batches = [
        [
            make_chain_applicant(2, 0),
            make_chain_applicant(3, 2),
            make_chain_applicant(4, 4),
            *random_rows[:30],
        ],
        [make_chain_applicant(9, 3), *random_rows[30:60]],
        [make_chain_applicant(1, 1), *random_rows[60:]],
    ]
    rows, label_history = [], []
    for batch in batches:
        rows += batch
        resolve.update_resolution(make_df(spark, APPLICANT, rows), warehouse)
        label_history.append(brute_force.GRAPH.labels(rows))
    *_, previous_labels, current_labels = label_history
    expected = (
        (key, label, previous_labels.get(key)) for key, label in current_labels.items()
    )
    assert to_multiset(warehouse.read(resolve.UPDATED_LABELS)) == to_multiset(expected)
    retired = {
        label: current_labels[label]
        for labels in label_history
        for label in labels.values()
        if current_labels[label] != label
    }
    assert {2: 1, 3: 1, 4: 1}.items() <= retired.items()
    assert to_multiset(warehouse.read(resolve.RETIRED_COMPANIES)) == to_multiset(
        retired.items()
    )


def test_first_update_starts_from_published_resolution(spark, warehouse):
    rows = [
        samples.applicant(1, "ALPHA"),
        samples.applicant(2, "BETA"),
        samples.applicant(3, "BETA INC"),
    ]
    manually_merged = [row | {"uapplicantid": 1} for row in rows[:2]]
    warehouse.append(
        RESOLVED_APPLICANT, make_df(spark, RESOLVED_APPLICANT, manually_merged)
    )
    resolve.update_resolution(make_df(spark, APPLICANT, rows), warehouse)
    assert to_multiset(warehouse.read(LABELS)) == to_multiset([(1, 1), (2, 1), (3, 1)])


def test_update_continues_from_newer_full_resolution(spark, warehouse):
    rows = [
        samples.applicant(1, "ALPHA BETA"),
        samples.applicant(2, "ALPHA GAMMA"),
        samples.applicant(3, "DELTA"),
    ]
    warehouse.append(APPLICANT, make_df(spark, APPLICANT, rows[:2]))
    resolve.update_resolution(warehouse.read(APPLICANT), warehouse)
    assert to_multiset(warehouse.read(LABELS)) == to_multiset([(1, 1), (2, 2)])
    resolve.resolve_applicants(warehouse, warehouse, GRAPH_RULE.at(0.6))
    resolve.update_resolution(make_df(spark, APPLICANT, rows), warehouse)
    assert to_multiset(warehouse.read(LABELS)) == to_multiset([(1, 1), (2, 1), (3, 3)])
    assert warehouse.read(resolve.RETIRED_COMPANIES).collect() == [(2, 1)]


def test_duplicates_produce_no_more_graph_edges_than_rows(
    spark, warehouse, monkeypatch
):
    edge_counts = []

    def spy_connected_components(edges):
        edge_counts.append(edges.count())
        return connected_components(edges)

    monkeypatch.setattr(companies, "connected_components", spy_connected_components)
    rows = [
        samples.applicant(number, "A B C" if number % 2 else "A B C D")
        for number in range(100)
    ]
    warehouse.append(APPLICANT, make_df(spark, APPLICANT, rows))
    assert (
        resolve.resolve_applicants(warehouse, warehouse)["edge_count"] == 100 * 99 // 2
    )
    rebuilt_labels = companies.labels_from_similarities(
        warehouse.read(APPLICANT), warehouse.read(SIMILARITY)
    )
    assert to_multiset(rebuilt_labels) == to_multiset(
        (number, 0) for number in range(100)
    )
    assert edge_counts == [1, 99]


def test_similarities_and_companies_share_one_token_ranking(
    spark, warehouse, monkeypatch
):
    rank_calls = []
    original_rank_tokens = similarity.rank_tokens
    monkeypatch.setattr(
        similarity,
        "rank_tokens",
        lambda *args: rank_calls.append(args) or original_rank_tokens(*args),
    )
    names = ["ACME MEDICAL LABS", "ACME MEDICAL", "ACME TOOL AND DIE WORKS"]
    warehouse.append(
        APPLICANT,
        make_df(
            spark, APPLICANT, [samples.applicant(*row) for row in enumerate(names)]
        ),
    )
    resolve.resolve_applicants(warehouse, warehouse)
    assert to_multiset(
        warehouse.read(SIMILARITY).select("applicantid1", "applicantid2")
    ) == to_multiset([(0, 1), (0, 2), (1, 2)])
    assert to_multiset(
        warehouse.read(RESOLVED_APPLICANT).select(*LABELS.columns)
    ) == to_multiset([(0, 0), (1, 0), (2, 2)])
    assert len(rank_calls) == 1


def test_canonical_contacts_are_unique_per_company_and_name(spark, warehouse):
    contacts = make_df(
        spark,
        CONTACT,
        [
            (5, "BO", 1),
            (4, "BO", 2),
            (6, "", 2),
            (7, None, 1),
            (8, "BO", 9),
            (9, "BO", 3),
        ],
    )
    resolve.resolve_contacts(
        contacts, make_df(spark, LABELS, [(1, 1), (2, 1), (3, 3)]), warehouse
    )
    assert to_multiset(warehouse.read(resolve.CANONICAL_CONTACT)) == to_multiset(
        [(4, "BO", 1), (6, "", 1), (9, "BO", 3)]
    )


def test_cli_deduplicate_writes_three_tables(spark, export, warehouse):
    cli.main(["deduplicate", f"export:{export.folder}", warehouse.root], spark)
    assert_matches_sql(
        warehouse.read(deduplicate.COMPANY_MAP),
        greedy_sql.DEDUPLICATE_COMPANIES,
        export.folder,
    )
    assert_matches_sql(
        warehouse.read(deduplicate.COMPANY), greedy_sql.UNIQUE_COMPANIES, export.folder
    )
    assert_matches_sql(
        warehouse.read(deduplicate.COMPANY_CONTACT),
        greedy_sql.COMPANY_CONTACTS,
        export.folder,
    )


def test_threshold_of_one_merges_only_exact_duplicates(export, warehouse):
    deduplicate.deduplicate_companies(export, warehouse, threshold=1.0)
    applicant_counts = project_to_multiset(
        read_exported_rows(export.folder, FLAT_APPLICANT), APPLICANT_COLUMNS
    )
    assert warehouse.read(deduplicate.COMPANY).count() == len(applicant_counts)


def test_similarities_are_not_checkpointed_as_uncompressed_rows(
    spark, warehouse, monkeypatch
):
    checkpointed_columns = []
    original_checkpoint = resolve.checkpoint
    monkeypatch.setattr(
        resolve,
        "checkpoint",
        lambda df: checkpointed_columns.extend(df.columns) or original_checkpoint(df),
    )
    rows = [samples.applicant(number, f"NAME{number} MEDICAL") for number in range(20)]
    warehouse.append(APPLICANT, make_df(spark, APPLICANT, rows))
    assert (
        resolve.resolve_applicants(warehouse, warehouse)["similarity_count"]
        == 20 * 19 // 2
    )
    assert "score" not in checkpointed_columns


def test_similarities_labels_and_index_share_one_deduplication_pass(
    spark, warehouse, monkeypatch
):
    member_dfs = []
    original_label_rows = Profiles.label_rows
    monkeypatch.setattr(
        Profiles,
        "label_rows",
        lambda *args: member_dfs.append(args[0].members) or original_label_rows(*args),
    )
    warehouse.append(
        APPLICANT,
        make_df(
            spark,
            APPLICANT,
            [samples.applicant(number, "A B C") for number in range(3)],
        ),
    )
    resolve.resolve_applicants(warehouse, warehouse, indexed=True)
    assert to_multiset(
        warehouse.read(RESOLVED_APPLICANT).select(*LABELS.columns)
    ) == to_multiset([(0, 0), (1, 0), (2, 0)])
    assert [
        "regexp_extract_all" in get_final_plan(members) for members in member_dfs
    ] == [False]
