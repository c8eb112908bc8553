"""Test that indexes apply deletes and updates as appends and return the same results as a full rebuild."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col
from namesake.indexes.records import RecordIndex
from namesake.indexes.tokens import TokenIndex
from namesake.operators.rules import GRAPH_RULE, MatchRule
from namesake.sources.stores import Edit, upsert
from namesake.sources.withdrawals import net_changes, get_active_rows
from namesake.tables import APPLICANT, CONTACT, FLAT_APPLICANT
from tests import brute_force
from tests.samples import applicant, random_applicants
from tests.support import InjectedFailure, to_multiset, make_df, make_failing_warehouse
from tests.test_upkeep import make_common_token_applicant


def get_write_modes(warehouse, table) -> list[str]:
    return [write.mode for write in warehouse.history(table)]


def remove(warehouse, table, *ids: int) -> None:
    warehouse.revise(table, Edit.remove_where(col(table.id).isin(*ids)))


def test_retraction_cancels_one_identical_entry(spark):
    withdrawn_flags = {
        "twice": [False, None, False, True],
        None: [False],
        "gone": [None, True],
        "back": [False, True, False],
    }
    entries = make_df(
        spark,
        "name string, withdrawn boolean",
        [(name, flag) for name in withdrawn_flags for flag in withdrawn_flags[name]],
    )
    assert to_multiset(get_active_rows(entries)) == to_multiset(
        zip(["twice", "twice", None, "back"])
    )


def test_net_changes_include_only_keys_whose_rows_differ(spark):
    before = make_df(
        spark,
        "id long, a string, b string",
        [(1, "x", None), (2, "x", None), *[(3, "", "")] * 2],
    )
    after = make_df(
        spark,
        "id long, a string, b string",
        [(1, "x", None), (2, None, "x"), (3, "", ""), (4, "", "")],
    )
    retracted = [(2, "x", None, True), *[(3, "", "", True)] * 2]
    added = [(2, None, "x", False), (3, "", "", False), (4, "", "", False)]
    assert to_multiset(net_changes(before, after, "id")) == to_multiset(
        retracted + added
    )


def test_record_index_applies_updates_and_deletes(spark, warehouse):
    rows = random_applicants(60, seed=5)
    ids = [row["applicantid"] for row in rows]
    warehouse.append(FLAT_APPLICANT, make_df(spark, FLAT_APPLICANT, rows))
    index = RecordIndex(warehouse).catch_up()
    updated_rows = [
        source_row | {"applicantid": key}
        for key, source_row in zip(ids[:10], rows[30:])
    ]
    upsert(warehouse, FLAT_APPLICANT, make_df(spark, FLAT_APPLICANT, updated_rows))
    remove(warehouse, FLAT_APPLICANT, *ids[10:20])
    actual = (
        index.catch_up()
        .look_up(ids)
        .filter("probe_id < applicantid")
        .select("probe_id", "applicantid", "score")
    )
    links = brute_force.COUNTRY.links(updated_rows + rows[20:])
    assert links and to_multiset(actual) == to_multiset(
        (*pair, score) for pair, score in links.items()
    )
    assert get_write_modes(warehouse, index.records) == ["overwrite", "append"]


def test_token_index_reassigns_profile_representative_without_retokenising_stored_rows(
    spark, warehouse, monkeypatch
):
    def make_acme_df(*ids: int):
        return make_df(spark, APPLICANT, [applicant(key, "ACME LABS") for key in ids])

    index = TokenIndex(warehouse, "stored")
    probe = GRAPH_RULE.profile(make_acme_df(0)).distinct

    def refresh_and_query_index() -> tuple[dict, dict]:
        candidates = index.catch_up(APPLICANT).near(probe, GRAPH_RULE.scoring)
        return dict(candidates.select("id", "copies").collect()), dict(
            index.members(candidates).select("member", "id").collect()
        )

    warehouse.append(
        APPLICANT,
        make_acme_df(1, 2, 3).union(
            make_df(spark, APPLICANT, map(make_common_token_applicant, range(10, 60)))
        ),
    )
    index.catch_up(APPLICANT)
    tokenised_dfs = []
    original_profile = MatchRule.profile
    monkeypatch.setattr(
        MatchRule,
        "profile",
        lambda rule, df: tokenised_dfs.append(df) or original_profile(rule, df),
    )
    remove(warehouse, APPLICANT, 1)
    assert refresh_and_query_index() == ({2: 2}, {2: 2, 3: 2})
    upsert(
        warehouse,
        APPLICANT,
        make_df(spark, APPLICANT, [applicant(3, "ACME LABS WEST")]),
    )
    assert refresh_and_query_index() == ({2: 1, 3: 1}, {})
    remove(warehouse, APPLICANT, 3)
    assert refresh_and_query_index() == ({2: 1}, {})
    assert [df.count() for df in tokenised_dfs] == [0, 1, 0]

    remove(warehouse, APPLICANT, 2)
    with pytest.raises(InjectedFailure):
        replace(
            index, warehouse=make_failing_warehouse(warehouse, index.tables.postings)
        ).catch_up(APPLICANT)
    assert refresh_and_query_index() == ({}, {})
