"""Test that streaming matching skips the similarity search for indexed spellings. All companies are fictional."""

from dataclasses import replace

import pytest

from namesake.indexes.tokens import TokenIndex
from namesake.operators.matching import find_best_matches
from namesake.operators.rules import GRAPH_RULE
from namesake.operators.scoring import Field, Scoring
from namesake.tables import APPLICANT, FEED
from tests.samples import applicant
from tests.support import to_multiset, make_df

STORED_APPLICANTS = [
    applicant(1, "BORA TAHITI BORA", "1 ELM ST"),
    applicant(2, "TAHITI BORA TAHITI", "1 ELM ST"),
    applicant(3, "ACME LABS", "2 OAK ST"),
    applicant(4, "ACME LABS INC", "2 OAK ST"),
    applicant(5, "ACME LABS", "2 OAK ST", state=None),
    applicant(6, "INC", "2 OAK ST"),
    applicant(7, "ACME LABS", "3 OAK ST"),
]


def build_token_index(spark, warehouse, rows, rule=GRAPH_RULE):
    return TokenIndex(warehouse, "stored", rule).build(
        rule.profile(make_df(spark, APPLICANT, rows))
    )


def make_batch_df(spark, rows):
    return make_df(spark, APPLICANT, rows).withColumnRenamed("applicantid", "feedid")


@pytest.mark.parametrize("few_keys", [2, 10_000], ids=["bloom filter", "listed keys"])
def test_exact_matches_agree_with_similarity_search(
    spark, warehouse, monkeypatch, few_keys
):
    monkeypatch.setattr("namesake.operators.joins.FEW_KEYS", few_keys)
    index = build_token_index(spark, warehouse, STORED_APPLICANTS)
    replacement_df = make_df(spark, APPLICANT, [applicant(8, "ACME LABS", "2 OAK ST")])
    index.add(
        GRAPH_RULE.profile(replacement_df),
        instead_of=make_df(spark, APPLICANT, STORED_APPLICANTS[2:3]),
    )
    edge_cases = [
        applicant(9, None, None),
        applicant(10, "", ""),
        applicant(11, "ACME LABS", "2 OAK ST", state=""),
        STORED_APPLICANTS[6],
    ]
    batch_df = make_batch_df(spark, STORED_APPLICANTS + edge_cases)
    matched_df, unmatched_df = index.split_known(batch_df, "feedid")
    assert to_multiset(matched_df) == to_multiset(
        [(3, 4, 1.0), (4, 4, 1.0), (5, 5, 1.0)]
    )
    assert to_multiset(unmatched_df) == to_multiset(
        batch_df.filter("feedid NOT IN (3, 4, 5)")
    )
    assert to_multiset(matched_df) + to_multiset([(2, 1, 1.0)]) <= to_multiset(
        find_best_matches(batch_df, "feedid", index.near).select(*matched_df.columns)
    )


def test_zero_weight_field_defers_ties_to_similarity_search(spark, warehouse):
    rule = replace(
        GRAPH_RULE, scoring=Scoring((Field("name"), Field("address", weight=0)), 0.7)
    )
    matched_df, unmatched_df = build_token_index(
        spark, warehouse, STORED_APPLICANTS, rule
    ).split_known(make_batch_df(spark, STORED_APPLICANTS), "feedid")
    assert matched_df.isEmpty() and unmatched_df.count() == len(STORED_APPLICANTS)


def test_single_row_batch_skips_profile_scan(spark, warehouse):
    rows = [applicant(key, f"FIRM{key} LABS") for key in range(2000)]
    matched_df, unmatched_df = build_token_index(spark, warehouse, rows).split_known(
        make_batch_df(spark, rows[:1]), "feedid"
    )
    assert matched_df.isEmpty() and unmatched_df.count() == 1
