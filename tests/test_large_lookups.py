"""Test lookups that cover most of a table's IDs. All companies in the test data are fictional."""

import pytest

from namesake.operators.joins import lookup_join
from namesake.operators.matching import find_all_matches, lookup_similar
from namesake.operators.rules import COUNTRY_RULE
from namesake.tables import FLAT_APPLICANT
from tests.samples import applicant, edge_case_applicants
from tests.support import to_multiset, make_df, capture_job_metrics

ACME = [
    applicant(1, "ACME LABS"),
    applicant(2, "ACME LABS INC"),
    applicant(3, "ACME LABS WEST"),
    applicant(4, None),
]


def collect_similar_applicants(applicants_df, ids_df):
    return to_multiset(lookup_similar(applicants_df, ids_df, 0.5))


def collect_with_probes_on_both_sides(applicants_df, ids_df):
    matches_df = find_all_matches(
        lookup_join(applicants_df, ids_df, "applicantid", "left_semi"),
        applicants_df,
        COUNTRY_RULE.at(0.5),
    )
    return to_multiset(
        lookup_join(matches_df, applicants_df, "applicantid", "inner").select(
            "probeid", "score", *applicants_df.columns
        )
    )


@pytest.mark.parametrize(
    ("rows", "left_out"),
    [
        (edge_case_applicants(), "applicantid % 4 = 1"),
        (
            [*ACME, applicant(5, "ACME LABS"), applicant(None, "ACME LABS EAST")],
            "coalesce(applicantid, 1) = 1",
        ),
        ([*ACME, applicant(None, "ACME LABS EAST")], "false"),
        ([*ACME, ACME[2]], "false"),
        ([], "false"),
    ],
    ids=["odd rows", "copies on both sides", "null id", "repeated id", "empty"],
)
def test_probes_match_both_probe_and_non_probe_rows(spark, rows, left_out):
    applicants_df = make_df(spark, FLAT_APPLICANT, rows)
    ids_df = applicants_df.filter(f"NOT ({left_out})").select("applicantid")
    assert collect_similar_applicants(
        applicants_df, ids_df
    ) == collect_with_probes_on_both_sides(applicants_df, ids_df)


def test_probe_rows_are_ranked_only_once(spark):
    rows = [
        applicant(key, f"FIRM{key // 2} LABS{key // 2}", f"{key} ELM{key // 2} ST")
        for key in range(400)
    ]
    applicants_df = make_df(spark, FLAT_APPLICANT, rows)
    with capture_job_metrics(spark) as lookup_metrics:
        matches = collect_similar_applicants(
            applicants_df, applicants_df.select("applicantid")
        )
    with capture_job_metrics(spark) as baseline_metrics:
        assert matches == collect_with_probes_on_both_sides(
            applicants_df, applicants_df.select("applicantid")
        )
    assert (
        matches.total() == 800
        and lookup_metrics["shuffled"] < 0.8 * baseline_metrics["shuffled"]
    )
