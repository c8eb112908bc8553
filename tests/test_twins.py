"""Test the cost of near-duplicate detection, and that results stay exact for equivalence classes of any size."""

from collections import Counter

import pytest

from namesake.operators import diagnostics, similarity
from namesake.operators.rules import GRAPH_RULE
from namesake.operators.twins import EquivalenceClasses
from namesake.runtime import checkpoint
from namesake.tables import APPLICANT, REQUEST
from tests import brute_force
from tests.samples import applicant
from tests.support import to_multiset, make_df, capture_job_metrics
from tests.test_reports import COMPANY, LINKS, ROWS, SCORES

NEAR_DUPLICATE_PAIRS = [
    applicant(key, f"N{key // 2} M{key // 2}", f"S{key // 2} T{key // 2} U{key}")
    for key in range(400)
]


@pytest.fixture
def rankings(monkeypatch) -> list:
    calls = []
    original_rank_tokens = similarity.rank_tokens
    monkeypatch.setattr(
        similarity,
        "rank_tokens",
        lambda *args: calls.append(args) or original_rank_tokens(*args),
    )
    return calls


def test_pair_and_company_counts_share_one_token_ranking(spark, rankings):
    counts = diagnostics.compute_resolution_counts(
        make_df(spark, APPLICANT, NEAR_DUPLICATE_PAIRS)
    ).first()
    assert (counts.edge_count, counts.component_count, len(rankings)) == (200, 200, 1)


@pytest.mark.parametrize("broadcast_rows", [10**6, 0], ids=["broadcast", "shuffled"])
def test_classes_of_any_size_preserve_scores_and_companies(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("namesake.operators.twins.LEAST_SAVING", 2)
    monkeypatch.setattr("namesake.operators.joins.BROADCAST_ROWS", broadcast_rows)
    profiles = GRAPH_RULE.profile(make_df(spark, APPLICANT, ROWS))
    classes = EquivalenceClasses(profiles.distinct, GRAPH_RULE.scoring.at(0))
    links = checkpoint(classes.links())
    assert to_multiset(
        classes.scores(links).groupBy("score").sum("pairs")
    ) == to_multiset(Counter(SCORES.values()).items())
    ids = {key for key, in profiles.distinct.select("id").collect()}
    sparse_links = (
        classes.thinned(links, 1).filter("score >= 0.7").select("id1", "id2").collect()
    )
    assert brute_force.components(sparse_links) == brute_force.components(
        [pair for pair in LINKS if set(pair) <= ids]
    )


def test_scoring_task_count_scales_with_correction_count(spark, monkeypatch):
    monkeypatch.setattr("namesake.operators.twins.PROFILES_PER_TASK", 10, raising=False)
    rows = [
        applicant(key, f"ACME MEDICAL N{key // 2}", f"1 MAIN ST U{key}")
        for key in range(120)
    ]
    classes = EquivalenceClasses(
        GRAPH_RULE.profile(make_df(spark, APPLICANT, rows)).distinct,
        GRAPH_RULE.scoring.at(0),
    )
    links = classes.links()
    score_counts = Counter(brute_force.GRAPH.scores(rows).values())
    assert to_multiset(
        classes.scores(links).groupBy("score").sum("pairs")
    ) == to_multiset(score_counts.items())
    assert len(classes._corrections.inputFiles()) == 60 // 10


def test_links_between_singleton_classes_are_not_reshuffled(spark):
    classes = EquivalenceClasses(
        GRAPH_RULE.profile(make_df(spark, APPLICANT, NEAR_DUPLICATE_PAIRS)).distinct,
        GRAPH_RULE.scoring,
    )
    links = checkpoint(classes.links())
    with capture_job_metrics(spark) as metrics:
        assert to_multiset(
            classes.thinned(links, 1).select("id1", "id2")
        ) == to_multiset((key, key + 1) for key in range(0, 400, 2))
    assert metrics["shuffled"] == 0


def test_merge_paths_between_singleton_classes_add_little_shuffle_overhead(spark):
    applicants = make_df(spark, APPLICANT, NEAR_DUPLICATE_PAIRS)
    with capture_job_metrics(spark) as link_metrics:
        assert GRAPH_RULE.profile(applicants).links().count() == 200
    with capture_job_metrics(spark) as path_metrics:
        assert to_multiset(
            diagnostics.find_merge_paths(applicants).select("hops")
        ) == to_multiset([(0,), (1,)] * 200)
    assert path_metrics["shuffled"] < 1.5 * link_metrics["shuffled"]


def test_near_misses_and_companies_share_one_token_ranking(spark, rankings):
    near_misses = diagnostics.find_near_misses(
        make_df(spark, APPLICANT, ROWS), REQUEST.empty(spark)
    )
    company_pairs = (
        sorted(map(COMPANY.get, pair)) for pair, score in SCORES.items() if score >= 0.5
    )
    expected = Counter(
        (first, second) for first, second in company_pairs if first != second
    )
    actual = near_misses.select("uapplicantid1", "uapplicantid2", "pair_count")
    assert to_multiset(actual) == to_multiset(
        (*pair, count) for pair, count in expected.items()
    )
    assert len(rankings) == 1
