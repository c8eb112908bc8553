"""Test that approximate results stay within their error bounds of the exact results."""

import math
from collections import Counter, defaultdict

import pytest

from namesake.operators.minhash import find_approximate_links, required_bands
from namesake.operators.rules import GRAPH_RULE
from namesake.queries import companies, matching, submissions
from namesake.sources.stores import Export
from namesake.tables import (
    APPLICANT,
    APPLICANT_COLUMNS,
    PERSON_COLUMNS,
    RAW_SUBMISSIONS,
)
from tests import brute_force
from tests.samples import applicant
from tests.support import to_multiset, make_df, project_to_multiset, read_exported_rows


@pytest.fixture(scope="module")
def applicants(odd_folder):
    return read_exported_rows(odd_folder, APPLICANT)


def test_approximate_edges_have_no_false_positives_and_high_recall(
    spark, odd_folder, applicants
):
    exact_links = brute_force.GRAPH.links(applicants)
    actual = to_multiset(matching.approx_similarity_edges(spark, odd_folder))
    fuzzy_matches = to_multiset(
        (*pair, score) for pair, score in exact_links.items() if score < 1
    )
    perfect_matches = to_multiset(
        (*pair, score) for pair, score in exact_links.items() if score == 1
    )
    assert perfect_matches <= actual <= perfect_matches + fuzzy_matches
    assert (fuzzy_matches - actual).total() <= 0.05 * fuzzy_matches.total()


def test_oversized_buckets_fall_back_to_exact_join(export):
    profiles = GRAPH_RULE.profile(export.read(APPLICANT))
    assert (
        to_multiset(find_approximate_links(profiles))
        <= to_multiset(find_approximate_links(profiles, crowded_rows=2))
        <= to_multiset(profiles.links())
    )


def test_band_count_gives_high_recall_for_pairs_at_threshold(spark):
    rows = [
        applicant(2 * pair + side, f"A{pair} {'AB'[side]}{pair}")
        for pair in range(1000)
        for side in (0, 1)
    ]
    links_df = find_approximate_links(
        GRAPH_RULE.profile(make_df(spark, APPLICANT, rows))
    )
    assert (
        980
        <= links_df.filter("id2 = id1 + 1 AND score = 0.7").count()
        == links_df.count()
        <= 1000
    )


def test_pair_detection_is_independent_of_other_rows(spark, data_dir):
    rows = [
        applicant(10**9 + 2 * pair + side, f"A{pair} {'AB'[side]}{pair}")
        for pair in range(400)
        for side in (0, 1)
    ]
    pairs_df = make_df(spark, APPLICANT, rows)
    combined_df = Export(spark, str(data_dir / "sf0.1")).read(APPLICANT).union(pairs_df)
    profiles = GRAPH_RULE.profile(combined_df)
    links_df = find_approximate_links(profiles)
    exact_links = to_multiset(profiles.links())
    assert to_multiset(links_df.filter(f"id1 >= {10**9}")) == to_multiset(
        find_approximate_links(GRAPH_RULE.profile(pairs_df))
    )
    assert (
        to_multiset(links_df) <= exact_links
        and links_df.count() >= 0.95 * exact_links.total()
    )


def test_finds_all_links_for_profiles_with_duplicates(spark):
    names = [
        name
        for pair in range(400)
        for name in (f"Q{pair}", f"Q{pair}", f"Q{pair} S{pair}")
    ]
    names += ["Q52"] * 98 + ["Q52 S52"] * 99
    profiles = GRAPH_RULE.profile(
        make_df(spark, APPLICANT, (applicant(*row) for row in enumerate(names)))
    )
    links_df = find_approximate_links(profiles)
    assert (
        links_df.count() == 400
        and links_df.filter("copies1 = 100 AND copies2 = 100").count() == 1
    )
    assert to_multiset(links_df) == to_multiset(profiles.links())


def test_required_bands_depends_on_threshold():
    assert [
        required_bands(GRAPH_RULE.scoring.at(threshold), 0.01)
        for threshold in (0.7, 0.9, 1.0)
    ] == [17, 5, 1]
    with pytest.raises(ValueError):
        required_bands(GRAPH_RULE.scoring.at(0.5), 0.01)


def test_approximate_components_may_split_but_never_merge(
    spark, odd_folder, applicants
):
    exact_labels = brute_force.GRAPH.labels(applicants)
    approx_labels = dict(companies.approx_components(spark, odd_folder).collect())
    assert approx_labels.keys() == exact_labels.keys()
    assert all(
        exact_labels[key] == exact_labels[label]
        and approx_labels[label] == label <= key
        for key, label in approx_labels.items()
    )
    num_components = len(set(exact_labels.values()))
    assert len(set(approx_labels.values())) - num_components <= math.ceil(
        0.05 * (len(exact_labels) - num_components)
    )


def test_hot_gram_counts_are_within_error_bound(spark, data_dir):
    rows = read_exported_rows(data_dir / "sf0.1", APPLICANT)
    exact_counts = Counter(
        (kind, gram if isinstance(gram, str) else " ".join(gram))
        for row in rows
        for kind, grams in zip(("name", "address"), brute_force.GRAPH.profile(row))
        for gram in grams
    )
    estimates = {
        row[:2]: row.count_estimate
        for row in matching.approx_hot_grams(spark, str(data_dir / "sf0.1")).collect()
    }
    min_count = len(rows) / 200
    max_error = len(rows) / 1000
    assert {
        gram for gram, count in exact_counts.items() if count >= min_count
    } <= estimates.keys()
    assert all(
        min_count - max_error <= exact_counts[gram]
        and 0 <= exact_counts[gram] - count <= max_error
        for gram, count in estimates.items()
    )


def test_score_quantiles_match_brute_force(spark, odd_folder, applicants):
    country_by_id = {row["applicantid"]: row["countrycode"] for row in applicants}
    scores_by_country = defaultdict(list)
    for (left_id, _), score in brute_force.GRAPH.scores(applicants).items():
        scores_by_country[country_by_id[left_id]].append(score)
    assert to_multiset(
        matching.approx_score_quantiles(spark, odd_folder)
    ) == to_multiset(
        (
            country,
            len(scores),
            *(
                sorted(scores)[math.ceil(len(scores) * decile / 10) - 1]
                for decile in (1, 5, 9)
            ),
        )
        for country, scores in scores_by_country.items()
    )


def test_table_size_estimates_are_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in map(
        brute_force.clean_record,
        brute_force.deduplicate_raw_records(
            read_exported_rows(data_dir / "sf0.01", RAW_SUBMISSIONS)
        ),
    ):
        groups[False, row["countrycode"]].append(row)
        groups[True, None].append(row)
    actual = submissions.approx_table_sizes(spark, str(data_dir / "sf0.01")).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(groups)
    for is_total, country, *estimates in actual:
        rows = groups[is_total, country]
        knumbers = {row["knumber"] for row in rows} - {None}
        exact_counts = [
            len(project_to_multiset(rows, APPLICANT_COLUMNS)),
            len(project_to_multiset(rows, PERSON_COLUMNS)),
            len(knumbers),
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.03)
