"""Test pair and company reports against a brute-force Python reference and hand-computed rows."""

import datetime
import math
import random
from collections import Counter, defaultdict

import pytest

from namesake.operators import blocking, diagnostics, filings, matching
from namesake.operators.companies import MatchGraph
from namesake.operators.rules import GRAPH_RULE
from namesake.operators.similarity import SimilarityJoin
from namesake.operators.twins import EquivalenceClasses
from namesake.operators.updates import pending_changes
from namesake.plans import deduplicate
from namesake.runtime import checkpoint
from namesake.tables import (
    APPLICANT,
    FLAT_APPLICANT,
    LABELS,
    REQUEST,
    RESOLVED_APPLICANT,
)
from tests import brute_force
from tests.samples import applicant, borderline_applicants, random_applicants
from tests.support import to_multiset, make_df


def make_shared_address_applicant(
    number: int, name: str = "HOT MEDICAL", **columns
) -> dict:
    """Build an applicant that shares its suite token with one adjacent applicant and its room token with the other."""
    return applicant(
        number,
        name,
        street2=f"SUITE S{number // 2} ROOM R{(number + 1) // 2}",
        **columns,
    )


def make_near_duplicate_applicants() -> list[dict]:
    """Build groups of near-duplicate applicants that differ only in rare tokens.

    Covers linked, unlinked and chained groups, groups with exact duplicates, and groups similar to each other.
    """
    rows = random_applicants(60, seed=11)
    rows += [
        make_shared_address_applicant(number, state="ZU") for number in (3, *range(45))
    ]
    rows += [
        make_shared_address_applicant(number, "HOT MEDICAL LABS WEST", state="ZU")
        for number in (*range(41, 86), 7, 20)
    ]
    rows += [
        applicant(0, "HOT MEDICAL", "S9 ROOM R9", state="ZU"),
        applicant(0, "COLD MEDICAL", "S4", state="ZU"),
    ]
    rows += [
        applicant(0, "HOT MEDICAL", street2=f"SUITE {suite}")
        for suite in (0, 0, 1, 1, 2, 2, *range(6, 14))
    ]
    rows += [
        applicant(0, "HOT SURGICAL", street2=f"UNIT U{number}") for number in range(5)
    ]
    rows += [
        applicant(0, f"BIG STAR R{number} T{number}", f"S{number} 9 SUN RD", state="ZX")
        for number in range(6)
    ]
    rows += [
        applicant(0, "BIG STAR", "9 SUN RD", state="ZX"),
        applicant(0, "BIG STAR R R", "S 9 SUN RD", state="ZX"),
    ]
    rows += [applicant(0, f"LONE L{number}", state="ZW") for number in (0, 0, 1, 2)]
    steps = [0, 0, 0, 1, 2, 3, 3, 3, 4, 5, 6, 6]
    rows += [
        applicant(
            0,
            f"W{step} W{step + 1} W{step + 2} W{step + 3}",
            street2="A B C D E",
            zipcode=f"P{index}",
            state="ZV",
        )
        for index, step in enumerate(steps)
    ]
    return [
        row | {"applicantid": key}
        for row, key in zip(rows, random.Random(2).sample(range(999), len(rows)))
    ]


VERDICT_SCHEMA = "id1 long, id2 long, same_company boolean"
ROWS = make_near_duplicate_applicants()
IDS = [row["applicantid"] for row in ROWS]
SCORES = brute_force.GRAPH.scores(ROWS)
LINKS = brute_force.GRAPH.links(ROWS)
COMPANY = brute_force.GRAPH.labels(ROWS)


@pytest.fixture(scope="module")
def applicants(spark):
    return make_df(spark, APPLICANT, ROWS)


@pytest.fixture(scope="module")
def graph(applicants):
    return MatchGraph.of(applicants)


def get_neighbor_scores(pair_scores: dict, key: int) -> dict[int, float]:
    return {
        sum(pair) - key: score for pair, score in pair_scores.items() if key in pair
    }


def labels_from_edges(edges) -> dict[int, int]:
    component_by_id = brute_force.components(edges)
    return {key: component_by_id.get(key, key) for key in IDS}


def test_near_duplicates_need_one_comparison_and_two_links_per_row(spark):
    rows = [
        applicant(number, "HOT MEDICAL", street2=f"SUITE S{number}")
        for number in range(3000)
    ]
    classes = EquivalenceClasses(
        GRAPH_RULE.profile(make_df(spark, APPLICANT, rows)).distinct, GRAPH_RULE.scoring
    )
    links = classes.links()
    assert links.select("id1", "id2", "pairs").collect() == [(0, 0, 3000 * 2999 // 2)]
    assert classes.thinned(links, 2).count() == 2999 + 2998


def test_near_duplicates_sharing_rare_tokens_need_one_comparison_and_one_correction_per_row(
    spark,
):
    classes = EquivalenceClasses(
        GRAPH_RULE.profile(
            make_df(spark, APPLICANT, map(make_shared_address_applicant, range(3000)))
        ).distinct,
        GRAPH_RULE.scoring,
    )
    corrections = ((number, number + 1, 0) for number in range(2999))
    assert to_multiset(classes.links().select("id1", "id2", "pairs")) == to_multiset(
        [(0, 0, 3000 * 2999 // 2), *corrections]
    )


def test_top_matches(applicants):
    expected = [
        (key, rank, *match)
        for key in IDS
        for rank, match in enumerate(
            sorted(
                get_neighbor_scores(SCORES, key).items(),
                key=lambda item: (-item[1], item[0]),
            )[:3],
            1,
        )
    ]
    assert to_multiset(matching.find_top_matches(applicants)) == to_multiset(expected)


def test_resolution_counts(applicants):
    zone_sizes = Counter((row["state"], row["countrycode"]) for row in ROWS)
    pair_count = sum(math.comb(size, 2) for size in zone_sizes.values())
    expected = (
        len(ROWS),
        len(zone_sizes),
        pair_count,
        len(SCORES),
        len(LINKS),
        len(set(COMPANY.values())),
    )
    assert diagnostics.compute_resolution_counts(applicants).collect() == [expected]


def test_threshold_sweep(applicants):
    expected = []
    for percent in (50, 60, 70, 80, 90, 100):
        links = [pair for pair, score in SCORES.items() if score >= percent / 100]
        sizes = Counter(labels_from_edges(links).values()).values()
        expected.append(
            (
                percent,
                len(links),
                len(sizes),
                sum(size > 1 for size in sizes),
                max(sizes),
            )
        )
    assert to_multiset(diagnostics.sweep_thresholds(applicants)) == to_multiset(
        expected
    )


def test_score_quantiles(applicants):
    us_ids = {row["applicantid"] for row in ROWS if row["countrycode"] == "US"}
    scores = sorted(score for pair, score in SCORES.items() if pair[0] in us_ids)
    expected = (
        "US",
        len(scores),
        *(scores[math.ceil(len(scores) * decile / 10) - 1] for decile in (1, 5, 9)),
    )
    assert blocking.score_quantiles(applicants).filter(
        "countrycode = 'US'"
    ).collect() == [expected]


def test_cohesion(applicants):
    expected = []
    for company, size in Counter(COMPANY.values()).items():
        scores = [
            score
            for pair, score in SCORES.items()
            if {COMPANY[key] for key in pair} == {company}
        ]
        if edge_scores := [score for score in scores if score >= 0.7]:
            pair_count = math.comb(size, 2)
            mean = sum(edge_scores) / len(edge_scores)
            expected.append(
                (
                    company,
                    size,
                    len(edge_scores),
                    len(edge_scores) / pair_count,
                    min(edge_scores),
                    mean,
                    pair_count - len(scores),
                )
            )
    assert to_multiset(diagnostics.compute_cohesion(applicants)) == to_multiset(
        expected
    )


def test_near_misses(spark, applicants):
    filer_ids = IDS[::3] * 2
    cross_company_pairs = defaultdict(list)
    for pair, score in SCORES.items():
        if score >= 0.5 and COMPANY[pair[0]] != COMPANY[pair[1]]:
            cross_company_pairs[tuple(sorted(map(COMPANY.get, pair)))].append(
                (-score, *pair)
            )
    expected = [
        (
            *companies,
            len(pairs),
            -min(pairs)[0],
            *min(pairs)[1:],
            sum(COMPANY[key] in companies for key in filer_ids),
        )
        for companies, pairs in cross_company_pairs.items()
    ]
    requests = make_df(spark, REQUEST, [{"applicantid": key} for key in filer_ids])
    assert to_multiset(
        diagnostics.find_near_misses(applicants, requests)
    ) == to_multiset(expected)


def test_merge_paths(applicants):
    expected = []
    for key, company in COMPANY.items():
        hops = brute_force.hop_distances(LINKS, company)
        predecessors = [
            link
            for link in get_neighbor_scores(LINKS, key).items()
            if hops[link[0]] < hops[key]
        ]
        expected.append(
            (key, company, hops[key], *min(predecessors, default=(None, None)))
        )
    assert to_multiset(diagnostics.find_merge_paths(applicants)) == to_multiset(
        expected
    )


def test_bridge_matches(graph):
    expected = []
    for pair, score in LINKS.items():
        sides = [
            brute_force.hop_distances(LINKS.keys() - {pair}, endpoint)
            for endpoint in pair
        ]
        if pair[1] not in sides[0] and min(map(len, sides)) >= 2:
            expected.append((*pair, score, COMPANY[pair[0]], *map(len, sides)))
    assert expected and to_multiset(
        diagnostics.find_bridge_matches(graph)
    ) == to_multiset(expected)


@pytest.fixture(scope="module")
def reviewed(spark):
    """Return applicants and review verdicts for five pairs.

    Three pairs score 1, exactly 0.7, and 2/3; one spans two zones; and one shares no name token.
    """
    names = {1: "A A", 2: "A A", 3: "A B", 4: "A C", 5: "A A", 6: "Z"}
    rows = [
        applicant(key, name, state="NY" if key == 5 else "CA")
        for key, name in names.items()
    ]
    verdicts = [(1, 2, True), (1, 3, True), (3, 4, False), (1, 5, True), (1, 6, False)]
    return make_df(spark, APPLICANT, rows), make_df(spark, VERDICT_SCHEMA, verdicts)


def test_legacy_company_map_treats_null_as_the_string_none(spark, warehouse):
    rows = [applicant(1, None, contact="None"), applicant(2, "NONE", contact=None)]
    warehouse.append(FLAT_APPLICANT, make_df(spark, FLAT_APPLICANT, rows))
    for legacy, expected_second_row in ((True, (2, 1, 1)), (False, (2, 2, 2))):
        deduplicate.deduplicate_companies(warehouse, warehouse, legacy=legacy)
        assert to_multiset(warehouse.read(deduplicate.COMPANY_MAP)) == to_multiset(
            [(1, 1, 1), expected_second_row]
        )


def test_cross_zone_matches(spark):
    zones = {1: ("CA", "US"), 2: ("NY", "US"), 3: ("CA", None), 4: ("CA", "US")}
    rows = [
        applicant(key, "ACME", state=zone[0], countrycode=zone[1], zipcode=None)
        for key, zone in zones.items()
    ]
    differences = {
        (1, 2): "state",
        (1, 3): "country",
        (2, 3): "both",
        (2, 4): "state",
        (3, 4): "country",
    }
    actual = matching.find_cross_zone_matches(
        make_df(spark, APPLICANT, [*rows, applicant(5, "ACME", "9 FAR RD", state="TX")])
    )
    assert to_multiset(actual) == to_multiset(
        (*pair, 1.0, difference) for pair, difference in differences.items()
    )


def test_rule_disagreements(spark):
    punctuated = [
        applicant(1, "ACME", "1 ELM ST. SUITE-9, REAR"),
        applicant(2, "ACME", "1, ELM ST SUITE 9 REAR."),
    ]
    rows = [*punctuated, *borderline_applicants()]
    graph_scores = brute_force.GRAPH.scores(rows)
    greedy_scores = brute_force.GREEDY.scores(rows)
    expected = [
        (
            *pair,
            graph_scores.get(pair, 0.0),
            greedy_scores.get(pair, 0.0),
            "graph" if graph_scores.get(pair, 0) >= 0.7 else "greedy",
        )
        for pair in graph_scores | greedy_scores
        if (graph_scores.get(pair, 0) >= 0.7) != (greedy_scores.get(pair, 0) > 0.7)
    ]
    assert expected and to_multiset(
        matching.find_rule_disagreements(make_df(spark, APPLICANT, rows))
    ) == to_multiset(expected)


def test_contact_similarity_never_lowers_scores_or_adds_pairs(spark):
    names_and_contacts = {
        1: ("A B", "JO LEE"),
        2: ("A C", "JO LEE PHD"),
        3: ("A C", "AL"),
        4: ("Z", "JO LEE"),
        5: ("A B", None),
    }
    rows = [
        applicant(key, name, contact=contact)
        for key, (name, contact) in names_and_contacts.items()
    ]
    base_score = 0.5 / 3 + 0.5
    unchanged = [
        (*pair, base_score, 0.0, base_score) for pair in ((1, 3), (2, 5), (3, 5))
    ]
    duplicates = [(*pair, 1.0, 0.0, 1.0) for pair in ((1, 5), (2, 3))]
    expected = [(1, 2, base_score, 1.0, 0.45 / 3 + 0.45 + 0.1), *unchanged, *duplicates]
    assert to_multiset(
        matching.compute_contact_aware_scores(make_df(spark, FLAT_APPLICANT, rows))
    ) == to_multiset(expected)


def test_lookup_returns_full_rows_strictly_above_threshold(spark):
    rows = [
        applicant(1, "A A", contact="JO"),
        applicant(2, "A B"),
        applicant(3, "A A"),
        applicant(4, "INC."),
    ]
    flat_applicants = make_df(spark, FLAT_APPLICANT, rows)

    def lookup(ids, threshold):
        return to_multiset(
            matching.lookup_similar(flat_applicants, ids, threshold).select(
                "probe_id", "score", "applicantid", "contact"
            )
        )

    assert lookup(1, 0.7) == to_multiset([(1, 1.0, 1, "JO"), (1, 1.0, 3, None)])
    assert lookup([2, 2, 4, 99], 0.69) == to_multiset(
        [(2, 0.7, 1, "JO"), (2, 1.0, 2, None), (2, 0.7, 3, None)]
    )
    assert not lookup([1], 1.0)


def test_legacy_similarity_is_nan_when_both_rows_lack_a_field(spark):
    null_location = {"city": None, "zipcode": None}
    rows = [
        applicant(1, "INC."),
        applicant(2, "LTD"),
        applicant(3, "INC.", "9 FAR RD", **null_location),
        applicant(4, "NOWHERE", None, **null_location),
        applicant(5, "NOWHERE ELSE", None, **null_location),
        applicant(6, "CO", None, **null_location),
        applicant(7, "LLC", None, **null_location),
        # The leading space adds an empty token and a bigram, so these names have three n-grams and one, with one in common.
        applicant(8, " ACME"),
        applicant(9, "ACME"),
    ]
    actual = matching.build_legacy_similarity_table(
        make_df(spark, APPLICANT, rows)
    ).drop("stype")
    assert to_multiset(actual) == to_multiset(
        [(1, 2, math.nan), (4, 5, math.nan), (6, 7, math.nan), (8, 9, 0.75)]
    )


def make_request(applicantid: int, year: int | None, committee: str = "AA") -> dict:
    knumber = f"K{applicantid}"
    date = year and datetime.date(year, 1, 1)
    return {
        "applicantid": applicantid,
        "knumber": knumber,
        "decisiondate": date,
        "reviewadvisecomm": committee,
    }


def make_resolved_applicants_df(spark, names: dict[int, tuple[str, int]]):
    rows = (
        applicant(key, name, uapplicantid=company)
        for key, (name, company) in names.items()
    )
    return make_df(spark, RESOLVED_APPLICANT, rows)


def test_current_alias_is_chosen_by_recency_then_request_count(spark):
    names = {
        1: ("OLD", 1),
        2: ("NEW", 1),
        3: ("NEW", 1),
        4: ("ALSO NEW", 1),
        5: ("UNUSED", 1),
        6: ("UNDATED", 6),
    }
    requests = [make_request(1, 2000)] * 3 + [
        make_request(2, 2005),
        make_request(3, 2010),
        make_request(4, 2010),
        make_request(6, None),
    ]
    actual = filings.build_alias_history(
        make_df(spark, REQUEST, requests), make_resolved_applicants_df(spark, names)
    )
    assert to_multiset(
        actual.selectExpr(
            "applicant", "request_count", "year(first_decision)", "is_current"
        )
    ) == to_multiset(
        [
            ("OLD", 3, 2000, False),
            ("NEW", 2, 2005, True),
            ("ALSO NEW", 1, 2010, False),
            ("UNDATED", 1, None, True),
        ]
    )


def test_preferred_spelling_is_chosen_by_request_count_then_recency_then_sort_order(
    spark,
):
    names = {
        1: ("A", 1),
        2: ("B", 1),
        3: ("C", 3),
        4: ("D", 3),
        5: ("E", 5),
        6: ("F", 5),
    }
    requests = [
        make_request(1, 2020),
        make_request(2, 2000),
        make_request(2, 2001),
        make_request(3, 2000),
        make_request(4, 2001),
    ]
    actual = filings.select_preferred_spellings(
        make_df(spark, REQUEST, requests), make_resolved_applicants_df(spark, names)
    )
    assert to_multiset(actual.select("uapplicantid", "applicant")) == to_multiset(
        [(1, "B"), (3, "D"), (5, "E")]
    )


def test_top_companies_are_ranked_within_committee_and_year(spark):
    applicants_df = make_df(
        spark, APPLICANT, [applicant(key, f"FIRM {key}") for key in range(1, 9)]
    )
    labels = make_df(spark, LABELS, [(key, min(key, 7)) for key in range(1, 9)])
    requests = make_df(
        spark,
        REQUEST,
        [
            *(make_request(key, 2020) for key in range(1, 9)),
            make_request(6, 2021),
            make_request(5, 2020, "BB"),
        ],
    )
    actual = filings.rank_top_companies(requests, applicants_df, labels)
    ranked = [
        ("AA", 2020, rank, key, 1 + (key == 7))
        for rank, key in enumerate([7, 1, 2, 3, 4], start=1)
    ]
    columns = (
        "reviewadvisecomm",
        "decision_year",
        "company_rank",
        "uapplicantid",
        "submissions",
    )
    assert to_multiset(actual.select(*columns)) == to_multiset(
        [*ranked, ("AA", 2021, 1, 6, 1), ("BB", 2020, 1, 5, 1)]
    )


def test_pending_changes_use_latest_feed_record(spark):
    stored_rows = [
        {"requestid": 1, "knumber": "K1", "decision": "A", "devicename": "PUMP"},
        {"knumber": "K2"},
    ]
    feed_rows = [
        {"feedid": 9, "knumber": "K1", "decision": "A", "thirdparty": True},
        {"feedid": 5, "knumber": "K1", "decision": "B"},
        {"feedid": 7, "knumber": "K3", "decision": "C"},
    ]
    actual = pending_changes(
        make_df(spark, REQUEST, stored_rows),
        make_df(spark, REQUEST.with_columns("feedid"), feed_rows),
    )
    assert to_multiset(actual) == to_multiset(
        [
            (1, "devicename", "K1", 9, "PUMP", None),
            (1, "thirdparty", "K1", 9, None, "true"),
        ]
    )


def test_rule_comparison_joins_only_each_rules_own_token_columns(spark, monkeypatch):
    join_input_columns = []
    original_within = SimilarityJoin.within
    monkeypatch.setattr(
        SimilarityJoin,
        "within",
        lambda *args: join_input_columns.append(args[0].columns)
        or original_within(*args),
    )
    # Only one of the rules finds any token in the address of the last two rows.
    rows = [
        *ROWS,
        *borderline_applicants(),
        *(applicant(key, "A", "#", city=None, zipcode=None) for key in (-1, -2)),
    ]
    graph_scores = brute_force.GRAPH.scores(rows)
    greedy_scores = brute_force.GREEDY.scores(rows)
    graph_links = set(brute_force.GRAPH.links(rows))
    greedy_links = set(brute_force.GREEDY.links(rows))
    assert (-2, -1) in graph_links - greedy_links
    assert to_multiset(
        matching.find_rule_disagreements(make_df(spark, APPLICANT, rows))
    ) == to_multiset(
        (
            *pair,
            graph_scores.get(pair, 0.0),
            greedy_scores.get(pair, 0.0),
            "graph" if pair in graph_links else "greedy",
        )
        for pair in graph_links ^ greedy_links
    )
    assert join_input_columns == [["id", "block", "name", "address"]] * 2


def test_no_masks_are_evaluated_when_no_token_is_frequent_enough_to_form_a_class(
    spark, monkeypatch
):
    checkpointed_dfs = []
    monkeypatch.setattr(
        "namesake.operators.twins.checkpoint",
        lambda df: checkpointed_dfs.append(df) or checkpoint(df),
    )
    rows = [
        applicant(key, f"N{key // 10} M{key // 2}", f"S{key // 10} T{key}")
        for key in range(200)
    ]
    classes = EquivalenceClasses(
        GRAPH_RULE.profile(make_df(spark, APPLICANT, rows)).distinct,
        GRAPH_RULE.scoring.at(0),
    )
    expected = Counter(brute_force.GRAPH.scores(rows).values())
    assert to_multiset(
        classes.scores(classes.links()).groupBy("score").sum("pairs")
    ) == to_multiset(expected.items())
    assert [df.count() for df in checkpointed_dfs if "cost" in df.columns] == [0]
