"""Test that applicant corrections split and merge companies as a full resolution would, without reprocessing other rows."""

from dataclasses import replace

import pytest

from namesake import cli
from namesake.operators.rules import MatchRule
from namesake.operators.zones import find_zone_corrections
from namesake.plans import correct, resolve
from namesake.tables import (
    APPLICANT,
    LABELS,
    REGISTRY,
    RESOLUTION_TABLES,
    RESOLVED_APPLICANT,
    RESOLVED_REQUEST,
)
from tests.samples import applicant
from tests.support import (
    InjectedFailure,
    to_multiset,
    make_df,
    capture_job_metrics,
    make_failing_warehouse,
)
from tests.test_upkeep import (
    add,
    assert_matches_full_resolution,
    make_common_token_applicant,
    make_chain_applicant,
    make_request,
)


def build_resolved_warehouse(warehouse, applicants: list[dict]):
    add(
        warehouse,
        applicants,
        [make_request(row["applicantid"], row["applicantid"]) for row in applicants],
    )
    resolve.resolve_applicants(warehouse, warehouse, indexed=True)
    return warehouse


def labels(warehouse) -> dict[int, int]:
    return dict(warehouse.read(RESOLVED_APPLICANT).select(*LABELS.columns).collect())


def get_table_versions(warehouse) -> list[int]:
    return list(map(warehouse.version, (*REGISTRY, *RESOLUTION_TABLES)))


def test_corrections_split_and_merge_companies_after_failures_in_both_steps(
    spark, warehouse
):
    chain_positions = {1: 0, 2: 1, 3: 2, 4: 10, 5: 12, 6: 20, 7: 20, 8: 20}
    build_resolved_warehouse(
        warehouse,
        [
            *(make_chain_applicant(*item) for item in chain_positions.items()),
            *map(make_common_token_applicant, range(10, 40)),
        ],
    )
    corrections_df = make_df(
        spark,
        APPLICANT,
        [
            make_chain_applicant(2, 11),
            make_chain_applicant(2, 11),
            make_chain_applicant(6, 3),
            make_chain_applicant(8, 20),
        ],
    )
    for after_writes in (1, 2):
        with pytest.raises(InjectedFailure):
            correct.correct_applicants(
                corrections_df,
                make_failing_warehouse(warehouse, RESOLVED_APPLICANT, after_writes),
            )
    correct.correct_applicants(corrections_df, warehouse)
    assert (
        labels(warehouse).items()
        >= {1: 1, 2: 2, 3: 3, 4: 2, 5: 2, 6: 3, 7: 7, 8: 7}.items()
    )
    assert_matches_full_resolution(warehouse)
    versions_before_rerun = get_table_versions(warehouse)
    correct.correct_applicants(corrections_df, warehouse)
    assert get_table_versions(warehouse) == versions_before_rerun

    revert_source = replace(warehouse, root=f"{warehouse.root}-corrections")
    revert_source.append(
        APPLICANT,
        make_df(
            spark, APPLICANT, [make_chain_applicant(2, 1), make_chain_applicant(6, 20)]
        ),
    )
    cli.main(["correct", revert_source.root, warehouse.root], spark)
    assert_matches_full_resolution(warehouse)


def test_invalid_corrections_are_rejected_before_any_write(spark, warehouse):
    with pytest.raises(ValueError, match="resolved"):
        correct.correct_applicants(make_df(spark, APPLICANT, []), warehouse)
    versions_before = get_table_versions(
        build_resolved_warehouse(warehouse, [make_chain_applicant(1, 0)])
    )
    for error_pattern, rows in {
        "contradict": [make_chain_applicant(1, 1), make_chain_applicant(1, 2)],
        "not stored": [make_chain_applicant(1, 1), make_chain_applicant(2, 1)],
    }.items():
        with pytest.raises(ValueError, match=error_pattern):
            correct.correct_applicants(make_df(spark, APPLICANT, rows), warehouse)
    assert get_table_versions(warehouse) == versions_before


def test_correction_does_not_tokenize_or_shuffle_unaffected_rows(
    spark, warehouse, monkeypatch
):
    chain = [
        make_chain_applicant(-4, 0),
        make_chain_applicant(-3, 1),
        make_chain_applicant(-2, 2),
        make_chain_applicant(-1, 10),
    ]
    num_unaffected = 10_000
    warehouse = build_resolved_warehouse(
        replace(warehouse, file_rows=250),
        [*chain, *map(make_common_token_applicant, range(num_unaffected))],
    )
    tokenized_dfs = []
    original_profile = MatchRule.profile
    monkeypatch.setattr(
        MatchRule,
        "profile",
        lambda rule, df: tokenized_dfs.append(df) or original_profile(rule, df),
    )
    with capture_job_metrics(spark) as metrics:
        correct.correct_applicants(
            make_df(spark, APPLICANT, [make_chain_applicant(-3, 11)]), warehouse
        )
    requests_df = (
        warehouse.read(RESOLVED_REQUEST)
        .filter("requestid < 0")
        .select("requestid", "uapplicantid")
    )
    assert dict(requests_df.collect()) == {-4: -4, -3: -3, -2: -2, -1: -3}
    print(f"Rows shuffled: {metrics['shuffled']}")
    assert (
        sum(df.count() for df in tokenized_dfs) == 1
        and metrics["shuffled"] < num_unaffected / 4
    )


def test_zone_correction_requires_clear_majority_per_city_and_zipcode(spark):
    locations = [
        ("AVON", "1", ["MA", "MA", "MA", "MA", None]),
        (" avon", "1 ", ["ME"]),
        ("AVON", "2", ["MA", "ME"]),
        ("BATH", "3", [None, None, "NY"]),
        ("", "4", ["MA", "MA", "ME"]),
        ("CORK", None, ["MA", "MA", "ME"]),
    ]
    addresses = (
        (city, zipcode, state)
        for city, zipcode, states in locations
        for state in states
    )
    rows = [
        applicant(
            applicant_id,
            "ACME",
            city=city,
            zipcode=zipcode,
            postalcode=None,
            state=state,
        )
        for applicant_id, (city, zipcode, state) in enumerate(addresses)
    ]
    corrections_df = find_zone_corrections(make_df(spark, APPLICANT, rows))
    assert to_multiset(
        corrections_df.select("applicantid", "city", "state")
    ) == to_multiset([(4, "AVON", "MA"), (5, " avon", "MA")])
    with pytest.raises(ValueError, match="majority"):
        find_zone_corrections(corrections_df, majority_percent=50)


def test_zone_repair_resumes_after_failure_and_records_retired_id(spark, warehouse):
    build_resolved_warehouse(
        warehouse,
        [
            make_chain_applicant(1, 0),
            make_chain_applicant(2, 1) | {"state": None},
            make_chain_applicant(3, 9),
        ],
    )
    warehouse.overwrite(LABELS, warehouse.read(RESOLVED_APPLICANT))
    with pytest.raises(InjectedFailure):
        correct.repair_zones(
            make_failing_warehouse(warehouse.for_run("june"), RESOLVED_APPLICANT)
        )
    cli.main(["repair-zones", warehouse.root, "--run", "june"], spark)
    assert (
        labels(warehouse)
        == {1: 1, 2: 1, 3: 3}
        == dict(warehouse.read(LABELS).collect())
    )
    assert to_multiset(warehouse.read(resolve.RETIRED_COMPANIES)) == to_multiset(
        [(2, 1)]
    )
    assert_matches_full_resolution(warehouse)
