"""Test that refreshing, pruning and migrating a resolved registry give correct results without rewriting stored rows."""

import datetime
from dataclasses import replace

import pytest

from namesake import cli
from namesake.plans import migrate, prune, resolve
from namesake.tables import (
    APPLICANT,
    CANONICAL_APPLICANT,
    CONTACT,
    FLAT_APPLICANT,
    LABELS,
    REGISTRY,
    REQUEST,
    RESOLVED_APPLICANT,
    RESOLVED_REQUEST,
    SIMILARITY,
)
from tests import brute_force
from tests.samples import applicant, numbered_words
from tests.support import (
    InjectedFailure,
    to_multiset,
    make_df,
    capture_job_metrics,
    project_to_multiset,
    make_failing_warehouse,
)

OUTPUT_TABLES = (SIMILARITY, CANONICAL_APPLICANT, RESOLVED_APPLICANT, RESOLVED_REQUEST)
REQUEST_DEFAULTS = {"knumber": "K", "decision": "D", "reviewadvisecomm": "AA"}


def make_chain_applicant(applicantid: int, step: int) -> dict:
    """Build an applicant that matches only applicants at the same or an adjacent step of the chain."""
    return applicant(applicantid, numbered_words("W", step, step + 3))


def make_request(requestid: int, applicantid: int | None, **columns) -> dict:
    return {
        "requestid": requestid,
        "applicantid": applicantid,
        **REQUEST_DEFAULTS,
        **columns,
    }


def add(store, applicants=(), requests=()) -> None:
    store.append(APPLICANT, make_df(store.spark, APPLICANT, applicants))
    store.append(REQUEST, make_df(store.spark, REQUEST, requests))


def assert_matches_full_resolution(store) -> None:
    applicants, requests = (
        [row.asDict() for row in store.read(table).collect()]
        for table in (APPLICANT, REQUEST)
    )
    company_by_applicant = brute_force.GRAPH.labels(applicants)

    def add_labels(rows: list[dict]) -> list[dict]:
        keys = (
            row["applicantid"] if row["applicantid"] in company_by_applicant else None
            for row in rows
        )
        return [
            row | {"applicantid": key, "uapplicantid": company_by_applicant.get(key)}
            for row, key in zip(rows, keys)
        ]

    canonical_rows = [
        row
        for row in add_labels(applicants)
        if row["applicantid"] == row["uapplicantid"]
    ]
    for table, rows in zip(
        OUTPUT_TABLES[1:],
        (canonical_rows, add_labels(applicants), add_labels(requests)),
    ):
        assert to_multiset(store.read(table)) == project_to_multiset(
            rows, table.columns
        )
    scores = brute_force.GRAPH.scores(applicants).items()
    assert to_multiset(store.read(SIMILARITY).drop("stype")) == to_multiset(
        (*pair, score) for pair, score in scores
    )


def make_common_token_applicant(number: int) -> dict:
    """Build an applicant with one common name token and a unique address."""
    return applicant(
        number, f"FIRM{number} MEDICAL", f"ROAD{number}", city=None, zipcode=None
    )


def test_label_update_does_not_shuffle_or_rewrite_stored_labels(spark, warehouse):
    warehouse = replace(warehouse, file_rows=500)
    rows = [
        make_chain_applicant(-2, 0),
        make_chain_applicant(-1, 2),
        *map(make_common_token_applicant, range(5000)),
    ]
    resolve.update_resolution(make_df(spark, APPLICANT, rows), warehouse)
    with capture_job_metrics(spark) as metrics:
        resolve.update_resolution(
            make_df(
                spark,
                APPLICANT,
                [
                    *rows,
                    make_chain_applicant(5000, 1),
                    make_common_token_applicant(5001),
                ],
            ),
            warehouse,
        )
    assert (
        metrics["shuffled"] < 500
        and spark.read.parquet(warehouse.history(LABELS)[-1].path).count() <= 502
    )
    changed = warehouse.read(resolve.UPDATED_LABELS).filter(
        "NOT uapplicantid <=> old_uapplicantid"
    )
    assert to_multiset(changed) == to_multiset(
        [(-1, -2, -1), (5000, -2, None), (5001, 5001, None)]
    )


def test_pruning_splits_company_recovers_from_failure_and_is_idempotent(
    spark, warehouse
):
    before_cutoff = datetime.date(1985, 12, 31)
    cutoff = datetime.date(1986, 1, 1)
    dates = {
        1: before_cutoff,
        2: cutoff,
        3: before_cutoff,
        4: None,
        5: before_cutoff,
        99: cutoff,
    }
    requests = [
        make_request(key, key, decisiondate=date, contactid=key)
        for key, date in dates.items()
    ]
    add(
        warehouse,
        [
            *(make_chain_applicant(key, key) for key in range(1, 6)),
            make_chain_applicant(6, 20),
        ],
        requests,
    )
    warehouse.append(
        CONTACT,
        make_df(
            spark, CONTACT, [(1, "A", 1), (2, "B", 5), (4, "C", None), (7, "D", 2)]
        ),
    )
    resolve.resolve_applicants(warehouse, warehouse)
    with pytest.raises(InjectedFailure):
        prune.prune_registry(
            make_failing_warehouse(warehouse, RESOLVED_APPLICANT), cutoff
        )
    prune.prune_registry(warehouse, cutoff)
    assert dict(
        warehouse.read(RESOLVED_APPLICANT).select(*LABELS.columns).collect()
    ) == {2: 2, 4: 4, 5: 4}
    assert sorted(row.contactid for row in warehouse.read(CONTACT).collect()) == [2, 4]
    assert_matches_full_resolution(warehouse)
    versions = list(map(warehouse.version, (*REGISTRY, *OUTPUT_TABLES)))
    cli.main(["prune", warehouse.root, "1986-01-01"], spark)
    assert list(map(warehouse.version, (*REGISTRY, *OUTPUT_TABLES))) == versions


def test_migration_extends_published_resolution_and_is_idempotent(spark, warehouse):
    add(
        warehouse,
        [
            make_chain_applicant(3, 0),
            make_chain_applicant(4, 0),
            make_chain_applicant(7, 2),
        ],
        [make_request(1, 7)],
    )
    warehouse.append(CONTACT, make_df(spark, CONTACT, [(5, "BO", 3)]))
    resolve.resolve_applicants(warehouse, warehouse, indexed=True)
    invalid = applicant(4, None, state=" ABC ")
    rows = [
        applicant(9, " w0  w1 w2", contact="bo"),
        make_chain_applicant(2, 1),
        applicant(1, "NA", contact=""),
        make_chain_applicant(3, 1),
        invalid,
    ]
    for _ in range(2):
        migrate.migrate_flat_applicants(make_df(spark, FLAT_APPLICANT, rows), warehouse)
    rejected = (4, None, None, None, ["missing:applicant", "too_long:state"])
    mapped = [(9, 3, 5, 3, []), (1, 8, 6, 8, []), (2, 9, 7, 3, []), (3, 9, 7, 3, [])]
    assert to_multiset(warehouse.read(migrate.MIGRATED_IDS)) == to_multiset(
        [*mapped, rejected]
    )
    assert to_multiset(
        warehouse.read(migrate.FLAT_QUARANTINE).drop("reasons")
    ) == project_to_multiset([invalid], FLAT_APPLICANT.columns)
    assert warehouse.read(CONTACT).count() == 3
    assert_matches_full_resolution(warehouse)
