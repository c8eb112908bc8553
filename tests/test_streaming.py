"""Test each stream with out-of-order and duplicate rows, a mid-batch failure, and a restart."""

import datetime
import random
import shutil
import time
from dataclasses import replace

import pytest
from namesake.streaming import companies
from namesake.tables import (
    APPLICANT,
    APPLICANT_COLUMNS,
    FEED,
    LABELS,
    ZIP_ARCHIVES,
)
from tests import brute_force
from tests.support import to_multiset, make_df, read_exported_rows


@pytest.fixture(scope="module")
def deliveries(odd_folder):
    return read_exported_rows(odd_folder, FEED)


@pytest.fixture(scope="module")
def checked(deliveries):
    deduplicated = {row["feedid"]: row for row in deliveries}.values()
    return [
        {**row, **brute_force.clean_record(*brute_force.deduplicate_raw_records([row]))}
        for row in deduplicated
    ]


@pytest.fixture(scope="module")
def accepted(checked):
    return [row for row in checked if not row["reasons"]]


def applicant_natural_key(row: dict) -> tuple:
    return tuple(row[name] for name in APPLICANT_COLUMNS)


def test_upsert_table_is_compacted_periodically(spark, warehouse):
    labels = replace(companies.LIVE_LABELS, compact_after=2)
    for batch_id, change in enumerate([(5, 5), (6, 6), (5, 2), (6, 2)]):
        labels.upsert(
            warehouse.for_run(f"batch-{batch_id}"), make_df(spark, LABELS, [change])
        )
    assert [write.mode for write in warehouse.current_writes(labels.table)] == [
        "overwrite",
        "append",
    ]
    assert to_multiset(labels.read(warehouse)) == to_multiset([(5, 2), (6, 2)])
