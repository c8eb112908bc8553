"""Test row-level change detection between versions of a warehouse table."""

import json
from dataclasses import replace

import pytest
from namesake.operators.changes import diff_rows
from namesake.tables import CONTACT, LABELS
from tests.samples import applicant
from tests.support import to_multiset, make_df


def test_diff_rows_uses_null_safe_comparison(spark):
    before = [(1, "AL", 1), (2, None, None), (3, None, 1), (4, "", 1), (5, None, None)]
    after = [(1, "AL", 1), (2, None, None), (3, "", 1), (4, None, None), (6, None, 2)]
    diff_df = diff_rows(
        make_df(spark, CONTACT, before), make_df(spark, CONTACT, after), CONTACT.key
    )
    assert to_multiset(diff_df) == to_multiset(
        [
            (3, "updated", ["contact"], (None, 1), ("", 1)),
            (4, "updated", ["contact", "applicantid"], ("", 1), (None, None)),
            (5, "deleted", [], (None, None), None),
            (6, "inserted", ["applicantid"], None, (None, 2)),
        ]
    )
