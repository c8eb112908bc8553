"""Test custom load options, the approvals load, late-arriving corrections, and the monthly refresh."""

import datetime
from dataclasses import replace

import pytest
from namesake.functions.text import parse_date
from namesake.operators.cleaning import count_unparsed_dates
from namesake.plans import approvals, feed, resolve
from namesake.tables import (
    APPLICANT,
    FEED,
    LABELS,
    RAW_SUBMISSIONS,
    REQUEST,
    REJECTED_INPUT,
    WIDE_COLUMNS,
    ZIP_ARCHIVES,
)
from tests import samples
from tests.support import to_multiset, make_df


def write_landing_archives(
    landing_dir, *texts: str, encoding: str = "cp1252", series: str = "1996_current"
) -> str:
    contents = enumerate(samples.make_zip(text.encode(encoding)) for text in texts)
    return samples.write_landing_files(
        (samples.make_file_row(f"{i}.zip", content, series) for i, content in contents),
        landing_dir,
    )


def test_parse_date_uses_first_matching_format(spark):
    expected = {
        "03/2020": (2020, 3, 1),
        " 1.2.2020": (2020, 2, 1),
        "2.13.2020": (2020, 2, 13),
    }
    expected["20200229"] = (2020, 2, 29)
    texts = [*expected, "3/2020", "13/2020", "1x2x2020", "20210229"]
    parsed_df = make_df(spark, "text string", zip(texts)).select(
        "text", parse_date("text", ["MM/yyyy", "d.M.yyyy", "M.d.yyyy", "yyyyMMdd"])
    )
    assert dict(parsed_df.collect()) == dict.fromkeys(texts) | {
        text: datetime.date(*date_parts) for text, date_parts in expected.items()
    }


@pytest.mark.parametrize("form", ["MM/dd", "yy-MM", "yyyy MMM", "yyyy-MM-M", "yyyy HH"])
def test_parse_date_rejects_unsupported_formats(spark, form):
    with pytest.raises(ValueError, match="no date format"):
        parse_date("text", [form])


def test_count_unparsed_dates_ignores_null_markers_blanks_and_duplicate_records(spark):
    dates = ["soon", "soon", "2/30/2020", "N/A", " ", None, "2020-01-02"]
    records = [
        samples.make_raw_record(f"K{i}", decisiondate=date)
        for i, date in enumerate(dates)
    ]
    raw_df = make_df(spark, RAW_SUBMISSIONS, records * 2)
    assert count_unparsed_dates(raw_df) == {"datereceived": 0, "decisiondate": 3}


def test_load_approvals_preserves_extra_columns(warehouse, tmp_path):
    texts = [
        "APPROVAL_NUMBER|applicant|Batch_Note\nP1| acme |N/A\nP1| acme | x \nP2|a|b|too wide\n",
        "Applicant|approvalnumber\n acme |P1\n",
        "zip|ZIP_CODE|value||a.b `c`\n1|2|three|4|5\n",
    ]
    landing_dir = write_landing_archives(
        tmp_path / "landing", *texts, *texts, series="approvals"
    )
    table = approvals.load_approvals(landing_dir, "approvals", warehouse)
    extra_columns = (
        "other_",
        "a.b `c`",
        "approvalnumber",
        "batchnote",
        "value",
        "other_zipcode",
    )
    assert table.columns == WIDE_COLUMNS + extra_columns
    result_df = approvals.to_fixed_schema(warehouse.read(table))
    assert to_multiset(
        result_df.select("approvalnumber", "applicant", "zipcode", "other_fields")
    ) == to_multiset(
        [
            ("P1", "ACME", None, []),
            ("P1", "ACME", None, ["batchnote= x "]),
            (None, None, "1", ["=4", "a.b `c`=5", "value=three", "zipcode=2"]),
        ]
    )
    assert warehouse.read(REJECTED_INPUT).count() == 2
    with pytest.raises(ValueError, match="over 5 further columns"):
        approvals.load_approvals(landing_dir, "approvals", warehouse, max_columns=5)


def test_late_arriving_record_does_not_overwrite_newer_record(spark, warehouse):
    def upsert_batch(start_feed_id: int, device_name: str) -> set:
        rows = [
            samples.make_delivery(
                start_feed_id + key,
                samples.make_raw_record(f"K{key}", devicename=device_name),
            )
            for key in (0, 1)
        ]
        feed.merge_feed(make_df(spark, FEED, rows), warehouse)
        return set(
            to_multiset(
                warehouse.read(feed.MERGED_REQUEST).select("devicename", "outcome")
            )
        )

    existing_request = {
        "requestid": 1,
        "knumber": "K0",
        "decision": "D",
        "reviewadvisecomm": "AA",
    }
    warehouse.append(REQUEST, make_df(spark, REQUEST, [existing_request]))
    assert upsert_batch(90, "NEW") == {("NEW", "updated"), ("NEW", "inserted")}
    assert upsert_batch(50, "OLD") == {("NEW", "kept")}
    assert upsert_batch(95, "NEWER") == {("NEWER", "updated")}
