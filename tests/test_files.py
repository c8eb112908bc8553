"""Test the archive and text file readers against Python's csv module."""

import zipfile
from collections import Counter

import pyarrow as pa
import pytest

from namesake.operators.cleaning import clean_column_name
from namesake.plans.read import read_archives, read_text_files
from namesake.queries import submissions
from namesake.tables import (
    RAW_COLUMNS,
    REJECTED_INPUT,
    SOURCE_GROUPS,
    TEXT_FILES,
    ZIP_ARCHIVES,
)
from tests import brute_force, samples
from tests.support import (
    to_multiset,
    project_to_multiset,
    override_conf,
    read_exported_rows,
)

RECORD_COLUMNS = ("file_name", "member_no", "record_no", *RAW_COLUMNS)


@pytest.fixture(scope="module")
def archives(odd_folder):
    return read_exported_rows(odd_folder, ZIP_ARCHIVES)


def test_read_archives_parses_records_and_rejects_invalid_input(
    archives, warehouse, tmp_path
):
    records_df = read_archives(
        samples.write_landing_files(archives, tmp_path / "landing"), warehouse
    )
    assert to_multiset(records_df) == project_to_multiset(
        brute_force.parse_archive_records(archives), RECORD_COLUMNS
    )
    unreadable = [
        (name, "unreadable", None, None)
        for name in brute_force.find_unreadable_archives(archives)
    ]
    too_wide = [
        (file["file_name"], "too_wide", member_no, record_no)
        for file in archives
        for member_no, member in enumerate(
            brute_force.members(file["content"]) or (), start=1
        )
        for record_no, record in enumerate(
            brute_force.parse_text_records(member), start=1
        )
        if record is None
    ]
    assert {"empty.zip", "cut_off.zip", "bad_checksum.zip"} <= {
        row[0] for row in unreadable
    }
    assert to_multiset(warehouse.read(REJECTED_INPUT).drop("line")) == to_multiset(
        unreadable + too_wide
    )


@pytest.mark.parametrize("split_bytes", ["128m", "8"])
def test_read_text_files_preserves_bom_and_trailing_carriage_return(
    spark, warehouse, tmp_path, split_bytes
):
    contents = {
        "marked": b"\xef\xbb\xbfknumber|city\r\nK1|A\r\n",
        "marked_line": b"\xef\xbb\xbf\nknumber\nK2",
        "return": b"\r\nknumber|city\nK3|Y\r",
        "both": b"\xef\xbb\xbfzip|city\n1|Y\r\n2|Y\r\0",
        "lone_return": b"knumber\nK4\r\n\r",
    }
    with override_conf(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        landing_dir = samples.write_landing_files(
            (samples.make_file_row(*entry) for entry in contents.items()),
            tmp_path / "landing",
        )
        records_df = read_text_files(landing_dir, warehouse).select(
            "file_name", "knumber", "city", "zip"
        )
    assert to_multiset(records_df) == to_multiset(
        [
            ("marked", None, "A", None),
            *[("marked_line", None, None, None)] * 2,
            ("return", "K3", "Y\r", None),
            ("both", None, "Y", None),
            ("both", None, "Y\r", None),
            ("lone_return", "K4", None, None),
            ("lone_return", "\r", None, None),
        ]
    )


@pytest.mark.parametrize("split_bytes", ["128m", "256"])
def test_read_text_files_uses_per_file_headers_for_any_split_size(
    spark, odd_folder, warehouse, tmp_path, split_bytes
):
    files = read_exported_rows(odd_folder, TEXT_FILES)
    expected = [
        (file["file_name"], record)
        for file in files
        for record in brute_force.parse_text_records(file["content"])
    ]
    with override_conf(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        records_df = read_text_files(
            samples.write_landing_files(files, tmp_path / "landing"), warehouse
        )
    assert to_multiset(records_df) == to_multiset(
        (name, *record.values()) for name, record in expected if record
    )
    assert to_multiset(
        warehouse.read(REJECTED_INPUT).select("file_name")
    ) == to_multiset([name] for name, record in expected if not record)


def test_audit_archives(spark, odd_folder, archives):
    expected = []
    for file in archives:
        members = brute_force.members(file["content"])
        tables = [
            rows for rows in map(brute_force.parse_text_rows, members or ()) if rows
        ]
        field_count_diffs = [
            len(record) - len(rows[0]) for rows in tables for record in rows[1:]
        ]
        content = b"".join(members or ())
        counts = (
            [None] * 6
            if members is None
            else [
                len(members),
                len(field_count_diffs),
                sum(diff > 0 for diff in field_count_diffs),
                sum(diff < 0 for diff in field_count_diffs),
                content.count(0),
                sum(map(content.count, b"\x81\x8d\x8f\x90\x9d")),
            ]
        )
        first_copy = min(
            other["file_name"]
            for other in archives
            if other["content"] == file["content"]
        )
        expected.append((file["file_name"], members is not None, *counts, first_copy))
    assert to_multiset(submissions.audit_archives(spark, odd_folder)) == to_multiset(
        expected
    )


def test_translate_headers(spark, odd_folder, archives):
    header_counts = Counter(
        (file["series"], name)
        for file in archives
        for member in brute_force.members(file["content"]) or ()
        for header in brute_force.parse_text_rows(member)[:1]
        for name in set(header)
    )
    status_by_column = {name.replace("_", ""): "kept" for name in RAW_COLUMNS} | {
        "sspindicator": "dropped"
    }
    assert to_multiset(submissions.translate_headers(spark, odd_folder)) == to_multiset(
        (
            series,
            name,
            clean_column_name(name),
            status_by_column.get(name.lower().replace("_", ""), "unknown"),
            member_count,
        )
        for (series, name), member_count in header_counts.items()
    )


def test_source_group_counts(spark, odd_folder, archives):
    group_series_pairs = {
        (row["group_name"], row["series"])
        for row in read_exported_rows(odd_folder, SOURCE_GROUPS)
    }
    expected = []
    for group in {group for group, _ in group_series_pairs}:
        files = [
            file for file in archives if (group, file["series"]) in group_series_pairs
        ]
        records = brute_force.parse_archive_records(files)
        expected.append(
            (
                group,
                len(files),
                len(records),
                len(brute_force.deduplicate_raw_records(records)),
            )
        )
    assert to_multiset(
        submissions.source_group_counts(spark, odd_folder)
    ) == to_multiset(expected)
