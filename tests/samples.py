"""Edge-case rows and corrupt files for tests. All names, addresses and corruption are synthetic."""

from __future__ import annotations

import datetime
import io
import random
import zipfile
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq

from namesake import tables
from namesake.tables import APPLICANT_COLUMNS, RAW_COLUMNS, Table
from tests.support import make_arrow_table, read_exported_rows

FIXED_TIMESTAMP = datetime.datetime(2025, 6, 1, 12)
HUGE_ID = 2**53 + 1


def applicant(
    applicantid: int, name: str | None, street: str | None = "1 MAIN ST", **columns
) -> dict:
    overrides = {
        "applicantid": applicantid,
        "applicant": name,
        "street1": street,
        **columns,
    }
    default_address = {
        "city": "AVON",
        "state": "ZZ",
        "countrycode": "US",
        "zipcode": "01234",
    }
    return dict.fromkeys(APPLICANT_COLUMNS) | default_address | overrides


def random_applicants(count: int, seed: int, first_id: int = 1) -> list[dict]:
    """Generate applicants with shuffled IDs and many duplicates. A small vocabulary makes most pairs share tokens."""
    rng, rows = random.Random(seed), []

    def random_text(vocabulary: str, max_words: int) -> str:
        separator = rng.choice([" ", " ", "  ", "\t", "\xa0"])
        return separator.join(
            rng.choices(vocabulary.split(), k=rng.randint(0, max_words))
        )

    for applicantid in rng.sample(range(first_id, first_id + 3 * count), count):
        row = applicant(
            applicantid,
            random_text(
                "ACME Acme, BOLT CURA DELTA ÉCHO MEDICAL MEDICAL SYSTEMS Inc. CO", 5
            ),
            random_text("1 22 333 OAK ELM PINE ST ST. AVE УЛ.", 5),
            street2=rng.choice([None, None, "", "SUITE 9"]),
            city=rng.choice([None, "AVON", "AVON", "BREE-ON-SEA"]),
            state=rng.choice(["ZY", "ZY", "ZY", "DE", None]),
            countrycode=rng.choice(["US", "US", "US", "DE", None]),
            zipcode=rng.choice([None, "01234", "01234-5678"]),
            postalcode=rng.choice([None, "01234", "X1 9"]),
        )
        if rows and rng.random() < 0.5:
            changed_columns = rng.sample(APPLICANT_COLUMNS, rng.randint(0, 2))
            row = {
                **rng.choice(rows),
                **{name: row[name] for name in ("applicantid", *changed_columns)},
            }
        rows.append(row)
    return rows


def numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def borderline_applicants() -> list[dict]:
    """Return boundary cases with IDs from 1001 to 1099.

    Covers pairs exactly at the similarity floor and the match threshold, a chain of overlapping names,
    long texts, and rows with no tokens.
    """
    null_address_fields = {"city": None, "zipcode": None}
    return [
        # Name similarity is 0.4 and address similarity is 1, giving a score of exactly 0.7.
        applicant(1001, "A A", state="T1"),
        applicant(1002, "A B", state="T1"),
        # The addresses have 9 and 11 n-grams and share one, giving a similarity of exactly 0.1.
        applicant(1003, "FLOOR", "A B C D E", state="T2", **null_address_fields),
        applicant(1004, "FLOOR", "A G H I J K", state="T2", **null_address_fields),
        applicant(1005, "INC."),
        applicant(1006, "INC."),
        applicant(1007, "NOWHERE", None, **null_address_fields),
        applicant(1008, "NOWHERE", None, **null_address_fields),
        applicant(1009, "SWAPPED", state="CA", countrycode=None),
        applicant(1010, "SWAPPED", state=None, countrycode="CA"),
        # Long texts that share only a suffix with each other and with a short text.
        applicant(
            1011, numbered_words("N", 0, 300), numbered_words("S", 0, 200), state="T3"
        ),
        applicant(
            1012,
            numbered_words("N", 100, 300),
            numbered_words("S", 50, 200),
            state="T3",
        ),
        applicant(
            1013,
            numbered_words("N", 270, 300),
            numbered_words("S", 175, 200),
            state="T3",
        ),
        applicant(1014, "\U0001f600 ASTRAL", state="\U0001f600\U0001f600"),
        *(
            applicant(
                1020 + 7 * step % 16, numbered_words("W", step, step + 3), state="T4"
            )
            for step in range(16)
        ),
        applicant(1040, numbered_words("W", 5, 8), state="T4"),
    ]


def edge_case_applicants() -> list[dict]:
    duplicates = [
        applicant(3000 + i, "HOT MEDICAL, INC.", state="ZY") for i in range(140)
    ]
    near_duplicates = [
        applicant(2999, "HOT MEDICAL, SYSTEMS", state="ZY"),
        applicant(HUGE_ID, "HOT", state="ZY"),
    ]
    negative_id_row = applicant(-5, "A B", state="T1")
    return [
        *borderline_applicants(),
        *random_applicants(120, seed=1, first_id=2000),
        *duplicates,
        *near_duplicates,
        negative_id_row,
    ]


def make_raw_record(knumber: str | None, **columns) -> dict:
    address = {
        "street1": "1 Main St",
        "city": "Avon",
        "state": "ZY",
        "country_code": "US",
        "zip": "01234",
    }
    submission = {
        "knumber": knumber,
        "decisiondate": "03/04/2020",
        "decision": "EQUV",
        "reviewadvisecomm": "AA",
    }
    return {
        **dict.fromkeys(RAW_COLUMNS),
        "applicant": "Acme Medical, Inc.",
        **address,
        **submission,
        **columns,
    }


def edge_case_records() -> list[dict]:
    dates = [
        "2/30/2020",
        "\xa01/2/2020 ",
        "2020-1-02",
        "2020-01-02",
        "2020-01-02 10:00",
        " ",
        "1/2/20",
        "١/٢/٢٠٢٠",
    ]
    return [
        dict.fromkeys(RAW_COLUMNS),
        dict.fromkeys(RAW_COLUMNS, "N/A"),
        dict.fromkeys(RAW_COLUMNS, " \x1f"),
        *(make_raw_record(f"D{i}", decisiondate=date) for i, date in enumerate(dates)),
        *[make_raw_record("T1")] * 3,
        make_raw_record("T1", sspindicator="S"),
        make_raw_record("T1", applicant=" acme medical,\ninc.\x85"),
        make_raw_record(
            "T2",
            contact="Straße µ",
            thirdparty="Y ",
            expeditedreview="N",
            country_code="NA",
        ),
        make_raw_record(
            "T2", contact=" ", thirdparty="y", expeditedreview="Y", country_code=" NA"
        ),
        make_raw_record(" T2 ", devicename="x" * 512, state="\U0001f600\U0001f600"),
        make_raw_record("T3", devicename="ß" * 257, productcode="ABCD", decision=None),
    ]


def make_delivery(feedid: int, record: dict) -> dict:
    return {"feedid": feedid, "arrived_at": FIXED_TIMESTAMP, **record}


def make_zip(*members: bytes, method: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for i, member in enumerate(members):
            archive.writestr(f"{99 - i}.txt", member)
    return buffer.getvalue()


def make_file_row(name: str, content: bytes, series: str = "1996_current") -> dict:
    return {
        "file_name": name,
        "series": series,
        "landed_at": FIXED_TIMESTAMP,
        "content": content,
    }


EDGE_CASE_TEXT = (
    b"\r\n\0\nDecision|K_NUMBER|extra|APPLICANT|review_advise_comm|ZIP|ZIPCODE\r\n"
    b'EQUV|Q1||"A|B ""C"""|AA|01234|9\r\0\n'
    b"EQUV|Q2|x|\x80 \x81 \x93\xe9\0!|AA\n\n"
    b'EQUV|Q3||5" back\\slash ""x""|AA|""|\n'
    b"EQUV|Q4||too|wide|by|one|field\n"
    b"Decision|K_NUMBER|extra|APPLICANT|review_advise_comm|ZIP|ZIPCODE\n"
    b" \n|\nEQUV|Q5||NA|AA|\x0b\x1c\x85"
)
MULTILINE_TEXT = b'knumber|applicant|decision|reviewadvisecomm\nM1|"two\r\n\n""lines""|\n"|EQUV|AA\r\nM2|a"|"b\nc"|AA\n'


def edge_case_archives() -> list[dict]:
    valid_zip = make_zip(EDGE_CASE_TEXT, b"", b"KNUMBER|TYPE", MULTILINE_TEXT)
    return [
        make_file_row("odd +%41 'é'.zip", valid_zip),
        make_file_row("delivered_again.zip", valid_zip, "1976_1980"),
        make_file_row("no_members.zip", make_zip()),
        make_file_row("empty.zip", b""),
        make_file_row("cut_off.zip", valid_zip[:-30]),
        make_file_row(
            "bad_checksum.zip",
            make_zip(EDGE_CASE_TEXT, MULTILINE_TEXT, method=zipfile.ZIP_STORED).replace(
                b"M2|", b"M3|"
            ),
        ),
        make_file_row("unlisted.zip", make_zip(b"knumber\nU1\n"), "no_group"),
    ]


def edge_case_text_files() -> list[dict]:
    return [
        make_file_row("odd +%41 'é'.txt", EDGE_CASE_TEXT),
        make_file_row("empty.txt", b""),
        make_file_row("header_only.txt", b"KNUMBER|TYPE"),
    ]


def write_landing_files(files: Iterable[dict], landing_dir: Path) -> str:
    landing_dir.mkdir(exist_ok=True)
    for file_row in files:
        (landing_dir / file_row["series"]).mkdir(exist_ok=True)
        (landing_dir / file_row["series"] / file_row["file_name"]).write_bytes(
            file_row["content"]
        )
    return str(landing_dir)


def write_table(table: Table, rows: Iterable[dict], path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table.schema, rows), path)


def _edge_case_rows() -> dict[Table, list]:
    rng = random.Random(2)
    applicants = edge_case_applicants()
    applicant_ids = [row["applicantid"] for row in applicants]
    contact_names = [
        None,
        "",
        "None",
        "BO REX",
        "Bo  Rex",
        "Bo Rex, M.D.",
        "BO\tREX",
        "BO A. REX",
        "Jr.",
        "Zoë O'Lun-Rex",
    ]
    referenced_ids = [None, 999, *applicant_ids[::9], *[3000] * 12, *[3001] * 4]
    dates = [None, *(datetime.date(2020, 1, day) for day in (1, 2, 9))]
    # Reviews mark a few members of a large duplicate group, and all members of two small groups, as non-matches.
    rejected_pairs = [
        (3000, 3001),
        (3001, 3002),
        (3002, 3003),
        (1002, -5),
        (1001, 1002),
        (1023, 1040),
        (1020, 1027),
    ]
    confirmed_pairs = [(1005, 1006), (1009, 1010), (1001, 1001), (999, 1001)]
    reviews = [(*pair, False) for pair in rejected_pairs] + [
        (*pair, True) for pair in confirmed_pairs
    ]
    reviews += [
        (*rng.sample(applicant_ids[31:151], 2), rng.choice([False] * 4 + [None, True]))
        for _ in range(150)
    ]
    reviews += [(1003, 1004, True), (1004, 1003, False), (1003, 1004, None)]
    feed = [
        make_delivery(10**6 - 3 * i, record)
        for i, record in enumerate(edge_case_records())
    ]
    return {
        tables.APPLICANT: applicants,
        tables.FLAT_APPLICANT: [
            {**row, "contact": rng.choice(contact_names)}
            for row in (*applicants, applicant(4000, None), applicant(4001, "None"))
        ],
        tables.CONTACT: [
            {
                "contactid": 5000 + i,
                "contact": rng.choice(contact_names),
                "applicantid": rng.choice(referenced_ids),
            }
            for i in range(90)
        ],
        tables.REQUEST: [
            {
                "requestid": 9000 + i,
                "knumber": rng.choice(["T1", "T2", "T9"]),
                "decision": "EQUV",
                "reviewadvisecomm": "AA",
                "datereceived": rng.choice(dates),
                "decisiondate": rng.choice(dates),
                "applicantid": rng.choice(referenced_ids),
                "contactid": rng.choice([None, None, None, 4999, 5000, 5001]),
                "devicename": rng.choice(
                    [None, None, None, " ", "A B A B A", numbered_words("D", 0, 400)]
                ),
            }
            for i in range(200)
        ],
        tables.PAIR_REVIEWS: [
            (7000 + i, *review, FIXED_TIMESTAMP) for i, review in enumerate(reviews)
        ],
        tables.RAW_SUBMISSIONS: edge_case_records(),
        tables.FEED: [
            *feed,
            *feed[::2],
            make_delivery(
                HUGE_ID, make_raw_record("T8", applicant="Hot Medical, Inc.")
            ),
        ],
        tables.ZIP_ARCHIVES: edge_case_archives(),
        tables.TEXT_FILES: edge_case_text_files(),
        tables.SOURCE_GROUPS: [
            {"group_name": "planned", "series": "not_published_yet"}
        ],
    }


def write_edge_case_export(source_dir: Path, output_dir: Path) -> None:
    for table, rows in _edge_case_rows().items():
        write_table(
            table,
            [*read_exported_rows(source_dir, table), *rows],
            output_dir / f"{table.export_name}.parquet",
        )


def write_empty_export(output_dir: Path) -> None:
    for table in _edge_case_rows():
        write_table(table, [], output_dir / f"{table.export_name}.parquet")
