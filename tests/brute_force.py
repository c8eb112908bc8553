"""Brute-force reference implementations, in plain Python, of the library's Spark computations."""

from __future__ import annotations

import csv
import datetime
import io
import re
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from typing import NamedTuple

from namesake.functions.text import MISSING_MARKERS
from namesake.tables import (
    APPLICANT_COLUMNS,
    MAX_LENGTHS,
    RAW_COLUMNS,
    REQUEST_COLUMNS,
    WIDE_COLUMNS,
)


def grams(tokens: list[str]) -> set:
    return {*tokens, *zip(tokens, tokens[1:])}


def dice_coefficient(first: set, second: set) -> float:
    return 2 * len(first & second) / (len(first) + len(second) or 1)


class Rule(NamedTuple):
    name_pattern: str
    address_pattern: str
    block: Callable[[dict], tuple]
    passes_floor: Callable[[float], bool]
    matches: Callable[[float], bool]

    def profile(self, row: dict) -> tuple[set, set]:
        name_tokens = re.findall(self.name_pattern, (row["applicant"] or "").lower())
        if name_tokens and re.fullmatch(
            "corp|inc|llc|co|ltd|gmbh", name_tokens[-1].replace(".", "")
        ):
            name_tokens.pop()
        postal_code = (
            (row["zipcode"] or "")[:5]
            if row["countrycode"] == "US"
            else row["postalcode"]
        )
        address = " ".join(
            filter(None, (row["street1"], row["street2"], row["city"], postal_code))
        )
        return grams(name_tokens), grams(
            re.findall(self.address_pattern, address.lower())
        )

    def scores(self, rows: list[dict]) -> dict[tuple[int, int], float]:
        """Score every id pair that shares a blocking key and meets the minimum name and address similarity."""
        profiles = [
            (row["applicantid"], self.block(row), self.profile(row)) for row in rows
        ]
        pair_scores = {}
        for (id1, block1, profile1), (id2, block2, profile2) in combinations(
            profiles, 2
        ):
            if block1 == block2:
                name_score, address_score = map(dice_coefficient, profile1, profile2)
                if self.passes_floor(name_score) and self.passes_floor(address_score):
                    pair_scores[min(id1, id2), max(id1, id2)] = (
                        0.5 * name_score + 0.5 * address_score
                    )
        return pair_scores

    def links(self, rows: list[dict]) -> dict[tuple[int, int], float]:
        return {
            pair: score
            for pair, score in self.scores(rows).items()
            if self.matches(score)
        }

    def labels(self, rows: list[dict]) -> dict[int, int]:
        component_by_id = components(self.links(rows))
        return {
            row["applicantid"]: component_by_id.get(
                row["applicantid"], row["applicantid"]
            )
            for row in rows
        }


def _zone_key(row: dict) -> tuple:
    return row["state"], row["countrycode"]


GRAPH = Rule(
    r"(?a)\S+",
    r"(?a)\S+",
    _zone_key,
    lambda value: value > 0.1,
    lambda score: score >= 0.7,
)
GREEDY = Rule(
    r"\S+",
    "[a-z0-9]+",
    _zone_key,
    lambda value: value >= 0.1,
    lambda score: score > 0.7,
)
COUNTRY = GREEDY._replace(
    block=lambda row: (row["countrycode"] == "US" and row["state"], row["countrycode"])
)


def _build_adjacency(edges: Iterable[tuple[int, int]]) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    return adjacency


def hop_distances(edges: Iterable[tuple[int, int]], start: int) -> dict[int, int]:
    adjacency = _build_adjacency(edges)
    distances = {start: 0}
    queue = [start]
    for vertex in queue:
        for neighbour in adjacency[vertex] - distances.keys():
            distances[neighbour] = distances[vertex] + 1
            queue.append(neighbour)
    return distances


def components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    edges, labels = list(edges), {}
    for vertex in sorted(_build_adjacency(edges)):
        if vertex not in labels:
            labels.update(dict.fromkeys(hop_distances(edges, vertex), vertex))
    return labels


def followers(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Cluster greedily in id order: map each vertex to its smallest adjacent leader, or else make it a leader."""
    leaders, leader_by_vertex = set(), {}
    for vertex, neighbours in sorted(_build_adjacency(edges).items()):
        if neighbours & leaders:
            leader_by_vertex[vertex] = min(neighbours & leaders)
        else:
            leaders.add(vertex)
    return leader_by_vertex


def parse_text_rows(content: bytes) -> list[list[str]]:
    """Parse an extracted file into its header row and data rows."""
    text = content.replace(b"\0", b"").decode("cp1252", errors="replace")
    return [
        fields
        for fields in csv.reader(io.StringIO(text, newline=""), delimiter="|")
        if fields
    ]


def parse_text_records(content: bytes) -> list[dict | None]:
    """Parse each record into a dict of raw columns, or ``None`` if it has more fields than the header."""
    header, *rows = parse_text_rows(content) or [[]]
    keys = [name.replace("_", "").lower() for name in header]
    records = [
        dict(zip(keys, fields)) if len(fields) <= len(keys) else None for fields in rows
    ]
    return [
        row and {name: row.get(name.replace("_", "")) or None for name in RAW_COLUMNS}
        for row in records
    ]


def members(content: bytes) -> list[bytes] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return [archive.read(member) for member in archive.infolist()]
    except zipfile.BadZipFile:
        return None


def find_unreadable_archives(files: Iterable[dict]) -> list[str]:
    return [file["file_name"] for file in files if members(file["content"]) is None]


def parse_archive_records(files: Iterable[dict]) -> list[dict]:
    return [
        {
            "file_name": file["file_name"],
            "member_no": member_no,
            "record_no": record_no,
            **record,
        }
        for file in files
        for member_no, member in enumerate(members(file["content"]) or (), start=1)
        for record_no, record in enumerate(parse_text_records(member), start=1)
        if record
    ]


def deduplicate_raw_records(records: Iterable[dict]) -> list[dict]:
    raw_rows = ([record[name] for name in RAW_COLUMNS] for record in records)
    distinct_rows = {
        tuple(None if text in MISSING_MARKERS else text for text in fields)
        for fields in raw_rows
    }
    return [dict(zip(RAW_COLUMNS, row)) for row in distinct_rows]


def _parse_date(text: str) -> datetime.date | None:
    for pattern, date_format in (
        (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
        (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    ):
        if re.fullmatch(pattern, text, re.ASCII):
            try:
                return datetime.datetime.strptime(text, date_format).date()
            except ValueError:
                break
    return None


def clean_record(raw: dict) -> dict:
    """Clean a raw record and add its rejection ``reasons``. Missing-value markers must already be ``None``."""
    row, reasons = {}, []
    for name, text in zip(
        WIDE_COLUMNS,
        (raw[name] for name in RAW_COLUMNS if name != "sspindicator"),
        strict=True,
    ):
        if text is None or name == "knumber":
            row[name] = text
        elif name in ("datereceived", "decisiondate"):
            row[name] = _parse_date(text.strip())
            reasons += [f"bad_date:{name}"] * (row[name] is None and text.strip() != "")
        elif name in ("thirdparty", "expeditedreview"):
            row[name] = {"Y": True, "N": False}.get(text)
        elif name in (
            "applicant",
            "contact",
            "street1",
            "street2",
            "city",
            "devicetype",
            "devicename",
        ):
            row[name] = " ".join(text.split()).upper()
        else:
            row[name] = text.strip()
    required_columns = ("knumber", "applicant", "decision", "reviewadvisecomm")
    reasons += [f"missing:{name}" for name in required_columns if row[name] is None]
    reasons += [
        f"too_long:{name}"
        for name, max_length in MAX_LENGTHS.items()
        if len(row[name] or "") > max_length
    ]
    return {**row, "reasons": sorted(reasons)}


def _nulls_last_key(values: Iterable) -> list:
    return [(value is None, value) for value in values]


def load_archive_rows(files: Iterable[dict]) -> list[dict]:
    """Return the valid, deduplicated archive records as wide rows, with the surrogate keys of an initial load."""
    return assign_surrogate_keys(
        map(clean_record, deduplicate_raw_records(parse_archive_records(files)))
    )


def assign_surrogate_keys(
    records: Iterable[dict], existing_rows: Sequence[dict] = ()
) -> list[dict]:
    """Return the valid cleaned records with applicant, contact and request ids that continue from ``existing_rows``."""
    rows = [dict(row) for row in records if not row["reasons"]]
    for id_column, columns in (
        ("applicantid", APPLICANT_COLUMNS),
        ("contactid", ("applicantid", "contact")),
    ):
        ids = {
            tuple(row[name] for name in columns): row[id_column]
            for row in existing_rows
        }
        for row in sorted(
            rows,
            key=lambda row: _nulls_last_key(
                row[name] for name in ("decisiondate", *columns)
            ),
        ):
            row[id_column] = ids.setdefault(
                tuple(row[name] for name in columns), len(ids) + 1
            )
    sort_columns = ("decisiondate", "knumber", "contactid", *REQUEST_COLUMNS)
    rows.sort(key=lambda row: _nulls_last_key(row[name] for name in sort_columns))
    return [
        {**row, "requestid": request_id}
        for request_id, row in enumerate(rows, start=len(existing_rows) + 1)
    ]


def build_staging_row(file: dict) -> tuple:
    """Return an archive's file name, status, record count and count of distinct submission numbers."""
    knumbers = [record["knumber"] for record in parse_archive_records([file])]
    status = "unreadable" if members(file["content"]) is None else "loaded"
    return file["file_name"], status, len(knumbers), len(set(knumbers) - {None})


def with_companies(rows: list[dict]) -> list[dict]:
    """Add the resolved ``uapplicantid`` and canonical ``company`` name to loaded wide rows."""
    applicants = {row["applicantid"]: row for row in rows}
    canonical_by_id = {
        key: applicants[label]
        for key, label in GRAPH.labels(list(applicants.values())).items()
    }
    return [
        {
            **row,
            "uapplicantid": canonical["applicantid"],
            "company": canonical["applicant"],
        }
        for row in rows
        for canonical in [canonical_by_id[row["applicantid"]]]
    ]
