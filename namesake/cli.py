"""Run a job from the command line: ``python -m namesake JOB ...``, or the same through ``spark-submit``.

A store is named by a JDBC URL, by ``export:FOLDER`` for a read-only Parquet export, or by a warehouse's folder.
"""

from __future__ import annotations

import argparse
import datetime
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.functions import struct, to_json

from namesake.functions.text import DATE_FORMATS, MISSING_MARKERS
from namesake.indexes.records import RecordIndex
from namesake.operators.matching import lookup_similar
from namesake.operators.rules import GRAPH_RULE, MATCH_THRESHOLD
from namesake.plans import (
    approvals,
    correct,
    deduplicate,
    feed,
    learn,
    link,
    load,
    migrate,
    profile,
    prune,
    published,
    refresh,
    resolve,
    staging,
)
from namesake.runtime import build_session
from namesake.sources.archives import ENCODING
from namesake.sources.database import Database
from namesake.sources.landing import SOURCE_GROUPS
from namesake.sources.stores import Export, Source
from namesake.sources.warehouse import Warehouse
from namesake.streaming.batches import Inbox
from namesake.streaming.registry import follow_feed, follow_landing
from namesake.tables import APPLICANT, FEED, FLAT_APPLICANT, REGISTRY, RESOLUTION_TABLES

_TABLES = {table.name: table for table in (*REGISTRY, *RESOLUTION_TABLES)}
_ARGUMENTS = {
    "landing": {"help": "the folder of landed archives, one subfolder per series"},
    "source": {"help": "the store to read"},
    "target": {"help": "the store to write"},
    "--group": {
        "choices": sorted(SOURCE_GROUPS),
        "default": "since_1986",
        "help": "the archives to load",
    },
    "ids": {
        "type": int,
        "nargs": "+",
        "help": "the ids of the flat applicant rows to look up",
    },
    "cut_off": {
        "type": datetime.date.fromisoformat,
        "help": "the first decision date to keep, as 1986-01-01",
    },
    "inbox": {
        "help": "the folder into which the update feed is delivered as Parquet files"
    },
    "table": {"choices": sorted(_TABLES), "help": "the table to compare"},
    "version": {
        "type": int,
        "help": "an earlier version of that table; 0 stands for no rows",
    },
    "--every": {
        "help": "how often to look for files, such as '5 minutes'; without it, stop when none is left"
    },
    "--index": {
        "help": "the warehouse with an index of the source, to read only the blocks of the ids"
    },
    "--encoding": {
        "default": ENCODING,
        "help": "the encoding of the files in the archives",
    },
    "--markers": {
        "nargs": "*",
        "default": MISSING_MARKERS,
        "help": "the texts that mean no value",
    },
    "--date-formats": {
        "nargs": "+",
        "default": DATE_FORMATS,
        "help": "the forms of dates, such as d.M.yyyy",
    },
    "--strict": {
        "action": "store_true",
        "help": "store nothing if a date is in none of these forms",
    },
    "--quarantine": {
        "help": "the warehouse for refused rows, if that is not the target"
    },
    "--threshold": {
        "type": float,
        "default": MATCH_THRESHOLD,
        "help": "the score that makes a match",
    },
    "--run": {
        "help": "a name under which a stopped run into a warehouse can be resumed"
    },
    "--legacy": {
        "action": "store_true",
        "help": "reproduce the quirks of older stored results",
    },
    "--user": {"help": "the database user"},
    "--password-file": {
        "type": Path,
        "help": "a file that holds the database password",
    },
}
_FILE_OPTIONS = "--encoding --markers --date-formats --strict"
_LOAD_OPTIONS = f"--quarantine {_FILE_OPTIONS}"

# Maps each job name to its summary, argument names and handler.
_JOBS = {
    "load": (
        "load landed archives into the applicant, contact and request tables",
        f"landing target --group {_LOAD_OPTIONS}",
        lambda args: _run_load(load.load_registry, args.group, args),
    ),
    "start": (
        "load and resolve into a warehouse, and store the indexes that make refreshes cheap",
        f"landing target --group {_LOAD_OPTIONS}",
        lambda args: _run_load(refresh.start_registry, args.group, args),
    ),
    "refresh": (
        "add last month's archives to a loaded and resolved registry, and republish its companies",
        f"landing target {_LOAD_OPTIONS}",
        lambda args: _run_load(refresh.refresh_registry, "last_month", args),
    ),
    "refresh-feed": (
        "merge the source's update feed into a warehouse, and publish its corrections and companies",
        "source target",
        lambda args: refresh.refresh_from_feed(args.source.read(FEED), args.target),
    ),
    "follow": (
        "load archives into a warehouse as they land, and keep its companies published",
        f"landing target --group --every {_FILE_OPTIONS}",
        lambda args: _run_follow(args),
    ),
    "follow-feed": (
        "merge the update feed into a warehouse as it is delivered, and keep its companies published",
        "inbox target --every",
        lambda args: follow_feed(
            Inbox(args.inbox, every=args.every), args.target
        ).awaitTermination(),
    ),
    "versions": (
        "show the version of each table of the registry in a warehouse",
        "source",
        lambda args: {
            name: args.source.version(table) for name, table in _TABLES.items()
        },
    ),
    "changes": (
        "show the rows of a warehouse table that were inserted, updated or deleted since a version",
        "source table version",
        lambda args: _print_changes(args),
    ),
    "link": (
        "write which of the target's companies each flat applicant row of the source belongs to",
        "source target --threshold",
        lambda args: link.link_flat_applicants(
            args.source, args.target, GRAPH_RULE.at(args.threshold)
        ),
    ),
    "load-approvals": (
        "load the approval archives into a table of their own, and show its columns",
        "landing target",
        lambda args: approvals.load_approvals(
            args.landing, "approvals", args.target
        ).columns,
    ),
    "prune": (
        "remove the requests decided before a date and what only they needed, and republish the companies",
        "target cut_off",
        lambda args: prune.prune_registry(args.target, args.cut_off),
    ),
    "correct": (
        "let the source's applicant rows replace those with their ids in a warehouse, and republish their companies",
        "source target",
        lambda args: correct.correct_applicants(
            args.source.read(APPLICANT), args.target
        ),
    ),
    "repair-zones": (
        "give applicants the state and country of their city and postal code, and republish their companies",
        "target --run",
        lambda args: correct.repair_zones(args.target),
    ),
    "migrate": (
        "move the source's flat applicant rows into the target's applicants and contacts",
        "source target",
        lambda args: migrate.migrate_flat_applicants(
            args.source.read(FLAT_APPLICANT), args.target
        ),
    ),
    "index": (
        "store the source's flat applicant rows by block in a warehouse, for look-up",
        "source target",
        lambda args: _update_index(args),
    ),
    "look-up": (
        "show the flat applicant rows that are similar to the given ones",
        "source ids --threshold --index",
        lambda args: _look_up(args),
    ),
    "resolve": (
        "resolve applicants into companies and publish the four result tables",
        "source target --threshold --run",
        lambda args: resolve.resolve_applicants(
            args.source, args.target, GRAPH_RULE.at(args.threshold)
        ),
    ),
    "load-and-resolve": (
        "load, then resolve what was loaded",
        "landing target --group --quarantine",
        lambda args: resolve.load_and_resolve_archives(
            args.landing, args.target, args.group, args.quarantine
        ),
    ),
    "update-companies": (
        "label the applicants that the target's labels lack",
        "source target",
        lambda args: resolve.update_resolution(
            args.source.read(APPLICANT), args.target
        ),
    ),
    "learn": (
        "train on clerks' verdicts and resolve with the model",
        "source target",
        lambda args: learn.resolve_with_model(args.source, args.target),
    ),
    "deduplicate": (
        "de-duplicate the flat applicant table by greedy leader matching",
        "source target --threshold --legacy",
        lambda args: deduplicate.deduplicate_companies(
            args.source, args.target, args.threshold, args.legacy
        ),
    ),
    "preview": (
        "show the n-gram profiles of the first applicants",
        "source",
        lambda args: [
            row.asDict()
            for row in profile.preview_profiles(profile.profile_applicants(args.source))
        ],
    ),
    "stage": (
        "copy the records of landed archives into a staging table, resumably",
        "landing target",
        lambda args: {
            "staged_archives": staging.stage_archives(args.landing, args.target)
        },
    ),
    "append-feed": (
        "append the source's update feed to the target's requests",
        "source target",
        lambda args: feed.append_feed(args.source.read(FEED), args.target),
    ),
    "merge-feed": (
        "merge the source's update feed into the target's requests",
        "source target",
        lambda args: feed.merge_feed(args.source.read(FEED), args.target),
    ),
    "copy": (
        "append the three tables to a store, holding back rows that break their constraints",
        "source target --quarantine",
        lambda args: load.copy_to_database(args.source, args.target, args.quarantine),
    ),
    "repair": (
        "write the three tables without the repeats of a doubled load",
        "source target",
        lambda args: load.repair_repeated_loads(args.source, args.target),
    ),
}


def _build_load_options(args: argparse.Namespace) -> load.LoadOptions:
    return load.LoadOptions(args.encoding, args.markers, args.date_formats, args.strict)


def _run_load(job: Callable[..., None], group: str, args: argparse.Namespace) -> None:
    job(
        args.landing,
        group,
        args.target,
        args.quarantine,
        options=_build_load_options(args),
    )


def _run_follow(args: argparse.Namespace) -> None:
    series = {*SOURCE_GROUPS[args.group], *SOURCE_GROUPS["last_month"]}
    follow_landing(
        Inbox(args.landing, every=args.every),
        args.target,
        series,
        _build_load_options(args),
    ).awaitTermination()


def _print_changes(args: argparse.Namespace) -> None:
    """Print the changed rows as JSON Lines, fetching one partition at a time."""
    table = _TABLES[args.table]
    changes = published.changes_since(args.source, table, args.version).orderBy(
        *table.key
    )
    for (line,) in changes.select(
        to_json(struct("*"), {"ignoreNullFields": "false"})
    ).toLocalIterator():
        print(line)


def _update_index(args: argparse.Namespace) -> None:
    if args.source == args.target:
        RecordIndex(args.target).catch_up()
    else:
        RecordIndex(args.target).build(args.source.read(FLAT_APPLICANT))


def _look_up(args: argparse.Namespace) -> None:
    """Print the matching rows as JSON Lines. The result can be very large, so it is fetched one partition at a time."""
    if args.index:
        matches = RecordIndex(args.index).look_up(args.ids, args.threshold)
    else:
        matches = lookup_similar(
            args.source.read(FLAT_APPLICANT), args.ids, args.threshold
        )
    for row in matches.orderBy(
        "probe_id", matches["score"].desc(), "applicantid"
    ).toLocalIterator():
        print(json.dumps(row.asDict(), ensure_ascii=False))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="namesake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (summary, arg_names, handler) in _JOBS.items():
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(call=handler)
        for arg_name in (*arg_names.split(), "--user", "--password-file"):
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def _open_store(spark: SparkSession, location: str, args: argparse.Namespace) -> Source:
    if location.startswith("jdbc:"):
        password = (
            args.password_file.read_text().rstrip("\n") if args.password_file else ""
        )
        return Database(spark, location, args.user, password)
    if location.startswith("export:"):
        return Export(spark, location.removeprefix("export:"))
    warehouse = Warehouse(spark, location)
    run_name = getattr(args, "run", None)
    return warehouse.for_run(run_name) if run_name else warehouse


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job specified by ``argv`` and print its report, if any, as JSON."""
    args = _build_parser().parse_args(argv)
    spark = spark or build_session()
    for store_arg in ("source", "target", "quarantine", "index"):
        if getattr(args, store_arg, None):
            setattr(args, store_arg, _open_store(spark, getattr(args, store_arg), args))
    report = args.call(args)
    if report is not None:
        print(json.dumps(report, ensure_ascii=False, indent=2))
