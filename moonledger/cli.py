"""The command line: ``python -m moonledger --help``."""

from __future__ import annotations

import argparse
import dataclasses
import logging
import sys
from collections.abc import Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from moonledger.audits.archive import archive_integrity
from moonledger.catalog import discover_queries
from moonledger.plans.export import export_silver, latest_export_folders
from moonledger.plans.gold_refresh import refresh_gold
from moonledger.plans.live_update import live_lakehouse, run_live_update
from moonledger.plans.update import table_inventory, last_update_state, run_update
from moonledger.session import build_session
from moonledger.settings import Settings
from moonledger.sources.lakehouse import Lakehouse
from moonledger.streaming.episode_tables import live_timeline
from moonledger.streaming.ingest import BronzeTable
from moonledger.timeline.assembly import timeline_view


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if it was refused or its data failed a check."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30} {query.__doc__}")
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        return (
            options.run(SparkSession.getActiveSession() or build_session(), options)
            or 0
        )
    except (ValueError, LookupError, FileNotFoundError, AnalysisException) as refusal:
        print(f"{options.command} failed: {refusal}", file=sys.stderr)
        return 1


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    lakehouse = _lakehouse(spark, options)
    layers = run_update(
        options.source,
        lakehouse,
        _resolve_settings(spark, options),
        options.full_refresh,
        options.subfolder,
    )
    table_inventory(lakehouse, layers).show(truncate=False)
    print("update succeeded")


def _live(spark: SparkSession, options: argparse.Namespace) -> None:
    lakehouse = _lakehouse(spark, options)
    tables = run_live_update(
        options.source,
        lakehouse,
        _resolve_settings(spark, options),
        options.compact,
        options.subfolder,
    )
    tables["model_standings"].orderBy("games_played", ascending=False).show(
        truncate=False
    )


def _gold(spark: SparkSession, options: argparse.Namespace) -> None:
    lakehouse = _lakehouse(spark, options)
    lakehouse.attach("silver")
    gold = refresh_gold(options.silver, lakehouse, _resolve_settings(spark, options))
    table_inventory(lakehouse, {"gold": gold}).show(truncate=False)


def _status(spark: SparkSession, options: argparse.Namespace) -> int:
    state = last_update_state(_lakehouse(spark, options))
    print(f"last update: {state or 'none'}")
    return 0 if state == "succeeded" else 1


def _rejects(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(BronzeTable(_lakehouse(spark, options)).rejects(), options)


def _integrity(spark: SparkSession, options: argparse.Namespace) -> None:
    paths = archive_integrity(
        options.source,
        BronzeTable(_lakehouse(spark, options)).bundles(),
        options.strict,
    )
    _write_or_show(paths.filter("status <> 'intact'"), options)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    lakehouse = _lakehouse(spark, options)
    lakehouse.attach("silver")
    export_silver(
        spark,
        options.silver or lakehouse.schema("silver"),
        options.destination,
        options.gzip,
    )
    for name, folder in latest_export_folders(spark, options.destination).items():
        print(f"{name}: {folder}")


def _superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    lakehouse = _lakehouse(spark, options)
    folders = [*BronzeTable(lakehouse).superseded(), *lakehouse.superseded()]
    with suppress(LookupError):
        folders += live_lakehouse(lakehouse).superseded()
    for folder in folders:
        print(folder)


def _timeline(spark: SparkSession, options: argparse.Namespace) -> None:
    lakehouse = _lakehouse(spark, options)
    if options.live:
        timeline = live_timeline(live_lakehouse(lakehouse)).read("game_timeline")
    else:
        timeline = lakehouse.read("gold", "game_timeline")
    _write_or_show(
        timeline_view(timeline, options.episode, options.phase).orderBy(
            "group_order", "marker_id"
        ),
        options,
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(discover_queries()[options.name](spark, options.data), options)


def _lakehouse(spark: SparkSession, options: argparse.Namespace) -> Lakehouse:
    return Lakehouse(spark, options.lakehouse, options.prefix)


def _resolve_settings(spark: SparkSession, options: argparse.Namespace) -> Settings:
    given = {"min_games": options.min_games, "strict": options.strict}
    return dataclasses.replace(
        Settings.from_session(spark),
        **{k: v for k, v in given.items() if v is not None},
    )


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    elif options.full:
        result.show(options.rows, truncate=False, vertical=True)
    else:
        result.show(options.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument(
        "--lakehouse", required=True, help="folder of the published tables"
    )
    stored.add_argument(
        "--prefix",
        default="",
        help="put before the schema names bronze, silver and gold",
    )

    publishing = argparse.ArgumentParser(add_help=False, parents=[stored])
    publishing.add_argument(
        "--min-games",
        type=int,
        help="games needed to be eligible for ranking (default 20)",
    )
    publishing.add_argument(
        "--strict", action="store_true", default=None, help="fail on bad input"
    )

    reading = argparse.ArgumentParser(add_help=False)
    reading.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    reading.add_argument(
        "--rows", type=int, default=20, help="rows to print when there is no --output"
    )
    reading.add_argument(
        "--full", action="store_true", help="print whole texts, one field per line"
    )

    ingesting = argparse.ArgumentParser(add_help=False, parents=[publishing])
    ingesting.add_argument(
        "--source", required=True, help="landing folder of *.json files"
    )
    ingesting.add_argument(
        "--subfolder",
        action="append",
        default=[],
        help="look for new files only here (repeatable)",
    )

    parser = argparse.ArgumentParser(prog="moonledger")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the ready-made queries")

    def command(
        run, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=summary, parents=list(parents)
        )
        added.set_defaults(run=run)
        return added

    update = command(
        _update, "ingest new episode files and rebuild silver and gold", ingesting
    )
    update.add_argument(
        "--full-refresh",
        action="store_true",
        help="forget what was ingested and start again",
    )

    live = command(
        _live,
        "ingest new episode files and fold only those into the live tables",
        ingesting,
    )
    live.add_argument(
        "--compact",
        action="store_true",
        help="afterwards merge the small writes of earlier runs",
    )

    gold = command(_gold, "rebuild gold from silver tables in the catalog", publishing)
    gold.add_argument("--silver", required=True, metavar="CATALOG.SCHEMA")

    command(_status, "tell whether the last update succeeded", stored)
    command(_rejects, "list the rejected files and why", stored, reading)
    command(_superseded, "list the folders of replaced table versions", stored)

    integrity = command(
        _integrity,
        "list the files on which the landing folder and bronze disagree",
        stored,
        reading,
    )
    integrity.add_argument("--source", required=True, help="landing folder")
    integrity.add_argument(
        "--strict",
        action="store_true",
        help="fail on a changed, missing or new valid file",
    )

    export = command(
        _export, "write the silver tables as JSON Lines and verify them", stored
    )
    export.add_argument("--destination", required=True, help="folder of the export")
    export.add_argument("--gzip", action="store_true", help="compress the files")
    export.add_argument(
        "--silver",
        metavar="CATALOG.SCHEMA",
        help="default: the lakehouse's own silver tables",
    )

    timeline = command(
        _timeline, "show one game from the published timeline", stored, reading
    )
    timeline.add_argument("--episode", required=True, type=int)
    timeline.add_argument("--phase", help="such as 'Day 1'")
    timeline.add_argument(
        "--live", action="store_true", help="read the live timeline instead"
    )

    query = command(_query, "run a ready-made query", reading)
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("--data", required=True, help="folder of exported tables")
    return parser
