"""Ingest published time series, rebuild the tables, and publish and review the reports."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from series_lake import schemas
from series_lake.functions.times import to_naive_utc
from series_lake.operators.landing_health import (
    compute_feed_freshness,
    find_incomplete_snapshots,
)
from series_lake.operators.listings import FILE_PATTERN
from series_lake.operators.manifest import reconcile_objects
from series_lake.operators.summaries import preview, summarize_series, select_top_series
from series_lake.plans.api_snapshot import snapshot_apis
from series_lake.plans.compaction import ROWS_PER_FILE, compact_table
from series_lake.plans.daily import PopulationIngestFailed, run_daily_pipeline
from series_lake.plans.housekeeping import repair_manifest, build_inventory
from series_lake.plans.lake import (
    DEFAULT_ENV,
    NATIONAL_POPULATION_FEED,
    Lake,
    get_store_address,
)
from series_lake.plans.load import OBSERVATIONS_TABLE, POPULATION_TABLE, load_code_files
from series_lake.plans.mirror import MirrorOptions, mirror_directories
from series_lake.plans.refresh import refresh_reports
from series_lake.plans.sync import sync_directories
from series_lake.queries.registry import discover_queries
from series_lake.session import build_session
from series_lake.sources.listing import list_latest_objects
from series_lake.sources.reports import BEST_YEAR_REPORT, JOINED_REPORT, read_report
from series_lake.sources.tables import read_table
from series_lake.sources.web import LiveWebClient, RecordedWeb, Web

logger = logging.getLogger(__name__)

_STORAGE_ROOTS = ("landing", "processed", "reports", "manifest")
_REPORTS = {report.name: report for report in (BEST_YEAR_REPORT, JOINED_REPORT)}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        arguments.command(SparkSession.getActiveSession() or build_session(), arguments)
    except PopulationIngestFailed as failure:
        logger.error("No reports: %s", failure)
        return 1
    return 0


def daily(spark: SparkSession, args: Arguments) -> None:
    """Run the whole daily job, from source URLs to published reports."""
    feeds = _read_feeds(spark, args)
    lake = _build_lake(args)
    web = _build_web_client(spark, args)
    day = run_daily_pipeline(
        feeds,
        lake,
        web,
        args.now,
        _build_mirror_options(args),
        args.population_feed,
        args.single_file,
    )
    _show_table(day.reports.best_year)


def mirror(spark: SparkSession, args: Arguments) -> None:
    """Land a full snapshot of every web directory."""
    feeds = _read_feeds(spark, args)
    lake = _build_lake(args)
    web = _build_web_client(spark, args)
    receipts = mirror_directories(
        feeds, args.now.date(), lake, web, _build_mirror_options(args)
    )
    _show_failures_first(receipts.drop("uploaded_keys"))


def sync(spark: SparkSession, args: Arguments) -> None:
    """Land only the new and changed files of every web directory."""
    feeds = _read_feeds(spark, args)
    lake = _build_lake(args)
    web = _build_web_client(spark, args)
    changes = sync_directories(
        feeds, args.now.date(), lake, web, _build_mirror_options(args)
    )
    _show_table(changes.groupBy("change").count())


def snapshot(spark: SparkSession, args: Arguments) -> None:
    """Land the answer of every population API."""
    feeds = _read_feeds(spark, args)
    lake = _build_lake(args)
    web = _build_web_client(spark, args)
    _show_failures_first(
        snapshot_apis(feeds, args.now.date(), lake, web).drop("document")
    )


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the tables from the newest snapshots and publish the reports."""
    run_date = args.now.date()
    reports = refresh_reports(
        spark,
        _build_lake(args),
        run_date,
        args.population_feed,
        args.single_file,
        json_lines=args.json_lines,
    )
    _show_table(reports.best_year)


def review(spark: SparkSession, args: Arguments) -> None:
    """Show the first rows of both tables, and the series with the most observations."""
    lake = _build_lake(args)
    observations = read_table(
        spark, lake.table(OBSERVATIONS_TABLE), schemas.FEED_OBSERVATIONS
    )
    population = read_table(
        spark, lake.table(POPULATION_TABLE), schemas.FEED_POPULATION
    )
    _show_table(preview(observations))
    _show_table(population.orderBy(*population.columns).limit(5))
    _show_table(select_top_series(summarize_series(observations)))


def health(spark: SparkSession, args: Arguments) -> None:
    """Show the stalest feeds, incomplete snapshots, and where store and manifest disagree."""
    lake = _build_lake(args)
    objects = build_inventory(spark, lake)
    _show_table(
        compute_feed_freshness(_read_feeds(spark, args), objects).orderBy(
            F.desc_nulls_first("days_stale")
        )
    )
    _show_table(find_incomplete_snapshots(objects).orderBy(F.desc("ingest_date")))
    _show_table(
        reconcile_objects(
            objects, lake.manifest_table(spark).read(), get_store_address(lake.env)
        )
    )


def repair(spark: SparkSession, args: Arguments) -> None:
    """Record the landed objects that the manifest lacks."""
    lake = _build_lake(args)
    _show_table(repair_manifest(build_inventory(spark, lake), lake).filter("added"))


def codes(spark: SparkSession, args: Arguments) -> None:
    """Load the newest registers and code lists into the lookup table."""
    lake = _build_lake(args)
    _show_table(load_code_files(list_latest_objects(spark, lake.landing), lake))


def compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the observation table into few files ordered by series."""
    path = _build_lake(args).table(OBSERVATIONS_TABLE)
    _show_table(
        compact_table(
            spark, path, args.rows_per_file, schemas.FEED_OBSERVATIONS
        ).orderBy("year", "file_no")
    )


def report(spark: SparkSession, args: Arguments) -> None:
    """Show a published report."""
    _show_table(
        read_report(
            spark, _build_lake(args).reports, _REPORTS[args.name], args.run_date
        )
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a data folder."""
    rows = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        rows.write.parquet(args.output)
    else:
        _show_table(rows)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="series_lake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *option_groups: Callable) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for add_options in option_groups:
            add_options(sub)
        return sub

    add(
        daily,
        _lake_options,
        _clock_option,
        _web_options,
        _mirror_options,
        _report_options,
    )
    add(mirror, _lake_options, _clock_option, _web_options, _mirror_options)
    add(sync, _lake_options, _clock_option, _web_options, _mirror_options)
    add(snapshot, _lake_options, _clock_option, _web_options)
    add(refresh, _lake_options, _clock_option, _report_options).add_argument(
        "--json-lines",
        action="store_true",
        help="population files hold one JSON value per line",
    )
    add(review, _lake_options)
    add(health, _lake_options, _feeds_option)
    add(repair, _lake_options)
    add(codes, _lake_options)
    add(compact, _lake_options).add_argument(
        "--rows-per-file", type=int, default=ROWS_PER_FILE
    )

    reader = add(report, _lake_options)
    reader.add_argument("name", choices=_REPORTS)
    reader.add_argument(
        "--run-date", type=date.fromisoformat, help="default: the latest"
    )

    runner = add(query)
    runner.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    runner.add_argument("--data-dir", required=True, help="folder of the input tables")
    runner.add_argument("--output", help="new folder for the result as Parquet")
    return parser


def _lake_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--root", required=True, help="folder or URI of the lake")
    parser.add_argument(
        "--env", default=DEFAULT_ENV, help="environment named in the manifest"
    )
    for root in _STORAGE_ROOTS:
        parser.add_argument(
            f"--{root}", help=f"keep the {root} data here instead of below --root"
        )


def _clock_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--now", type=_time, default=to_naive_utc(), help="ISO date or time of the run"
    )


def _feeds_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--feeds", required=True, help="feed list, as .csv with a header or Parquet"
    )


def _web_options(parser: argparse.ArgumentParser) -> None:
    _feeds_option(parser)
    parser.add_argument(
        "--replay", help="answer from this Parquet log instead of from the web"
    )


def _mirror_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--header", type=_header, action="append", default=[], help="'Name: value'"
    )
    parser.add_argument(
        "--pattern", default=FILE_PATTERN, help="what listed file names look like"
    )


def _report_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--population-feed", default=NATIONAL_POPULATION_FEED)
    parser.add_argument(
        "--single-file", action="store_true", help="write each report as one file"
    )


def _time(text: str) -> datetime:
    return to_naive_utc(datetime.fromisoformat(text))


def _header(text: str) -> tuple[str, str]:
    name, value = text.split(":", 1)
    return name.strip(), value.strip()


def _build_lake(args: Arguments) -> Lake:
    elsewhere = {
        root: getattr(args, root)
        for root in _STORAGE_ROOTS
        if getattr(args, root) is not None
    }
    return replace(Lake.under(args.root, args.env), **elsewhere)


def _read_feeds(spark: SparkSession, args: Arguments) -> DataFrame:
    reader = spark.read.schema(schemas.FEEDS)
    if args.feeds.endswith(".csv"):
        return reader.csv(args.feeds, header=True, enforceSchema=False)
    return reader.parquet(args.feeds)


def _build_web_client(spark: SparkSession, args: Arguments) -> Web:
    if args.replay:
        return RecordedWeb(read_table(spark, args.replay, schemas.HTTP_RESPONSES)).on(
            args.now.date()
        )
    return LiveWebClient()


def _build_mirror_options(args: Arguments) -> MirrorOptions:
    return MirrorOptions(headers=dict(args.header), pattern=args.pattern)


def _show_failures_first(receipts: DataFrame) -> None:
    _show_table(receipts.orderBy(receipts.status == "ok", "feed"))


def _show_table(rows: DataFrame) -> None:
    rows.show(truncate=60)
