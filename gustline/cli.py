"""Command-line interface for running jobs with ``python -m gustline`` or ``spark-submit``."""

import argparse
import datetime
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gustline.operators.cleaning import CleaningRules
from gustline.operators.outliers import DeviationTest, QuartileTest
from gustline.plans.loads import (
    LoadOptions,
    LoadReport,
    load_feed,
    load_files,
    load_snapshots,
)
from gustline.plans.restatement import restate
from gustline.queries.catalog import QUERIES
from gustline.schema import (
    ANOMALY_SIGMAS,
    DEFAULT_GROUPS,
    DEFAULT_LIMITS,
    WINDOW_DAYS,
    Bounds,
    Limits,
)
from gustline.session import build_session
from gustline.sources.dataset import TABLE_SCHEMAS
from gustline.sources.store import Store
from gustline.streaming.days import DayFinalizationJob, RunningSummaryJob
from gustline.streaming.job import StreamJob, read_feed
from gustline.streaming.readings import DeduplicationJob, CleaningJob, UpsertJob
from gustline.streaming.snapshots import SnapshotIngestJob
from gustline.streaming.status import TurbineStatusJob

_OUTLIER_TESTS = {"std": DeviationTest(), "iqr": QuartileTest()}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. By default, parse ``sys.argv`` and build a Spark session."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gustline").setLevel(logging.INFO)
    args.run(spark or build_session(), args)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV exports: one day with anomaly detection or, if --date is omitted, all days without it."""
    store = Store.open(spark, args.store)
    _emit_report(
        load_files(
            store,
            args.paths,
            _build_turbine_groups(spark, args),
            args.date,
            args.group_name,
            _build_load_options(args),
        ),
        args,
    )


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load folders of cumulative daily snapshots, as if in date order."""
    _emit_report(
        load_snapshots(
            Store.open(spark, args.store),
            args.paths,
            _build_turbine_groups(spark, args),
            _build_load_options(args),
        ),
        args,
    )


def _run_load_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load typed readings from Parquet."""
    _emit_report(
        load_feed(
            Store.open(spark, args.store),
            spark.read.parquet(*args.paths),
            _build_load_options(args),
        ),
        args,
    )


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load daily snapshots as they land."""
    job = SnapshotIngestJob(
        Store.open(spark, args.store),
        args.state,
        args.path,
        _build_turbine_groups(spark, args),
        _build_load_options(args),
    )
    _execute_streaming_job(job, job.watch(), args)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job on the live feed, a folder that Parquet files are added to."""
    options = _build_load_options(args)
    match args.job:
        case "dedup":
            job = DeduplicationJob(spark, args.state)
        case "clean":
            job = CleaningJob(spark, args.state, options.rules)
        case "upsert":
            job = UpsertJob(
                Store.open(spark, args.store or args.state),
                args.state,
                options.rules.limits,
            )
        case "summaries":
            job = RunningSummaryJob(spark, args.state)
        case "anomalies":
            job = DayFinalizationJob(spark, args.state, options)
        case "status":
            empty_df = spark.range(0).toDF("turbine_id")
            job = TurbineStatusJob(
                spark,
                args.state,
                spark.read.parquet(args.turbines) if args.turbines else empty_df,
            )
    _execute_streaming_job(job, read_feed(spark, args.path), args)


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a store into a new folder, with all corrections applied."""
    store = Store.open(spark, args.store)
    store.compact_into(
        args.into, store.readings.corrected_dates() if args.corrected_only else None
    )


def _run_restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a restated copy of a store, with corrected exports applied and summaries and anomalies recomputed."""
    restate(
        Store.open(spark, args.store),
        args.paths,
        _build_turbine_groups(spark, args),
        args.into,
        _build_load_options(args),
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query over a folder of input tables."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _execute_streaming_job(
    job: StreamJob, stream: DataFrame, args: argparse.Namespace
) -> None:
    if args.every:
        job.writer(stream).trigger(processingTime=args.every).start().awaitTermination()
    else:
        job.catch_up(stream)


def _build_turbine_groups(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.groups:
        return spark.read.parquet(args.groups)
    ranges = [(group_id, *id_range) for group_id, id_range in DEFAULT_GROUPS.items()]
    return spark.createDataFrame(ranges, TABLE_SCHEMAS["turbine_groups"])


def _build_load_options(args: argparse.Namespace) -> LoadOptions:
    rules = CleaningRules(args.limits, outlier_test=_OUTLIER_TESTS[args.outliers])
    overrides = {
        name: value
        for name, value in vars(args).items()
        if name in ("update_existing", "time_format")
    }
    return LoadOptions(
        args.window_days,
        args.sigmas,
        rules,
        audit=bool(vars(args).get("audit")),
        **overrides,
    )


def _emit_report(report: LoadReport, args: argparse.Namespace) -> None:
    if report.audit is not None:
        report.audit.write.parquet(args.audit)
    print(
        json.dumps(
            {
                name: vars(counts)
                for name, counts in vars(report).items()
                if name != "audit"
            }
        )
    )


def _parse_window_days(text: str) -> int | None:
    if text == "all":
        return None
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("expected a number of days from 1, or 'all'")
    return int(text)


def _parse_limits(text: str) -> Limits:
    try:
        return {sensor: Bounds(**bounds) for sensor, bounds in json.loads(text).items()}
    except (ValueError, TypeError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            'expected JSON such as {"wind_speed": {"min": 0, "max": 40}}'
        ) from error


def _build_parser() -> argparse.ArgumentParser:
    rule_args, csv_args, load_args, stream_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    rule_args.add_argument(
        "--window-days",
        type=_parse_window_days,
        default=WINDOW_DAYS,
        help="days of history, or 'all'",
    )
    rule_args.add_argument(
        "--sigmas",
        type=float,
        default=ANOMALY_SIGMAS,
        help="deviations that make an anomaly",
    )
    rule_args.add_argument(
        "--limits",
        type=_parse_limits,
        default=DEFAULT_LIMITS,
        help="JSON that replaces the limits",
    )
    rule_args.add_argument(
        "--outliers",
        choices=_OUTLIER_TESTS,
        default="std",
        help="test for single readings",
    )
    csv_args.add_argument(
        "--groups",
        help="Parquet table of group_id, min_id, max_id (default: 3 groups of 5)",
    )
    csv_args.add_argument(
        "--time-format", help="Spark pattern such as 'MM/dd/yyyy HH:mm' (default: ISO)"
    )
    load_args.add_argument("paths", nargs="+", help="files or folders to load")
    load_args.add_argument(
        "--store", required=True, help="folder of the tables to write"
    )
    load_args.add_argument(
        "--update-existing",
        action="store_true",
        help="let new readings replace stored ones",
    )
    stream_args.add_argument("path", help="folder to watch")
    stream_args.add_argument(
        "--state", required=True, help="folder for the job's checkpoint and own tables"
    )
    stream_args.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    parser = argparse.ArgumentParser(
        prog="gustline", description="Jobs for wind-turbine telemetry."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    ingest_parser = add_command("ingest", _run_ingest, load_args, csv_args, rule_args)
    ingest_parser.add_argument(
        "--date",
        type=datetime.date.fromisoformat,
        help="the day to load, as YYYY-MM-DD",
    )
    ingest_parser.add_argument(
        "--group-name", help="data_group_N, if the file names do not say it"
    )
    for file_load_parser in (
        ingest_parser,
        add_command("backfill", _run_backfill, load_args, csv_args, rule_args),
    ):
        file_load_parser.add_argument(
            "--audit", help="new folder for a table of what became of each file"
        )
    add_command("load-feed", _run_load_feed, load_args, rule_args)
    watch_parser = add_command("watch", _run_watch, stream_args, csv_args, rule_args)
    watch_parser.add_argument(
        "--store", required=True, help="folder of the tables to write"
    )
    stream_parser = add_command("stream", _run_stream, stream_args, rule_args)
    stream_parser.add_argument(
        "job", choices=("dedup", "clean", "upsert", "summaries", "anomalies", "status")
    )
    stream_parser.add_argument(
        "--store", help="for upsert: folder of the tables to write (default: --state)"
    )
    stream_parser.add_argument(
        "--turbines",
        help="for status: Parquet table of the turbine_id values to expect",
    )
    compact_parser = add_command("compact", _run_compact)
    compact_parser.add_argument("store", help="folder of the tables to copy")
    compact_parser.add_argument("into", help="folder for the copy")
    compact_parser.add_argument(
        "--corrected-only",
        action="store_true",
        help="copy only the dates that have corrections",
    )
    restate_parser = add_command("restate", _run_restate, csv_args, rule_args)
    restate_parser.add_argument(
        "paths", nargs="+", help="corrected exports, or folders of them"
    )
    restate_parser.add_argument(
        "--store",
        required=True,
        help="folder of the tables to repair, which stay as they are",
    )
    restate_parser.add_argument(
        "--into", required=True, help="folder for the repaired tables"
    )
    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    query_parser.add_argument("data_dir", help="folder of the input tables")
    query_parser.add_argument(
        "--output",
        help="new folder to write the result to (default: show its first rows)",
    )
    return parser
