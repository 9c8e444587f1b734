"""Command-line interface. A scheduler calls ``daily`` once per delivery and alerts on its exit code."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from touchline.plans.daily import DailyBuild
from touchline.plans.delivery_profiles import profile_folder
from touchline.plans.run_log import attempt_log, row_count_audit, rule_results, run_log
from touchline.plans.steps import RetryPolicy
from touchline.plans.warehouse import Warehouse
from touchline.quality.rules import read_rules, with_baselines
from touchline.quality.standard import standard_rules
from touchline.queries.assertions import query_assertions
from touchline.queries.catalog import all_queries
from touchline.schemas import TABLE_SCHEMAS
from touchline.session import SETTINGS_CONFIG_KEY, build_session, get_session_settings
from touchline.sources.files import HadoopFileSystem
from touchline.sources.landing import Delivery
from touchline.streaming.contracts import (
    ContractHistoryStream,
    ContractLinkStream,
    ConversionStagingStream,
)
from touchline.streaming.deliveries import DeliveryIngestionStream
from touchline.streaming.leads import (
    LeadSessionStream,
    LeadMergeStream,
    MonthlyVolumeStream,
)

_AUDIT_TABLES = {
    "runs": run_log,
    "attempts": attempt_log,
    "rules": rule_results,
    "row-counts": row_count_audit,
}
_STREAMS = {
    "delivery-loads": DeliveryIngestionStream,
    "staged-conversions": ConversionStagingStream,
    "merged-leads": LeadMergeStream,
    "monthly-volume": MonthlyVolumeStream,
    "lead-sessions": LeadSessionStream,
    "contract-links": ContractLinkStream,
    "contract-history": ContractHistoryStream,
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    return options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="touchline", description="Lead attribution and data quality on Spark."
    )
    parser.add_argument(
        "--settings", metavar="FILE", help="JSON with settings, such as window_days"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result as Parquet instead of showing it",
    )
    output_args.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="how many rows to show"
    )
    root_args = argparse.ArgumentParser(add_help=False)
    root_args.add_argument(
        "--root",
        required=True,
        help="the folder in which the job keeps its tables and state",
    )

    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=_cmd_list
    )

    run = subparsers.add_parser(
        "run", parents=[output_args], help="run a query over a folder of Parquet tables"
    )
    run.add_argument("query", choices=all_queries(), metavar="QUERY")
    run.add_argument("--data", required=True, help="the folder of the input tables")
    run.add_argument("--output-dir", help="where a job keeps the tables that it stores")
    run.set_defaults(command=_cmd_run, error=run.error)

    daily = subparsers.add_parser(
        "daily", parents=[root_args], help="run one delivery from its CSV files"
    )
    daily.add_argument(
        "folder", help="the delivery's folder, with leads.csv and conversions.csv"
    )
    daily.add_argument("--delivery-id", type=int, required=True)
    daily.add_argument(
        "--arrived-at",
        type=_parse_utc_time,
        help="ISO time, UTC without an offset; default: its first run",
    )
    daily.add_argument(
        "--rules",
        metavar="PARQUET",
        help="a quality_rules table; default: the standard rules",
    )
    daily.add_argument(
        "--retry-wait", type=float, default=RetryPolicy.wait_seconds, metavar="SECONDS"
    )
    daily.add_argument(
        "--hold",
        action="store_true",
        help="stop before publication; run again to publish",
    )
    daily.add_argument(
        "--baseline",
        type=_parse_baseline,
        action="append",
        default=[],
        metavar="RULE=COUNT",
        help="failures that only warn",
    )
    daily.set_defaults(command=_cmd_daily)

    profile = subparsers.add_parser(
        "profile", parents=[output_args], help="profile a delivery from its CSV files"
    )
    profile.add_argument("folder", help="the delivery's folder")
    profile.set_defaults(command=_cmd_profile)

    stream = subparsers.add_parser(
        "stream",
        parents=[root_args, output_args],
        help="keep a table current from an inbox",
    )
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--inbox",
        required=True,
        help="the landing folder, or a folder with one subfolder per table",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '1 minute'; default: catch up once",
    )
    stream.set_defaults(command=_cmd_stream)

    sql = subparsers.add_parser(
        "sql", parents=[root_args, output_args], help="query staging, history and marts"
    )
    sql.add_argument("statement")
    sql.set_defaults(command=_cmd_sql)

    audit = subparsers.add_parser(
        "audit", parents=[root_args, output_args], help="show what the daily runs found"
    )
    audit.add_argument("table", choices=_AUDIT_TABLES)
    audit.set_defaults(command=_cmd_audit)

    unused = subparsers.add_parser(
        "unused", parents=[root_args], help="list the mart folders that may be deleted"
    )
    unused.add_argument(
        "--keep",
        type=int,
        default=1,
        metavar="RELEASES",
        help="how many to keep before the live one",
    )
    unused.set_defaults(command=_cmd_unused)
    return parser


def _cmd_list(options: argparse.Namespace) -> int:
    print(
        "\n".join(
            f"{name:33}{inspect.getdoc(query).splitlines()[0]}"
            for name, query in all_queries().items()
        )
    )
    return 0


def _cmd_run(options: argparse.Namespace) -> int:
    query = all_queries()[options.query]
    query_kwargs = {"output_dir": options.output_dir} if options.output_dir else {}
    if query_kwargs and "output_dir" not in inspect.signature(query).parameters:
        options.error(f"{options.query} stores nothing; use --save to keep its result")
    return _output_result(
        query(_get_spark_session(options), options.data, **query_kwargs), options
    )


def _cmd_daily(options: argparse.Namespace) -> int:
    spark = _get_spark_session(options)
    settings = get_session_settings(spark)
    if options.rules:
        rules = read_rules(
            spark.read.schema(TABLE_SCHEMAS["quality_rules"]).parquet(options.rules)
        )
    else:
        rules = standard_rules(settings)
    rules = with_baselines(rules, dict(options.baseline))
    retry_policy = RetryPolicy(wait_seconds=options.retry_wait)
    build = DailyBuild(
        spark,
        options.root,
        rules,
        settings,
        retry_policy,
        own_assertions=query_assertions(),
    )
    arrived_at = options.arrived_at or datetime.now(timezone.utc).replace(tzinfo=None)
    outcome = build.run(
        Delivery(arrived_at, options.delivery_id, options.folder), hold=options.hold
    )
    print(
        f"stopped at {outcome.stopped_at}: {outcome.reason}"
        if outcome.stopped_at
        else "passed all checks"
    )
    return 1 if outcome.stopped_at else 0


def _cmd_profile(options: argparse.Namespace) -> int:
    profile_df, skipped_df = profile_folder(_get_spark_session(options), options.folder)
    for row in skipped_df.toLocalIterator():
        print(
            f"skipped {row.records} records of {row.file}: {row.problem}",
            file=sys.stderr,
        )
    return _output_result(profile_df, options)


def _cmd_stream(options: argparse.Namespace) -> int:
    spark = _get_spark_session(options)
    job = _STREAMS[options.job](
        spark, options.inbox, options.root, get_session_settings(spark)
    )
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()
    result_df = job.result()
    return 0 if result_df is None else _output_result(result_df, options)


def _cmd_sql(options: argparse.Namespace) -> int:
    try:
        result_df = Warehouse(_get_spark_session(options), options.root).query(
            options.statement
        )
    except (AnalysisException, LookupError, ValueError) as error:
        print(error, file=sys.stderr)
        return 2
    return _output_result(result_df, options)


def _cmd_audit(options: argparse.Namespace) -> int:
    return _output_result(
        _AUDIT_TABLES[options.table](
            DailyBuild(_get_spark_session(options), options.root, rules=[])
        ),
        options,
    )


def _cmd_unused(options: argparse.Namespace) -> int:
    for folder in DailyBuild(
        _get_spark_session(options), options.root, rules=[]
    ).unused_marts(options.keep):
        print(folder)
    return 0


def _get_spark_session(options: argparse.Namespace) -> SparkSession:
    spark = build_session()
    if options.settings:
        spark.conf.set(
            SETTINGS_CONFIG_KEY,
            HadoopFileSystem(spark, options.settings).read_text(options.settings),
        )
    return spark


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> int:
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.show, truncate=60)
    return 0


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _parse_baseline(text: str) -> tuple[int, int]:
    rule_id, count = text.split("=")
    return int(rule_id), int(count)
