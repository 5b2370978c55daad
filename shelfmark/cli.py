"""Reprice catalogs and publish them to a shopping feed."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import fields
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.tiers import TIERS
from shelfmark.jobs import discover_jobs
from shelfmark.operators.planning import PlanRules
from shelfmark.plans.catalog_cycle import maintain_shared_catalog
from shelfmark.plans.catalog_history import catalog_changes, undo_catalog_change
from shelfmark.plans.daily_run import daily_repricing_run, reprice_day_by_day
from shelfmark.plans.feed_sync import mark_synced, sync_feed
from shelfmark.plans.file_jobs import apply_update_files, resume_from_log_files
from shelfmark.plans.publishing import publish_catalog
from shelfmark.plans.snapshots import import_catalog
from shelfmark.session import build_session
from shelfmark.sources.outputs import Outputs
from shelfmark.streaming.landed_files import stream_landed_files


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:<28} {inspect.getdoc(job).splitlines()[0]}")
        return
    spark = build_session(options.master)
    outputs = Outputs(spark, options.out)
    table_name = f"results/{getattr(options, 'job', options.command)}"
    result_df = outputs.write(table_name, options.start(spark, options))
    print(f"{result_df.count()} rows in {outputs.path(table_name)}")


def _build_plan_rules(options: argparse.Namespace) -> PlanRules:
    return PlanRules(
        **{field.name: getattr(options, field.name) for field in fields(PlanRules)}
    )


def _run_reprice(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return daily_repricing_run(
        spark,
        options.data,
        options.out,
        stores=options.stores,
        day=options.day,
        rules=_build_plan_rules(options),
        landing_dir=options.landing,
        last_tier=options.last_tier,
    )


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return reprice_day_by_day(
        spark,
        options.data,
        options.out,
        stores=options.stores,
        first_day=options.first_day,
        last_day=options.last_day,
        rules=_build_plan_rules(options),
        landing_dir=options.landing,
    )


def _run_maintenance(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return maintain_shared_catalog(
        spark, options.data, options.out, stores=options.stores, cycle=options.name
    )


def _run_catalog_import(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    products = import_catalog(
        spark,
        options.data,
        options.out,
        stores=options.stores,
        range_rows=options.range_rows,
    )
    return products.groupBy("store").count()


def _run_feed_sync(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.published:
        mark_synced(spark, options.data, options.out, stores=options.stores)
    return sync_feed(spark, options.data, options.out, stores=options.stores)


def _run_catalog_diff(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return catalog_changes(
        spark, options.out, options.since, options.until, stores=options.stores
    )


def _run_undo(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return undo_catalog_change(
        spark, options.out, options.since, options.until, stores=options.stores
    )


def _run_file_ingestion(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return (
        stream_landed_files(spark, options.data, options.landing, options.out)
        .groupBy("store", "run_date")
        .count()
    )


def _run_publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return publish_catalog(
        spark,
        options.data,
        options.out,
        stores=options.stores,
        start_page=options.start_page,
        end_page=options.end_page,
        pages_per_step=options.pages_per_step,
        publication=options.name,
    )


def _run_apply_files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return apply_update_files(
        spark,
        options.data,
        options.files,
        options.day,
        options.out,
        stores=options.stores,
        revise=options.revise,
    )


def _run_resume_from_logs(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    return resume_from_log_files(
        spark, options.data, options.page_logs, options.price_logs, options.out
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[options.job]
    parameters = inspect.signature(job).parameters
    if options.stores and "stores" not in parameters:
        raise SystemExit(f"{options.job} always covers all stores.")
    optional_kwargs = {
        "out_dir": options.out,
        "now": datetime.now(UTC),
        "stores": options.stores,
    }
    return job(
        spark,
        options.data,
        **{
            name: value for name, value in optional_kwargs.items() if name in parameters
        },
    )


def _build_parser() -> argparse.ArgumentParser:
    base_args = argparse.ArgumentParser(add_help=False)
    base_args.add_argument(
        "--out", required=True, help="folder for the outputs; give it again to restart"
    )
    base_args.add_argument("--master", help="Spark master, unless spark-submit sets it")
    data_args = argparse.ArgumentParser(add_help=False, parents=[base_args])
    data_args.add_argument("--data", required=True, help="folder of the input tables")
    store_args = argparse.ArgumentParser(add_help=False, parents=[data_args])
    store_args.add_argument("--stores", nargs="+", help="store codes (default: all)")

    parser = argparse.ArgumentParser(prog="shelfmark", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    defaults = PlanRules()
    plan_args = argparse.ArgumentParser(add_help=False, parents=[store_args])
    plan_args.add_argument(
        "--landing",
        help="folder of tab-separated crawl and inventory files to read instead",
    )
    plan_args.add_argument(
        "--gap-threshold",
        type=Decimal,
        default=defaults.gap_threshold,
        help="gap worth a change",
    )
    plan_args.add_argument(
        "--comparison",
        default=defaults.comparison,
        help="how gaps are compared: >, < or ==",
    )
    plan_args.add_argument(
        "--cost-ceiling", type=Decimal, help="leave dearer books alone"
    )
    plan_args.add_argument(
        "--drop-limit",
        type=Decimal,
        default=defaults.drop_limit,
        help="gap worth a price drop",
    )
    plan_args.add_argument(
        "--predicate", help="Spark SQL condition that replaces the gap rules"
    )
    plan_args.add_argument(
        "--budget", type=int, default=defaults.budget, help="updates per store and day"
    )
    plan_args.add_argument(
        "--budget-share",
        type=Fraction,
        help="lower the budget to this share of a day's rows",
    )

    reprice_cmd = commands.add_parser(
        "reprice", parents=[plan_args], help="run the daily price update"
    )
    reprice_cmd.add_argument(
        "--day",
        type=date.fromisoformat,
        help="YYYY-MM-DD (default: each store's latest)",
    )
    reprice_cmd.add_argument(
        "--last-tier", type=int, default=TIERS[-1], help="stop after this tier"
    )
    reprice_cmd.set_defaults(start=_run_reprice)

    backfill_cmd = commands.add_parser(
        "catch-up",
        parents=[plan_args],
        help="run the price update of every open day in turn",
    )
    backfill_cmd.add_argument(
        "--first-day", type=date.fromisoformat, help="read no earlier day"
    )
    backfill_cmd.add_argument(
        "--last-day", type=date.fromisoformat, help="stop after this day"
    )
    backfill_cmd.set_defaults(start=_run_backfill)

    publish_cmd = commands.add_parser(
        "publish", parents=[store_args], help="publish whole catalogs"
    )
    publish_cmd.add_argument(
        "--start-page", type=int, default=1, help="first page (default: 1)"
    )
    publish_cmd.add_argument(
        "--end-page", type=int, help="last page (default: the end of the catalog)"
    )
    publish_cmd.add_argument(
        "--pages-per-step", type=int, help="log progress after this many pages"
    )
    publish_cmd.add_argument(
        "--name",
        default="publication",
        help="the publication to continue, or a new name",
    )
    publish_cmd.set_defaults(start=_run_publish)

    maintain_cmd = commands.add_parser(
        "maintain",
        parents=[store_args],
        help="publish, reprice, edit and publish again",
    )
    maintain_cmd.add_argument(
        "--name", default="cycle", help="the cycle to continue, or a new name"
    )
    maintain_cmd.set_defaults(start=_run_maintenance)

    import_cmd = commands.add_parser(
        "import-catalog",
        parents=[store_args],
        help="refresh the stored catalog from the export",
    )
    import_cmd.add_argument(
        "--range-rows",
        type=int,
        help="products per range; a change rewrites whole ranges",
    )
    import_cmd.set_defaults(start=_run_catalog_import)

    sync_cmd = commands.add_parser(
        "sync",
        parents=[store_args],
        help="pack the feed requests for the catalog's changes",
    )
    sync_cmd.add_argument(
        "--published",
        action="store_true",
        help="stores that were never synced are in the feed already",
    )
    sync_cmd.set_defaults(start=_run_feed_sync)

    history_args = argparse.ArgumentParser(add_help=False, parents=[base_args])
    history_args.add_argument("--stores", nargs="+", help="store codes (default: all)")
    history_args.add_argument(
        "--since",
        type=int,
        required=True,
        help="the catalog's version before the change",
    )
    changes_cmd = commands.add_parser(
        "changes",
        parents=[history_args],
        help="list the fields that changed in the catalog",
    )
    changes_cmd.add_argument(
        "--until",
        type=int,
        help="its version after the change (default: the current one)",
    )
    changes_cmd.set_defaults(start=_run_catalog_diff)
    undo_cmd = commands.add_parser(
        "undo",
        parents=[history_args],
        help="take a change back and keep the later ones",
    )
    undo_cmd.add_argument(
        "--until", type=int, required=True, help="its version after the change"
    )
    undo_cmd.set_defaults(start=_run_undo)

    ingest_cmd = commands.add_parser(
        "take-files",
        parents=[data_args],
        help="update the price lists from newly landed files",
    )
    ingest_cmd.add_argument(
        "--landing",
        required=True,
        help="folder in which crawl and inventory files land",
    )
    ingest_cmd.set_defaults(start=_run_file_ingestion)

    apply_cmd = commands.add_parser(
        "apply-files",
        parents=[store_args],
        help="apply a day's update lists from files",
    )
    apply_cmd.add_argument(
        "--files", required=True, help="folder of the tab-separated update lists"
    )
    apply_cmd.add_argument(
        "--day", required=True, type=date.fromisoformat, help="YYYY-MM-DD"
    )
    apply_cmd.add_argument(
        "--refuse-changes",
        dest="revise",
        action="store_false",
        help="fail if a list has changed",
    )
    apply_cmd.set_defaults(start=_run_apply_files)

    resume_cmd = commands.add_parser(
        "resume-logs",
        parents=[data_args],
        help="finish stopped runs from their log files",
    )
    resume_cmd.add_argument(
        "--page-logs", required=True, help="folder of the publishing logs"
    )
    resume_cmd.add_argument(
        "--price-logs", required=True, help="folder of the repricing logs"
    )
    resume_cmd.set_defaults(start=_run_resume_from_logs)

    run_cmd = commands.add_parser(
        "run", parents=[store_args], help="run any job with its default settings"
    )
    run_cmd.add_argument(
        "job", choices=discover_jobs(), metavar="JOB", help="a name from 'list'"
    )
    run_cmd.set_defaults(start=_run_job)

    commands.add_parser("list", help="list the jobs")
    return parser
