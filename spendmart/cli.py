"""Command-line interface: ``python -m spendmart COMMAND``. Paths may be on any file system that Spark can access."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from spendmart.catalog import QUERIES
from spendmart.plans import audit, publish
from spendmart.plans.maintenance import compact_warehouse, find_unused_paths
from spendmart.plans.refresh import refresh_warehouse
from spendmart.quality.star_checks import compute_table_totals
from spendmart.session import apply_job_defaults, create_session
from spendmart.sources.sizing import configure_task_sizing
from spendmart.sources.staging import StagedSources, profile_sources, stage_extracts
from spendmart.sources.tables import Sources
from spendmart.storage.table import Table
from spendmart.streaming.jobs import STREAM_JOBS
from spendmart.warehouse.build import build_warehouse
from spendmart.warehouse.dimensions import insert_missing_rows
from spendmart.warehouse.history import load_histories
from spendmart.warehouse.incremental import load_batch
from spendmart.warehouse.schema import FACT_ORDER_LINES
from spendmart.warehouse.star import Period, StoredStarSchema
from spendmart.warehouse.store import Warehouse
from spendmart.warehouse.versioned_fact import tie_lines_to_versions

_FOLDER_OPTION_HELP = {
    "extracts": "folder with one subfolder of CSV files per source table",
    "staging": "folder for the staging tables",
    "source": "folder with the source tables as <name>.parquet",
    "warehouse": "folder of the warehouse",
    "output": "folder to publish to",
    "folder": "a warehouse, staging or output folder",
}
_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    spark = spark or create_session()
    apply_job_defaults(spark)
    return options.run(spark, options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spendmart", description="Procurement and vendor-spend analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *folder_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in folder_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_FOLDER_OPTION_HELP[option]
            )
        if "source" in folder_options and name not in ("stream", "query"):
            subparser.add_argument(
                "--staged",
                action="store_true",
                help="the source is a folder that 'stage' wrote",
            )
        return subparser

    add_command("stage", _run_stage, "extracts", "staging")

    build_parser = add_command("build", _run_build, "source", "warehouse")
    build_parser.add_argument(
        "--instalments",
        type=int,
        default=1,
        help="load the fact in this many restartable parts",
    )
    build_parser.add_argument(
        "--stop-after",
        type=int,
        help="stop after this many parts; the next build goes on from there",
    )

    batch_parser = add_command("load-batch", _run_load_batch, "source", "warehouse")
    batch_parser.add_argument(
        "--received-before",
        type=datetime.fromisoformat,
        help="leave later rows for the next batch",
    )

    for name, handler in (("refresh", _run_refresh), ("history", _run_history)):
        merge_parser = add_command(name, handler, "source", "warehouse")
        merge_parser.add_argument(
            "--cutoff",
            type=datetime.fromisoformat,
            help="leave rows from then on for the next run",
        )

    stream_parser = add_command("stream", _run_stream, "source", "warehouse")
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--every",
        help="keep running and look for files this often, such as '5 minutes'",
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="take at most this many files in one batch"
    )

    check_parser = add_command("check", _run_check, "source", "warehouse", "output")
    check_parser.add_argument(
        "--fail-on",
        nargs="+",
        default=[],
        metavar="CHECK",
        help="exit with 1 if these have findings",
    )

    for publish_parser in (
        add_command("report", _run_report, "warehouse", "output"),
        add_command("dashboard", _run_dashboard, "source", "warehouse", "output"),
        add_command("export", _run_export, "warehouse", "output"),
    ):
        publish_parser.add_argument(
            "--first-day",
            type=date.fromisoformat,
            help="take only lines ordered from this day on",
        )
        publish_parser.add_argument(
            "--last-day",
            type=date.fromisoformat,
            help="take only lines ordered through this day",
        )

    add_command("history-report", _run_history_report, "warehouse", "output")
    add_command("sql", _run_sql, "warehouse").add_argument("statement")

    query_parser = add_command("query", _run_query, "source")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    query_parser.add_argument(
        "--output",
        help="publish the whole result here instead of showing its first rows",
    )

    add_command("compact", _run_compact, "warehouse")
    add_command("unused", _run_unused, "folder")
    return parser


def _run_stage(spark: SparkSession, options: Namespace) -> None:
    """Load CSV extracts into typed staging tables and profile them."""
    staged = stage_extracts(spark, options.extracts, options.staging)
    _show_rows(profile_sources(staged))
    for name in staged.names():
        print(f"{name}: {staged.rejected(name).count()} records set aside")


def _run_build(spark: SparkSession, options: Namespace) -> None:
    """Load the dimension and fact tables, or resume an interrupted build."""
    sources, warehouse = _open_sources_and_warehouse(spark, options)
    if build_warehouse(sources, warehouse, options.instalments, options.stop_after):
        _show_rows(compute_table_totals(StoredStarSchema(warehouse)))
    else:
        print("The build is not finished. Run it again to go on.")


def _run_load_batch(spark: SparkSession, options: Namespace) -> None:
    """Insert missing dimension rows and append the order lines received since the last batch."""
    sources, warehouse = _open_sources_and_warehouse(spark, options)
    insert_missing_rows(sources, warehouse)
    load_batch(sources, warehouse, options.received_before)


def _run_refresh(spark: SparkSession, options: Namespace) -> None:
    """Merge new changes into the star schema, including new orders and order lines unless another job loads them."""
    _show_rows(
        refresh_warehouse(*_open_sources_and_warehouse(spark, options), options.cutoff)
        .groupBy("action")
        .count()
    )


def _run_history(spark: SparkSession, options: Namespace) -> None:
    """Merge the change logs into the SCD Type 2 supplier and product tables, and link fact rows to their versions."""
    sources, warehouse = _open_sources_and_warehouse(spark, options)
    load_histories(sources, warehouse, options.cutoff)
    if warehouse.holds(FACT_ORDER_LINES):
        tie_lines_to_versions(sources, warehouse)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the files that have landed since its last run."""
    job = STREAM_JOBS[options.job](
        Sources(spark, options.source), Warehouse(spark, options.warehouse)
    )
    job.start(options.every, options.files_per_batch).awaitTermination()


def _run_check(spark: SparkSession, options: Namespace) -> int:
    """Run data quality checks on a source and the warehouse built from it, and publish the results."""
    checks = audit.publish_checks(
        *_open_sources_and_warehouse(spark, options), options.output
    )
    finding_counts = dict(audit.count_findings(checks).collect())
    for name, count in finding_counts.items():
        print(f"{name}: {count} findings")
    if unknown_checks := set(options.fail_on) - set(finding_counts):
        raise SystemExit(
            f"There is no check named {', '.join(sorted(unknown_checks))}."
        )
    return int(any(finding_counts[name] for name in options.fail_on))


def _run_report(spark: SparkSession, options: Namespace) -> None:
    """Publish the seven standard reports."""
    reports = publish.publish_reports(
        Warehouse(spark, options.warehouse), options.output, _parse_period(options)
    )
    _show_rows(publish.control_totals(reports))
    _show_locations(reports)


def _run_dashboard(spark: SparkSession, options: Namespace) -> None:
    """Publish the datasets for the five dashboard pages."""
    pages = publish.publish_dashboard(
        *_open_sources_and_warehouse(spark, options),
        options.output,
        _parse_period(options),
    )
    _show_rows(publish.page_headlines(pages))
    _show_locations(pages)


def _run_export(spark: SparkSession, options: Namespace) -> None:
    """Publish the fact table and its dimension attributes as one denormalized table."""
    _show_locations(
        [
            publish.publish_flat_lines(
                Warehouse(spark, options.warehouse),
                options.output,
                _parse_period(options),
            )
        ]
    )


def _run_history_report(spark: SparkSession, options: Namespace) -> None:
    """Publish the price change and point-in-time spend reports from the dimension history."""
    _show_locations(
        publish.publish_history_reports(
            Warehouse(spark, options.warehouse), options.output
        )
    )


def _run_sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL statement against the star schema and show the first rows."""
    Warehouse(spark, options.warehouse).register_views()
    _show_rows(spark.sql(options.statement))


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query directly against a source directory."""
    result_df = QUERIES[options.name](spark, options.source)
    if options.output:
        _show_locations([publish.publish(result_df, options.output, options.name)])
    else:
        _show_rows(result_df)


def _run_compact(spark: SparkSession, options: Namespace) -> None:
    """Compact tables that batch loads and merges have fragmented across many directories."""
    compact_warehouse(Warehouse(spark, options.warehouse))


def _run_unused(spark: SparkSession, options: Namespace) -> None:
    """List unused paths from earlier table versions, which are safe to delete while no job is running."""
    for path in find_unused_paths(spark, options.folder):
        print(path)


def _open_sources_and_warehouse(
    spark: SparkSession, options: Namespace
) -> tuple[Sources, Warehouse]:
    configure_task_sizing(spark, options.source)
    sources = (StagedSources if options.staged else Sources)(spark, options.source)
    return sources, Warehouse(spark, options.warehouse)


def _parse_period(options: Namespace) -> Period | None:
    if options.first_day or options.last_day:
        return Period(options.first_day or date.min, options.last_day or date.max)
    return None


def _show_rows(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _show_locations(tables: Sequence[Table]) -> None:
    for table in tables:
        print(f"{table.spec.name}:", *table.data_paths())
