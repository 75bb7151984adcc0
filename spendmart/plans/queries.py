"""Entry points that run each job end to end on a source folder, in a temporary warehouse, and return the results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendmart.functions.dates import day_literal
from spendmart.operators.frames import union_all
from spendmart.quality.star_checks import (
    compute_table_totals,
    compute_yearly_control_totals,
)
from spendmart.session import run_concurrently
from spendmart.sources.sizing import sized_entry_point
from spendmart.sources.tables import Sources
from spendmart.storage.scratch import new_scratch_path
from spendmart.warehouse.build import build_temporary_warehouse, build_warehouse
from spendmart.warehouse.queries import BATCH_CUTOFFS
from spendmart.warehouse.star import Period, StoredStarSchema
from spendmart.warehouse.store import Warehouse

REPORTED_PERIODS = (
    Period(date(2022, 11, 15), date(2023, 2, 14)),
    Period(date(2024, 1, 1), date(2024, 12, 31)),
)


@sized_entry_point
def build_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse, rerun the build to simulate the next nightly load, and summarize its seven tables."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    build_warehouse(sources, warehouse)
    build_warehouse(sources, warehouse)
    return compute_table_totals(StoredStarSchema(warehouse))


@sized_entry_point
def resume_star_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interrupt a build halfway through the fact load, resume it, and return yearly control totals."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    build_warehouse(sources, warehouse, instalments=2, stop_after=1)
    build_warehouse(sources, warehouse)
    return compute_yearly_control_totals(StoredStarSchema(warehouse))
