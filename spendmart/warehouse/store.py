"""Access to a warehouse, stored as a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from spendmart.storage.scratch import new_scratch_path
from spendmart.storage.table import Table, TableSpec
from spendmart.warehouse.schema import STAR_TABLES


class Warehouse:
    """The star schema tables and auxiliary load tables, stored under one directory on a shared file system."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse that lasts for the lifetime of the Spark application."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, spec: TableSpec) -> Table:
        """Open a table for writing, creating it with its declared schema if it doesn't exist."""
        return Table(self.spark, self.folder, spec).create_if_absent()

    def holds(self, spec: TableSpec) -> bool:
        """Return whether rows have ever been written to the table."""
        return not Table(self.spark, self.folder, spec).is_blank

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table's current snapshot. Later writes don't affect the returned DataFrame."""
        return Table(self.spark, self.folder, spec).read()

    def register_views(self) -> None:
        """Register each star schema table as a temporary view of the same name for ``spark.sql``."""
        for spec in reversed(STAR_TABLES):
            self.read(spec).createOrReplaceTempView(spec.name)
