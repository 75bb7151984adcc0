"""Access to the order system's tables."""

from pyspark.sql import DataFrame, SparkSession

from spendmart.sources.schemas import SOURCE_SCHEMAS
from spendmart.storage.files import Folder


def _source_table_property(name: str) -> property:
    return property(lambda sources: sources.table(name), doc=f"The rows of ``{name}``.")


class Sources:
    """Reader for a directory that stores each table as ``<name>.parquet``, either a single file or a directory."""

    suppliers = _source_table_property("src_suppliers")
    products = _source_table_property("src_products")
    customers = _source_table_property("src_customers")
    employees = _source_table_property("src_employees")
    shippers = _source_table_property("src_shippers")
    orders = _source_table_property("src_orders")
    order_details = _source_table_property("src_order_details")

    supplier_changes = _source_table_property("src_supplier_changes")
    product_changes = _source_table_property("src_product_changes")
    customer_changes = _source_table_property("src_customer_changes")
    employee_changes = _source_table_property("src_employee_changes")
    shipper_changes = _source_table_property("src_shipper_changes")
    order_changes = _source_table_property("src_order_changes")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return a source table. Its file listing is cached so that all steps of a job read the same files."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def stamp(self, name: str) -> str:
        """Return a fingerprint that changes only when the table's files change."""
        return Folder(self.spark, self.folder).stamp(self.table(name).inputFiles())

    def refresh(self) -> None:
        """Invalidate the cached file listings."""
        self._opened.clear()

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream: existing files first, then new files as they arrive."""
        reader = self.spark.readStream.schema(SOURCE_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The braces make the path a glob, which is the only way to have the file source accept a single file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def _open(self, name: str) -> DataFrame:
        return self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
