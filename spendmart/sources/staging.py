"""Lossless ingestion of the order system's CSV extracts into typed staging tables, and source data profiling."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendmart.operators.frames import union_all
from spendmart.session import run_concurrently
from spendmart.sources.schemas import (
    CHANGE_LOG_SCHEMAS,
    EXTRACT_SCHEMAS,
    SOURCE_SCHEMAS,
)
from spendmart.sources.tables import Sources
from spendmart.storage.files import Folder
from spendmart.storage.table import Table, TableSpec

# RFC 4180 with a header and LF line endings. An empty field is null, and an empty string is written as "".
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Each file is read by a single task, and a table is several times larger in CSV than in Parquet.
MAX_RECORDS_PER_FILE = 250_000

_RAW_RECORD_COLUMN = "raw_record"


class StagedSources(Sources):
    """Source tables backed by the accepted records in a staging directory, used as input for a warehouse build."""

    def names(self) -> list[str]:
        """Return the names of the staged tables."""
        return list(filter(Folder(self.spark, self.folder).holds, SOURCE_SCHEMAS))

    def rejected(self, name: str) -> DataFrame:
        """Return the raw text and source file of each record in an extract that failed schema validation."""
        return (
            self._staged(name)
            .filter("status = 'rejected'")
            .select("source_file", _RAW_RECORD_COLUMN)
        )

    def _open(self, name: str) -> DataFrame:
        return (
            self._staged(name)
            .filter("status = 'accepted'")
            .drop("status", "source_file", _RAW_RECORD_COLUMN)
        )

    def _staged(self, name: str) -> DataFrame:
        return Table(self.spark, self.folder, _staging_table_spec(name)).read()


def write_extract(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` to a new directory as CSV files that round-trip through :func:`stage_extracts`."""
    writer = df.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    writer.options(
        **CSV_DIALECT, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    ).csv(output_dir)


def stage_extracts(
    spark: SparkSession, extracts_dir: str, staging_dir: str
) -> StagedSources:
    """Load the CSV files in each ``<extracts_dir>/<table>/`` into a staging table. Change logs are optional.

    Files are parsed once: accepted and rejected records go to separate partitions of the same write. Fields may
    contain newlines, so files are not splittable and a large extract should be delivered as many files.
    """

    def stage_table(name: str) -> None:
        records = _read_extract(
            spark, f"{extracts_dir}/{name}", StructType.fromDDL(SOURCE_SCHEMAS[name])
        )
        Table(spark, staging_dir, _staging_table_spec(name)).replace(records)

    change_logs = filter(Folder(spark, extracts_dir).holds, CHANGE_LOG_SCHEMAS)
    run_concurrently(
        spark,
        *(partial(stage_table, name) for name in [*EXTRACT_SCHEMAS, *change_logs]),
    )
    return StagedSources(spark, staging_dir)


def profile_sources(sources: Sources) -> DataFrame:
    """Return row, null and exact distinct counts for each extract column, plus total length for string columns."""
    return union_all(
        _profile_table(name, sources.table(name)) for name in EXTRACT_SCHEMAS
    )


def _staging_table_spec(name: str) -> TableSpec:
    schema_ddl = f"{SOURCE_SCHEMAS[name]}, source_file string, {_RAW_RECORD_COLUMN} string, status string"
    return TableSpec(name, schema_ddl, partition_by=["status"])


def _read_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    # Spark reads both an empty field and "" as null unless nullValue is set to something else.
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=True, enforceSchema=False, nullValue=uuid.uuid4().hex
    )
    records = reader.csv(
        path,
        StructType(list(schema)).add(_RAW_RECORD_COLUMN, "string"),
        columnNameOfCorruptRecord=_RAW_RECORD_COLUMN,
    )
    violates_not_null = F.expr(
        " OR ".join(f"{field.name} IS NULL" for field in schema if not field.nullable)
    )
    return (
        records.withColumn(
            _RAW_RECORD_COLUMN,
            F.coalesce(
                _RAW_RECORD_COLUMN,
                F.when(violates_not_null, F.to_csv(F.struct(*schema.names))),
            ),
        )
        .withColumn(
            "source_file",
            F.when(F.isnotnull(_RAW_RECORD_COLUMN), F.col("_metadata.file_path")),
        )
        .withColumn(
            "status",
            F.when(F.isnull(_RAW_RECORD_COLUMN), "accepted").otherwise("rejected"),
        )
    )


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    stats_sql = ", ".join(
        f"""struct('{name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
        {f"coalesce(sum(length({column})), 0)" if dtype == "string" else "bigint(NULL)"} AS text_length)"""
        for column, dtype in df.dtypes
    )
    return df.selectExpr(f"array({stats_sql}) AS columns").select(F.inline("columns"))
