"""Selection of Parquet rows by file and row index, so that a join only has to shuffle their keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.storage.scratch import materialize

# Each block is a bitmap covering 4,096 rows of a file, so this limit is about 100 MB.
MAX_BROADCAST_BLOCKS = 200_000

_FILE = "xxhash64(_metadata.file_path)"
_ROW = "_metadata.row_index"


def select_with_row_location(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from a file-backed DataFrame, plus each row's file path hash and row index."""
    return df.selectExpr(*columns, f"{_FILE} AS _file", f"{_ROW} AS _row")


class RowLocations:
    """A bitmap index of the rows that remain from :func:`select_with_row_location` after any filters and joins.

    When ``are_broadcast`` is true, selecting rows by location needs no shuffle and preserves the files' row order.
    """

    def __init__(self, matched_rows: DataFrame):
        blocks = (
            matched_rows.groupBy(
                "_file",
                F.expr("_row div 4096").alias("_block"),
                F.expr("_row % 4096 div 64").alias("word"),
            )
            .agg(F.expr("bit_or(shiftleft(1L, int(_row % 64))) AS bits"))
            .groupBy("_file", "_block")
            .agg(F.expr("map_from_entries(collect_list(struct(word, bits))) AS words"))
        )
        bitmap_sql = "transform(sequence(0L, 63L), word -> coalesce(try_element_at(words, word), 0L)) AS _bits"
        self._blocks = materialize(blocks.selectExpr("_file", "_block", bitmap_sql))
        self._blocks_per_file = dict(self._blocks.groupBy("_file").count().collect())
        self.are_broadcast = sum(self._blocks_per_file.values()) <= MAX_BROADCAST_BLOCKS

    def files_in(self, df: DataFrame) -> list[str]:
        """Return the URIs of the files of ``df`` that contain at least one indexed row."""
        return [
            uri
            for (uri,) in self._holders(df)
            .select("_metadata.file_path")
            .distinct()
            .collect()
        ]

    def rows_in(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that are in the index."""
        return self._marked(self._holders(df)).filter("_is_found").select(df.columns)

    def other_rows_in(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that are not in the index."""
        return self._marked(df).filter("NOT _is_found").select(df.columns)

    def _holders(self, df: DataFrame) -> DataFrame:
        file_hashes = ", ".join(f"{file_hash}L" for file_hash in self._blocks_per_file)
        return df.filter(f"{_FILE} IN ({file_hashes})" if file_hashes else "false")

    def _marked(self, df: DataFrame) -> DataFrame:
        rows = select_with_row_location(df, *df.columns).withColumn(
            "_block", F.expr("_row div 4096")
        )
        blocks = self._blocks.hint("broadcast" if self.are_broadcast else "merge")
        is_found = F.expr(
            "getbit(_bits[int(_row % 4096 div 64)], int(_row % 64)) <=> 1"
        )
        return rows.join(blocks, ["_file", "_block"], "left").withColumn(
            "_is_found", is_found
        )
