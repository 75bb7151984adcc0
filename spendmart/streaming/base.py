"""Base classes for streaming jobs: micro-batch execution with exactly-once table writes.

Source rows can arrive months late and must not be dropped, so no job uses a watermark. Aggregation-only jobs use
Spark's state store. Jobs with joins run them in ``foreachBatch`` and keep their state in warehouse tables, so adaptive
query execution stays enabled and can split skewed keys that a stateful streaming join would send to a single task.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendmart.operators.lookup import IdSet
from spendmart.sources.tables import Sources
from spendmart.storage.scratch import released_afterwards
from spendmart.storage.table import Table, TableSpec
from spendmart.warehouse.store import Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. After a failure, Spark replays it with the same batch ID and rows.

    Each write commits the batch's :attr:`mark` with the data, so a replay can skip tables that were already updated.
    """

    rows: DataFrame
    number: int
    job: str

    @property
    def mark(self) -> dict[str, int]:
        return {self.job: self.number}

    def ids(self, column: str) -> IdSet:
        """Return the batch's IDs in ``column``. The first batch contains the backlog; later ones are assumed small."""
        return IdSet(self.rows, column, is_small=self.number > 0)

    def is_new_to(self, table: Table) -> bool:
        last_batch_id = table.marks.get(self.job, -1)
        if last_batch_id > self.number:
            raise RuntimeError(
                f"{table.folder} is ahead of the checkpoint of {self.job}, which must have been reset."
            )
        return last_batch_id < self.number


class StreamJob(ABC):
    """A job that streams a source table's files. It can be stopped at any time and resumes from its checkpoint.

    ``name`` identifies the checkpoint, ``follows`` is the source table, and ``tables`` are the target tables.
    """

    name: str
    follows: str
    tables: tuple[TableSpec, ...]

    def __init__(self, sources: Sources, warehouse: Warehouse):
        self.sources = sources
        self.warehouse = warehouse

    def prepare(self) -> None:
        """Load any data required before the first batch. Called every time the job starts."""

    def read(self, files_per_batch: int | None) -> DataFrame:
        return self.sources.stream(self.follows, files_per_batch)

    @abstractmethod
    def apply(self, batch: MicroBatch) -> None:
        """Apply ``batch`` to the job's target tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(
        self, every: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``5 minutes``), or process available files and stop."""
        self.prepare()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.read(files_per_batch)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply)
            .trigger(**trigger)
            .option(
                "checkpointLocation", f"{self.warehouse.folder}/checkpoints/{self.name}"
            )
            .start()
        )

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all files that have arrived since the last run, and return the result."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    def open_tables(self) -> list[Table]:
        return [self.warehouse.table(spec) for spec in self.tables]

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sources.refresh()
        with released_afterwards():
            self.apply(MicroBatch(batch_df, batch_id, self.name))
