"""Spark settings that limit executor off-heap memory for jobs whose rows contain full documents."""

from collections.abc import Callable

from spendmart.session import entry_point

CORPUS_DEFAULTS = {
    # Each batch sent to Python is buffered three times, in buffers that grow by doubling. This limit keeps them at 2 MB,
    # which the executor allocates from a pool; larger buffers are allocated individually and fragment its memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1536k",
    # Reading columns in parallel gains little when one column makes up nearly the whole file, and each reader thread
    # retains a buffer as large as that column.
    "parquet.hadoop.vectored.io.enabled": "false",
}


def corpus_job[Job: Callable](job: Job) -> Job:
    """Mark an entry point that also applies ``CORPUS_DEFAULTS``, unless the user has overridden them on the session."""
    return entry_point(job, CORPUS_DEFAULTS)
