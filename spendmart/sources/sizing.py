"""Task sizing for jobs that read the source tables, so that task count scales with the input rather than task size."""

import math
from collections.abc import Callable
from functools import wraps

from pyspark.sql import SparkSession

from spendmart.session import apply_job_defaults
from spendmart.sources.schemas import SOURCE_SCHEMAS
from spendmart.storage.files import Folder

# Spark sizes tasks by compressed bytes, and order lines expand about 10x when sorted or grouped.
TASK_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
SOURCE_BYTES_PER_PARTITION = 8 << 20

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Distinguishes a partition count set by this module for an earlier job from one configured by the user.
_CHOSEN_PARTITIONS_KEY = "spark.spendmart.chosenPartitionNum"


def configure_task_sizing(spark: SparkSession, source_dir: str) -> None:
    """Apply the job defaults and ``TASK_DEFAULTS``, and scale the initial shuffle partition count to the source size.

    Adaptive query execution coalesces small partitions, but never splits those of an aggregation. The count is at
    least ``spark.sql.shuffle.partitions``, and a user-configured initial count is left unchanged. The count never
    decreases within a session, because the result of an earlier, larger job may not have been evaluated yet.
    """
    apply_job_defaults(spark, TASK_DEFAULTS)
    previous_partitions = spark.conf.get(_CHOSEN_PARTITIONS_KEY, None)
    if spark.conf.get(_INITIAL_PARTITIONS_KEY, None) not in (None, previous_partitions):
        return
    folder = Folder(spark, source_dir)
    source_bytes = sum(
        folder.size(name)
        for name in folder.names()
        if name.removesuffix(".parquet") in SOURCE_SCHEMAS
    )
    target_partitions = math.ceil(source_bytes / SOURCE_BYTES_PER_PARTITION)
    min_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if previous_partitions or target_partitions > min_partitions:
        for conf_key in (_CHOSEN_PARTITIONS_KEY, _INITIAL_PARTITIONS_KEY):
            spark.conf.set(
                conf_key,
                max(target_partitions, min_partitions, int(previous_partitions or 0)),
            )


def sized_entry_point[Job: Callable](job: Job) -> Job:
    """Decorate a job entry point that reads a source directory so that :func:`configure_task_sizing` runs first."""

    @wraps(job)
    def wrapper(spark: SparkSession, source_dir: str, *args, **kwargs):
        configure_task_sizing(spark, source_dir)
        return job(spark, source_dir, *args, **kwargs)

    return wrapper
