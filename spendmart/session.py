"""Spark session configuration and concurrent execution of independent job steps."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import wraps

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Applied to any session that runs a job, unless already set explicitly.
JOB_DEFAULTS = {
    # Data may be heavily skewed toward one product, order or customer. AQE splits a skewed key across multiple join
    # tasks; "force" enables this even when it introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress well, so a partition's size in bytes understates its skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # A megabyte of Parquet holds about 100,000 order lines, which is enough work for a task.
    "spark.sql.files.openCostInBytes": "1m",
    # Streaming state grows with the number of orders, so keep it off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Applied only to sessions created by this package.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A run executes many small query plans; these settings reduce planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def create_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the jobs. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("spendmart").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    apply_job_defaults(spark)
    return spark


def apply_job_defaults(
    spark: SparkSession, further: dict[str, str] | None = None
) -> None:
    """Apply ``JOB_DEFAULTS`` and any extra defaults in ``further``, without overriding explicit session settings."""
    for key, value in (JOB_DEFAULTS | (further or {})).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def entry_point[Job: Callable](job: Job, further: dict[str, str] | None = None) -> Job:
    """Decorate a job entry point to call :func:`apply_job_defaults` on its session before it runs."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs):
        apply_job_defaults(spark, further)
        return job(spark, *args, **kwargs)

    return wrapper


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently, so that small steps can use cores that large ones leave idle.

    Returns results in submission order. Waits for all steps to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
