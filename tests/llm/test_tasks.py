from itertools import pairwise

import pyarrow as pa
from hypothesis import given, strategies
from pyspark.sql import functions as F

from spendmart.llm.settings import CORPUS_DEFAULTS, corpus_job
from spendmart.llm.tasks import SLICE_BYTES, coalesce_batches, split_batches
from spendmart.session import JOB_DEFAULTS

text_batches_strategy = strategies.lists(
    strategies.lists(strategies.text(max_size=30), max_size=6), max_size=8
)


def to_record_batches(text_batches: list[list[str]]) -> list[pa.RecordBatch]:
    return [
        pa.record_batch({"text": pa.array(texts, pa.string())})
        for texts in text_batches
    ]


def collect_texts(batches: list[pa.RecordBatch]) -> list[str]:
    return [text for batch in batches for text in batch["text"].to_pylist()]


@given(text_batches_strategy, strategies.integers(1, 60))
def test_split_batches_preserves_row_order_and_only_single_rows_exceed_limit(
    text_batches, max_bytes
):
    actual = list(split_batches(to_record_batches(text_batches), max_bytes=max_bytes))
    assert collect_texts(actual) == collect_texts(to_record_batches(text_batches))
    assert all(
        len(batch) == 1 or len("".join(collect_texts([batch])).encode()) <= max_bytes
        for batch in actual
    )


@given(text_batches_strategy, strategies.integers(1, 200), strategies.integers(1, 12))
def test_coalesce_batches_preserves_row_order_and_merges_up_to_limits(
    text_batches, max_bytes, max_rows
):
    def within_limits(*batches: pa.RecordBatch) -> bool:
        return (
            sum(batch.nbytes for batch in batches) <= max_bytes
            and sum(map(len, batches)) <= max_rows
        )

    input_batches = to_record_batches(text_batches)
    actual = list(coalesce_batches(input_batches, max_bytes, max_rows))
    assert collect_texts(actual) == collect_texts(input_batches)
    assert all(within_limits(batch) or batch in input_batches for batch in actual)
    assert not any(
        within_limits(*adjacent_batches) for adjacent_batches in pairwise(actual)
    )


def test_corpus_job_limits_arrow_batch_bytes(spark):
    @corpus_job
    def get_batch_sizes(session) -> list[int]:
        texts_df = session.range(1000, numPartitions=1).select(
            F.repeat(F.lit("word "), 2000).alias("text")
        )
        sizes_df = texts_df.mapInArrow(
            lambda batches: (
                pa.record_batch({"n": [batch.nbytes]}) for batch in batches
            ),
            "n bigint",
        )
        return sizes_df.toArrow()["n"].to_pylist()

    sizes = get_batch_sizes(spark.newSession())
    assert max(sizes) <= SLICE_BYTES and sum(sizes) >= 10_000_000


def test_corpus_job_preserves_user_config_overrides(spark):
    session = spark.newSession()
    overrides = {"spark.sql.execution.arrow.maxBytesPerBatch": "32m"}
    session.conf.set(*next(iter(overrides.items())))
    expected = JOB_DEFAULTS | CORPUS_DEFAULTS | overrides
    assert (
        corpus_job(
            lambda job_session: {key: job_session.conf.get(key) for key in expected}
        )(session)
        == expected
    )
