"""Pipeline from raw documents to packed training sequences: two quality filters, near-deduplication and packing.

Each stage takes a session, the output of the previous stage and the corpus directory. All stages but the last return a
subset of their input rows with the columns unchanged. Null and empty texts fail the quality rules, duplicate rows are
packed once, and empty input produces no sequences.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spendmart.llm.packing import pack_documents
from spendmart.llm.quality_classifier import filter_by_quality_score, train_on_documents
from spendmart.llm.quality_rules import filter_by_quality_rules, fit_log_ratio_weights
from spendmart.llm.queries import (
    BYTE_BPE_FILE,
    compute_piece_checksums,
    read_table,
    read_training_labels,
    read_trusted_ids,
)
from spendmart.llm.settings import corpus_job
from spendmart.llm.simhash import drop_near_duplicates
from spendmart.llm.tokenizer import resolve_tokenizer_path
from spendmart.storage.scratch import materialize_step, release


@corpus_job
def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a gradient-boosted classifier on the labelled documents and filter all documents by its quality score."""
    return filter_by_quality_score(
        docs, train_on_documents(docs, read_training_labels(spark, sf_dir))
    )


@corpus_job
def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by minimum length, repetition and similarity to the trusted documents."""
    return filter_by_quality_rules(
        docs, fit_log_ratio_weights(docs, read_trusted_ids(spark, sf_dir))
    )


@corpus_job
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each SimHash cluster, using 4-word shingles and a maximum Hamming distance of 4."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


@corpus_job
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into 1,024-token sequences and return each piece with its position and token ids."""
    return compute_piece_checksums(
        pack_documents(docs, resolve_tokenizer_path(BYTE_BPE_FILE)), "token_ids"
    )


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage.

    A stage's input and intermediate data are released once its output is written, so only the final result remains.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_step(partial(stage, spark, docs, sf_dir))
        release(previous_docs)
    return docs
