"""Queries that run each operator on a full corpus table, returning sizes and digests in place of large outputs.

The corpus directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality) and ``embeddings``
(vec_id, embedding), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.llm import neighbours
from spendmart.llm.bpe import encode_and_decode
from spendmart.llm.language_model import score_documents
from spendmart.llm.packing import pack_documents
from spendmart.llm.quality_classifier import (
    extract_document_features,
    predict_quality_scores,
    train_classifier,
)
from spendmart.llm.quality_rules import assess_documents, fit_log_ratio_weights
from spendmart.llm.settings import corpus_job
from spendmart.llm.simhash import find_near_duplicate_groups
from spendmart.llm.token_counts import count_tokens, read_piece_scores
from spendmart.llm.token_files import read_token_files, write_token_files
from spendmart.llm.tokenizer import resolve_tokenizer_path
from spendmart.storage.scratch import materialize, new_scratch_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the quality labels for training the classifier, excluding the third held out for testing."""
    return (
        read_table(spark, corpus_dir, "labels")
        .filter(~_is_in_fold(1, 3))
        .selectExpr("doc_id", "quality AS label")
    )


def read_trusted_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the ids of the documents labelled as high quality."""
    return (
        read_table(spark, corpus_dir, "labels").filter("quality = 1").select("doc_id")
    )


def compute_piece_checksums(sequences: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode packed sequences into one row per piece, with the CRC-32 of that piece's slice of ``token_ids``."""
    pieces = sequences.select("sequence_id", "token_ids", F.inline("pieces"))
    return pieces.withColumn(
        "token_ids", F.expr("substring(token_ids, 4 * offset + 1, 4 * length)")
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )


@corpus_job
def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its near-duplicate group at Hamming distance <= 4."""
    groups = find_near_duplicate_groups(
        read_table(spark, corpus_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


@corpus_job
def quality_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Fit the classifier on the training split and predict each document's probability of being high quality."""
    features = materialize(
        extract_document_features(read_table(spark, corpus_dir, "documents"))
    )
    scores = predict_quality_scores(
        features, train_classifier(features, read_training_labels(spark, corpus_dir))
    )
    return scores.select(
        "doc_id",
        _is_in_fold(1, 3).alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


@corpus_job
def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's length, repetition, similarity to trusted documents, and whether it passes the filter."""
    docs = read_table(spark, corpus_dir, "documents")
    assessments = assess_documents(
        docs, fit_log_ratio_weights(docs, read_trusted_ids(spark, corpus_dir))
    )
    return assessments.select(*assessments.drop("likeness").columns, "likeness")


@corpus_job
def stored_token_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(
        read_table(spark, corpus_dir, "documents"),
        output_dir,
        resolve_tokenizer_path(BYTE_BPE_FILE),
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


@corpus_job
def unigram_token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the tokens in each document's most likely segmentation under the SentencePiece vocabulary."""
    piece_scores = read_piece_scores(resolve_tokenizer_path(SENTENCEPIECE_FILE))
    return count_tokens(read_table(spark, corpus_dir, "documents"), piece_scores)


@corpus_job
def bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token ids and decoded text."""
    return encode_and_decode(
        read_table(spark, corpus_dir, "documents"),
        resolve_tokenizer_path(BYTE_BPE_FILE),
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


@corpus_job
def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each vector whose id is divisible by 20."""
    index = neighbours.build_index(
        neighbours.filter_valid_vectors(read_table(spark, corpus_dir, "embeddings"))
    )
    queries = index.entries.filter("vec_id % 20 = 0").select("vec_id", "vector")
    k = 20
    return neighbours.search(
        index, queries, k, neighbours.estimate_probes_for_recall(index, queries, k)
    )


@corpus_job
def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack the corpus into sequences of 1,024 tokens and return the position and checksum of each document piece."""
    return compute_piece_checksums(
        pack_documents(
            read_table(spark, corpus_dir, "documents"),
            resolve_tokenizer_path(BYTE_BPE_FILE),
        )
    )


@corpus_job
def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log probability under a recurrent and a count-based model, trained on 90% of the corpus."""
    return score_documents(
        read_table(spark, corpus_dir, "documents"), held_out=_is_in_fold(0, 10)
    )


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership by the CRC-32 of the id, so other tools can reproduce the split. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
