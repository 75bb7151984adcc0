"""Document scoring with a recurrent language model trained on the corpus itself.

The network predicts symbols. Each common word has its own symbol, and all other words are hashed into buckets by
suffix. Within a bucket, word probabilities come from the corpus counts. This keeps the network small while the model
covers the full corpus vocabulary.

The texts are scanned twice, to count words and to encode them. Training runs for one epoch with parameter averaging:
in each round, every task trains the network on its own shard, and the resulting weights are averaged.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmart.llm.gru import END_SYMBOL, Network, Trainer
from spendmart.llm.tasks import (
    coalesce_batches,
    select_id_and_text,
    map_texts,
    sizes_to_offsets,
    cache_per_worker,
    split_batches,
    sum_segments,
)
from spendmart.llm.words import split_lowercase_words, to_utf8_bytes
from spendmart.storage.scratch import materialize

# Additive smoothing pseudocount, applied to every known token and to a single unknown token.
SMOOTHING = 0.1

_SUFFIX_LENGTH = 3
_MAX_BROADCAST_WORD_LENGTH = 100
_BYTES_PER_BATCH = 8 << 20

_ENCODED_COLUMNS = {
    "symbols": "binary",
    "n_tokens": "bigint",
    "n_known": "bigint",
    "log_counts": "double",
    "log_shares": "double",
    "rare_words": "array<string>",
}


@dataclass(frozen=True)
class ModelSettings:
    """Network size and training hyperparameters.

    Counts for the ``shared_words`` most frequent words are broadcast. The rest are looked up with a join, which
    therefore has no hot keys; the cutoff doesn't affect the scores. ``steps`` is the truncation length for
    backpropagation through time.
    """

    common_words: int = 3072
    endings: int = 1023
    classes: int = 48
    units: int = 16
    rounds: int = 4
    learning_rate: float = 0.03
    steps: int = 16
    lanes: int = 512
    shared_words: int = 1 << 17

    def __post_init__(self):
        if (
            self.common_words + self.endings >= 1 << 16
            or self.shared_words < self.common_words
        ):
            raise ValueError(
                "Common words must be among the shared ones, and with the endings 65,535 at most."
            )


def score_documents(
    docs_df: DataFrame,
    held_out: Column | None = None,
    settings: ModelSettings = ModelSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train on ``docs_df``, excluding rows where ``held_out`` is true, then score every document in full.

    A text is tokenized into lowercase words plus an end token, so an empty text has one token. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two log10 probabilities:
    ``score`` under the model, and ``base_score`` under a smoothed unigram baseline. Without training documents, the
    network stays untrained and the vocabulary is empty.
    """
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    texts_df = select_id_and_text(
        docs_df, id_column, text_column, is_held_out.alias("held_out")
    )
    train_df = texts_df.filter("NOT held_out")
    counts_df = materialize(_count_words(train_df))
    vocabulary = _build_vocabulary(counts_df, train_df.count(), settings)

    get_vocabulary = cache_per_worker(
        docs_df.sparkSession, Vocabulary, *vars(vocabulary).values()
    )
    encoded_df = map_texts(
        texts_df, lambda texts: get_vocabulary().encode(texts), _ENCODED_COLUMNS
    )
    encoded_df = materialize(
        encoded_df.withColumn("row", F.monotonically_increasing_id())
    )
    network = _train(
        encoded_df.filter("NOT held_out"), vocabulary.symbol_masses, settings
    )

    scored_df = _score_with_network(encoded_df.drop("rare_words"), network).join(
        _aggregate_rare_words(encoded_df, counts_df), "row", "left"
    )
    rare_log_counts = F.coalesce("rare_log_counts", F.lit(0.0))
    total_mass = vocabulary.tokens + SMOOTHING * (vocabulary.distinct_tokens + 1)
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        (
            F.col("log_counts")
            + rare_log_counts
            - F.col("n_tokens") * math.log10(total_mass)
        ).alias("base_score"),
        (F.col("log_symbols") + F.col("log_shares") + rare_log_counts).alias("score"),
    )


@dataclass(frozen=True)
class Vocabulary:
    """A size-bounded subset of the training word counts.

    ``words`` and ``counts`` hold the most frequent words in descending order of frequency. The symbols are
    ``END_SYMBOL``, the first ``common`` words, and then the suffix buckets. A symbol's mass is the total smoothed count
    of the tokens that map to it.
    """

    words: pa.Array
    counts: np.ndarray
    common: int
    symbol_masses: np.ndarray
    documents: int
    tokens: int
    distinct_tokens: int

    def encode(self, texts: pa.Array) -> list:
        """Encode texts as ``_ENCODED_COLUMNS``: 16-bit symbols and per-document sums that omit only rare word counts.

        ``log_counts`` sums the log10 of each token's smoothed count, and ``log_shares`` sums log10 P(token | symbol).
        """
        words, offsets = split_lowercase_words(texts)
        encoded_words = words.dictionary_encode()
        word_ids = encoded_words.indices.to_numpy()
        rank = (
            pc.index_in(encoded_words.dictionary, self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        is_rare = (rank == len(self.words))[word_ids]
        word_to_symbol = np.where(
            rank < self.common,
            1 + rank,
            1 + self.common + self._endings(encoded_words.dictionary),
        )
        log_count = np.append(np.log10(self.counts + SMOOTHING), 0)[rank]
        log_share = log_count - np.log10(self.symbol_masses)[word_to_symbol]

        n_tokens = np.diff(offsets) + 1
        n_rare = sum_segments(is_rare, offsets)
        symbols = np.insert(
            word_to_symbol.astype("<u2")[word_ids], offsets[1:], END_SYMBOL
        )
        return [
            pa.array(
                [
                    doc_symbols.tobytes()
                    for doc_symbols in np.split(symbols, np.cumsum(n_tokens)[:-1])
                ],
                pa.binary(),
            ),
            n_tokens,
            n_tokens - n_rare - (self.documents == 0),
            sum_segments(log_count[word_ids], offsets)
            + math.log10(self.documents + SMOOTHING),
            sum_segments(log_share[word_ids], offsets),
            pa.ListArray.from_arrays(sizes_to_offsets(n_rare), words.filter(is_rare)),
        ]

    def _endings(self, words: pa.Array) -> np.ndarray:
        suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH).dictionary_encode()
        hashes = np.array(
            [zlib.crc32(suffix.encode()) for suffix in suffixes.dictionary.to_pylist()],
            np.int64,
        )
        return hashes[suffixes.indices.to_numpy()] % (
            len(self.symbol_masses) - self.common - 1
        )


def _count_words(texts_df: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch(batches, "text"):
            yield pa.record_batch(
                split_lowercase_words(batch["text"])[0].value_counts().flatten(),
                ["word", "count"],
            )

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_partition, "word string, count bigint"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def _build_vocabulary(
    counts_df: DataFrame, n_documents: int, settings: ModelSettings
) -> Vocabulary:
    suffix_bucket = F.crc32(F.right("word", F.lit(_SUFFIX_LENGTH))) % settings.endings
    counts_df = counts_df.withColumn("ending", suffix_bucket)
    # Very long words go through the join regardless of frequency, which bounds the broadcast size in bytes.
    sorted_counts_df = counts_df.filter(
        F.length("word") <= _MAX_BROADCAST_WORD_LENGTH
    ).orderBy(F.desc("count"), "word")
    broadcast_words = sorted_counts_df.limit(settings.shared_words).toArrow()
    common_words = broadcast_words.slice(0, settings.common_words)
    common_masses = common_words["count"].to_numpy() + SMOOTHING

    n_tokens = n_documents
    n_distinct_tokens = min(n_documents, 1)
    suffix_masses = np.full(settings.endings, SMOOTHING)
    for bucket, occurrences, words in (
        counts_df.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
    ):
        n_tokens = n_tokens + occurrences
        n_distinct_tokens = n_distinct_tokens + words
        common_counts = common_words["count"].to_numpy()[
            common_words["ending"].to_numpy() == bucket
        ]
        suffix_masses[bucket] += (
            occurrences - common_counts.sum() + SMOOTHING * (words - len(common_counts))
        )

    masses = np.concatenate([[n_documents + SMOOTHING], common_masses, suffix_masses])
    words = broadcast_words["word"].combine_chunks().cast(pa.string())
    return Vocabulary(
        words,
        broadcast_words["count"].to_numpy(),
        len(common_words),
        masses,
        n_documents,
        n_tokens,
        n_distinct_tokens,
    )


def _train(
    encoded_df: DataFrame, symbol_masses: np.ndarray, settings: ModelSettings
) -> Network:
    network = Network.untrained(symbol_masses, settings.classes, settings.units)
    for round_index in range(settings.rounds):
        round_df = encoded_df.filter(
            F.pmod(F.xxhash64("row"), F.lit(settings.rounds)) == round_index
        )
        network = _train_round(
            round_df,
            network,
            settings.learning_rate * (1 - round_index / settings.rounds),
            settings,
        )
    return network


def _train_round(
    round_df: DataFrame, network: Network, learning_rate: float, settings: ModelSettings
) -> Network:
    """Train a copy of the network on each partition and average the parameters, weighted by token count.

    The aggregation runs in Spark, so only the average is collected to the driver.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(network, learning_rate, settings.steps, settings.lanes)
        n_tokens = 0
        for batch in _rebatch(batches, "symbols"):
            symbols, _ = _unpack_symbols(batch)
            trainer.learn(symbols)
            n_tokens += len(symbols)
        if n_tokens:
            yield pa.record_batch(
                {
                    "tokens": [n_tokens],
                    "weights": pa.array([trainer.network.weights.flat]),
                }
            )

    averaged_weights = (
        round_df.select("symbols")
        .mapInArrow(train_partition, "tokens bigint, weights array<float>")
        .select("tokens", F.posexplode("weights").alias("place", "weight"))
        .groupBy("place")
        .agg(F.expr("sum(double(weight) * tokens) / sum(tokens) AS weight"))
        .toArrow()
    )
    return (
        network.with_weights(averaged_weights.sort_by("place")["weight"].to_numpy())
        if len(averaged_weights)
        else network
    )


def _score_with_network(encoded_df: DataFrame, network: Network) -> DataFrame:
    """Replace the ``symbols`` column with ``log_symbols``, the log10 probability of the sequence."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch(batches, "symbols"):
            log_probs = network.log_likelihoods(*_unpack_symbols(batch)) / math.log(10)
            yield batch.drop_columns("symbols").append_column(
                "log_symbols", pa.array(log_probs)
            )

    return encoded_df.mapInArrow(
        score_partition,
        encoded_df.drop("symbols").withColumn("log_symbols", F.lit(0.0)).schema,
    )


def _aggregate_rare_words(encoded_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    rare_words_df = encoded_df.select(
        "row", F.explode("rare_words").alias("word")
    ).join(counts_df, "word", "left")
    log_count = F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)
    return rare_words_df.groupBy("row").agg(
        F.count("count").alias("rare_known"), F.sum(log_count).alias("rare_log_counts")
    )


def _rebatch(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Combine Spark's Arrow batches into larger ones to amortize each word count or GRU step over more documents."""
    return split_batches(
        coalesce_batches(batches, _BYTES_PER_BATCH), column, _BYTES_PER_BATCH
    )


def _unpack_symbols(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_utf8_bytes(batch["symbols"])
    return data.view("<u2"), offsets // 2
