"""Quality rules using built-in Spark functions: thresholds on length, repetition and similarity to trusted text.

Similarity (``likeness``) is the log-likelihood ratio between two multinomials over hashed unigrams and bigrams, one
fitted on trusted documents and one on the whole corpus (Xie et al., 2023). It is normalized by the n-gram count and
compared with a fixed threshold, so there is no random sampling and a fully clean corpus loses no documents.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmart.llm.expressions import let
from spendmart.llm.tasks import select_id_and_text, text_or_empty

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SYMBOL_PATTERN = "[#*$%&|<>]"

# Log ratios are stored as fixed-point integers in this unit, so their total doesn't depend on summation order.
_NATS_PER_UNIT = 1e-4

# Broadcast up to this many trusted ids (about 64 bytes each in a hash table). Larger sets use a shuffle join.
MAX_BROADCAST_IDS = 4_000_000


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet.

    ``min_likeness`` is in nats per n-gram, where 0 means equally likely under both models.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_likeness: float = -0.2


def fit_log_ratio_weights(
    docs: DataFrame,
    trusted_ids: DataFrame,
    buckets: int = 1 << 16,
    min_deviations: float = 2.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> list[int]:
    """Return, per hash bucket, the log ratio of its probability in trusted documents to that in all ``docs``.

    ``trusted_ids`` lists the trusted documents by ``doc_id``; null, duplicate and unknown ids are ignored. Both models
    are fitted in one pass over all n-grams, with add-one smoothing. If there are no trusted words, all weights are 0.

    A bucket gets zero weight unless its trusted count is more than ``min_deviations`` standard deviations from the count
    expected from the corpus. Otherwise, clean documents would be penalized for rare words that few trusted documents
    happen to contain.
    """
    trusted = (
        trusted_ids.select("doc_id").distinct().withColumn("is_trusted", F.lit(True))
    )
    if trusted_ids.count() <= MAX_BROADCAST_IDS:
        trusted = F.broadcast(trusted)
    # Use posexplode_outer: with posexplode, Spark would split each text a second time to check that it has words.
    counts = (
        select_id_and_text(docs, id_column, text_column)
        .join(trusted, "doc_id", "left")
        .select("is_trusted", _words(F.col("text")).alias("words"))
        .select("*", F.posexplode_outer("words").alias("place", "word"))
        .filter("word IS NOT NULL")
        .withColumn(
            "bucket",
            F.explode(
                F.array(
                    *_ngram_buckets(
                        F.col("words"), F.col("word"), F.col("place"), buckets
                    )
                )
            ),
        )
        .groupBy("bucket")
        .agg(F.count("is_trusted"), F.count("*"))
    )
    trusted_counts = np.zeros(buckets)
    corpus_counts = np.zeros(buckets)
    for bucket, trusted_count, corpus_count in counts.collect():
        trusted_counts[bucket], corpus_counts[bucket] = trusted_count, corpus_count
    expected = corpus_counts * trusted_counts.sum() / max(corpus_counts.sum(), 1)
    is_significant = np.abs(trusted_counts - expected) > min_deviations * np.sqrt(
        expected
    )
    return (
        np.rint(
            is_significant
            * np.log((trusted_counts + 1) / (expected + 1))
            / _NATS_PER_UNIT
        )
        .astype(int)
        .tolist()
    )


def assess_documents(
    docs: DataFrame,
    weights: list[int],
    thresholds: QualityThresholds = QualityThresholds(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's ``doc_id``, quality metrics and pass/fail flags, without a shuffle.

    Words are delimited by ASCII whitespace.

    - ``n_words``, ``word_chars`` and ``n_symbols`` count words, their code points, and the characters ``#*$%&|<>``.
    - ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line.
    - ``n_repeat_words`` counts the words covered by any trigram that occurs more than once.
    - ``base_failed`` is true if the text is too short or too repetitive; an empty text is too short.
    - ``likeness`` is the mean of ``weights`` over the text's n-grams, or 0 if it has none.
    - ``kept`` is true if the document meets all ``thresholds``.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    return texts.select(
        "doc_id", F.inline(F.array(_assess_text(F.col("text"), weights, thresholds)))
    )


def filter_by_quality_rules(
    docs: DataFrame,
    weights: list[int],
    thresholds: QualityThresholds = QualityThresholds(),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`assess_documents` marks as ``kept``, preserving all columns."""
    return docs.filter(
        _assess_text(text_or_empty(text_column), weights, thresholds)["kept"]
    )


def _assess_text(
    text: Column, weights: list[int], thresholds: QualityThresholds
) -> Column:
    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_words_in_duplicate_ngrams(words),
        }
        count_columns = (
            count.cast("bigint").alias(name) for name, count in counts.items()
        )
        return F.struct(
            *count_columns, _mean_log_ratio(words, weights).alias("likeness")
        )

    def apply_thresholds(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics["n_repeat_words"]
            > thresholds.max_repeat_percent * metrics["n_words"]
        )
        fails_base_rules = (metrics["n_words"] < thresholds.min_words) | is_repetitive
        passes_all_rules = ~fails_base_rules & (
            metrics["likeness"] >= thresholds.min_likeness
        )
        return metrics.withField("base_failed", fails_base_rules).withField(
            "kept", passes_all_rules
        )

    return let(let(_words(text), compute_metrics), apply_thresholds)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{_WHITESPACE_CHARS}]"), "")


def _ngram_buckets(
    words: Column, word: Column, place: Column, buckets: int
) -> list[Column]:
    """Return the hash buckets of the unigram and bigram ending at index ``place``.

    The first word is paired with a start-of-text marker.
    """
    previous = F.coalesce(F.get(words, place - 1), F.lit(" "))
    return [
        F.pmod(F.hash(*ngram), F.lit(buckets)) for ngram in ([word], [previous, word])
    ]


def _mean_log_ratio(words: Column, weights: list[int]) -> Column:
    weight_lookup = F.from_json(F.lit(str(weights)), "array<int>")

    def sum_ngram_weights(word: Column, place: Column) -> Column:
        unigram_bucket, bigram_bucket = _ngram_buckets(words, word, place, len(weights))
        return weight_lookup[unigram_bucket] + weight_lookup[bigram_bucket]

    total = F.aggregate(
        F.transform(words, sum_ngram_weights),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )
    return total * _NATS_PER_UNIT / F.greatest(2 * F.size(words), F.lit(1))


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_words_in_duplicate_ngrams(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Trigrams are first sorted as integer keys, with the hash in the high 32 bits and the position in the low 32 bits.
    Only candidates that share a hash are then compared as text.
    """

    def get_trigram(place: Column) -> list[Column]:
        return [words[place], words[place + 1], words[place + 2]]

    def build_sort_key(place: Column) -> Column:
        return F.shiftleft(F.hash(*get_trigram(place)).cast("bigint"), 32) + place

    def key_to_trigram(key: Column) -> Column:
        position = key.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(position)).alias("run"),
            position.alias("place"),
        )

    candidates = _filter_shared_prefixes(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_sort_key),
        lambda key: F.shiftright(key, 32),
    )
    duplicates = _filter_shared_prefixes(
        F.transform(candidates, key_to_trigram), lambda trigram: trigram["run"]
    )
    covered_positions = F.flatten(
        F.transform(
            duplicates,
            lambda trigram: F.sequence(trigram["place"], trigram["place"] + 2),
        )
    )
    return F.when(
        F.size(words) > 3, F.size(F.array_distinct(covered_positions))
    ).otherwise(0)


def _filter_shared_prefixes(
    items: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the ``items`` that share a prefix with another item. Sorting makes equal prefixes adjacent."""

    def filter_sorted(sorted_items: Column) -> Column:
        def has_duplicate_prefix(item: Column, place: Column) -> Column:
            previous_prefix, next_prefix = (
                get_prefix(F.get(sorted_items, place + offset)) for offset in (-1, 1)
            )
            return (get_prefix(item) == previous_prefix) | (
                get_prefix(item) == next_prefix
            )

        return F.filter(sorted_items, has_duplicate_prefix)

    return let(F.sort_array(items), filter_sorted)
