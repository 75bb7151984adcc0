"""Document quality classifier: boosted trees trained on features of the full text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.llm.boosting import BoostingParams, Forest, fit_forest
from spendmart.llm.tasks import (
    bounded_sample,
    select_id_and_text,
    map_texts,
    sizes_to_offsets,
    split_batches,
    sum_segments,
    text_or_empty,
)
from spendmart.llm.words import split_lowercase_words, to_utf8_bytes
from spendmart.storage.scratch import materialize

MAX_TRAINING_ROWS = 50_000

# Each class's fraction of a text's bytes is a feature. All other bytes belong to non-ASCII characters.
_CHARACTER_CLASSES = {
    "lowercase": string.ascii_lowercase,
    "uppercase": string.ascii_uppercase,
    "digit": string.digits,
    "space": " \t",
    "line_break": "\n\r",
    "full_stop": ".",
    "exclamation": "!?",
    "pause": ",;:",
    "quote_or_bracket": "\"'()[]{}",
    "symbol": "#$%&*+-/<=>@\\^_`|~",
    "control": "".join(
        chr(code) for code in (*range(32), 127) if chr(code) not in "\t\n\r"
    ),
}

FEATURE_NAMES = (
    *(f"{char_class}_share" for char_class in (*_CHARACTER_CLASSES, "non_ascii")),
    "words",
    "mean_word_length",
    "word_length_spread",
    "short_word_share",
    "long_word_share",
    "plain_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "distinct_pair_share",
    "top_pair_share",
    "lines",
    "mean_line_length",
    "distinct_line_share",
    "top_line_share",
)


def extract_document_features(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each document's ``doc_id`` and its feature array ``statistics``, in ``FEATURE_NAMES`` order.

    Ratios with a zero denominator are 0.
    """

    def compute_features(texts: pa.Array) -> list[pa.Array]:
        features = pa.FixedSizeListArray.from_arrays(
            extract_text_features(texts).ravel(), len(FEATURE_NAMES)
        )
        return [features.cast(pa.list_(pa.float32()))]

    return map_texts(
        select_id_and_text(docs, id_column, text_column),
        compute_features,
        {"statistics": "array<float>"},
    )


def train_classifier(
    features: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a classifier on ``features`` joined to ``labels`` by ``doc_id``. ``label`` is 1 for good and 0 for bad.

    The trees are fitted on at most ``max_rows`` labelled rows, sampled by id hash. Null ids, other label values and
    labels with no matching document are ignored; an id with both labels counts towards each class.
    """
    sample = _sample_labelled_rows(features, labels, max_rows)
    return fit_forest(
        _to_feature_matrix(sample["statistics"].combine_chunks()),
        sample["label"].to_numpy(),
        params,
    )


def train_on_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Forest:
    """Train the same model as :func:`train_classifier`, for callers that don't need features for all ``docs``.

    Sampling uses only the ids, so features are extracted just for the sampled documents. The sampled ids, at most
    ``max_rows``, are broadcast to every executor.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    sampled_ids = docs.sparkSession.createDataFrame(
        _sample_labelled_rows(texts.select("doc_id"), labels, max_rows)
    )
    features = materialize(
        extract_document_features(
            texts.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
        )
    )
    return train_classifier(features, labels, max_rows, params)


def predict_quality_scores(features: DataFrame, forest: Forest) -> DataFrame:
    """Return each document's ``doc_id`` and ``score``, the predicted probability that it is good.

    Empty texts are scored like any other.
    """

    @F.arrow_udf("double")
    def score(feature_vectors: pa.Array) -> pa.Array:
        return pa.array(forest.probabilities(_to_feature_matrix(feature_vectors)))

    return features.select("doc_id", score("statistics").alias("score"))


def filter_by_quality_score(
    docs: DataFrame, forest: Forest, min_score: float = 0.5, text_column: str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``min_score``. Scoring is map-side, so no text is shuffled."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features = [
            extract_text_features(batch["text"])
            for batch in split_batches([pa.record_batch({"text": texts})])
        ]
        return pa.array(forest.probabilities(np.concatenate(features)))

    return docs.filter(score(text_or_empty(text_column)) >= min_score)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURE_NAMES`` order."""
    columns = [
        *_compute_character_ratios(texts),
        *_compute_word_features(texts),
        *_compute_line_features(texts),
    ]
    return np.column_stack(columns).astype(np.float32)


def _sample_labelled_rows(df: DataFrame, labels: DataFrame, max_rows: int) -> pa.Table:
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    examples = df.join(valid_labels, "doc_id")
    return bounded_sample(examples, F.col("doc_id"), max_rows, examples.count())


def _compute_character_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_bytes(texts)
    counts = np.stack(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    byte_classes = [
        *(list(chars.encode()) for chars in _CHARACTER_CLASSES.values()),
        list(range(128, 256)),
    ]
    return np.stack(
        [counts[:, byte_values].sum(axis=1) for byte_values in byte_classes]
    ) / np.maximum(np.diff(offsets), 1)


def _compute_word_features(texts: pa.Array) -> list[np.ndarray]:
    words, offsets = split_lowercase_words(texts)
    counts = np.diff(offsets)
    encoded_words = words.dictionary_encode()
    word_ids = encoded_words.indices.to_numpy().astype(np.int64)
    lengths = (
        pc.utf8_length(encoded_words.dictionary).to_numpy().astype(np.int64)[word_ids]
    )
    is_alpha = pc.utf8_is_alpha(encoded_words.dictionary).to_numpy(
        zero_copy_only=False
    )[word_ids]
    previous_ids = np.roll(word_ids, 1)
    previous_ids[offsets[:-1][counts > 0]] = -1
    bigram_ids = (
        pa.array(previous_ids * len(word_ids) + word_ids)
        .dictionary_encode()
        .indices.to_numpy()
    )

    def mean(values: np.ndarray) -> np.ndarray:
        return sum_segments(values, offsets) / np.maximum(counts, 1)

    length_stddev = np.sqrt(np.maximum(mean(lengths**2) - mean(lengths) ** 2, 0))
    shape_features = [
        counts,
        mean(lengths),
        length_stddev,
        mean(lengths <= 3),
        mean(lengths > 15),
        mean(is_alpha),
    ]
    return [
        *shape_features,
        *_compute_diversity_ratios(word_ids, counts),
        mean(word_ids == previous_ids),
        *_compute_diversity_ratios(bigram_ids, counts),
    ]


def _compute_line_features(texts: pa.Array) -> list[np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(lines_by_text.flatten())
    lengths = pc.binary_length(lines).to_numpy()
    offsets = sizes_to_offsets(lines_by_text.value_lengths().to_numpy())
    counts = sum_segments(lengths > 0, offsets)
    line_ids = lines.filter(lengths > 0).dictionary_encode().indices.to_numpy()
    return [
        counts,
        sum_segments(lengths, offsets) / np.maximum(counts, 1),
        *_compute_diversity_ratios(line_ids, counts),
    ]


def _compute_diversity_ratios(item_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each text's ratio of distinct items and the relative frequency of its most common item.

    ``item_ids`` holds the dictionary-encoded items of all texts, and ``counts`` the number of items per text.
    """
    keys, frequencies = np.unique(
        np.repeat(np.arange(len(counts)) << 32, counts) | item_ids, return_counts=True
    )
    max_frequencies = np.zeros(len(counts), np.int64)
    np.maximum.at(max_frequencies, keys >> 32, frequencies)
    return np.stack(
        [np.bincount(keys >> 32, minlength=len(counts)), max_frequencies]
    ) / np.maximum(counts, 1)


def _to_feature_matrix(feature_vectors: pa.Array) -> np.ndarray:
    return feature_vectors.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))
