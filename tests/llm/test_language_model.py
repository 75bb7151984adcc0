import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendmart.llm import queries
from spendmart.llm.gru import END_SYMBOL, Network
from spendmart.llm.language_model import ModelSettings, score_documents
from spendmart.llm.tasks import sizes_to_offsets
from tests.llm.support import documents, make_edge_case_documents, split_words
from tests.support import assert_same_rows, collect_by_key, collect_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

VOCAB_SIZE = 12


@pytest.fixture(scope="module")
def network() -> Network:
    untrained = Network.untrained(1 / np.arange(1, VOCAB_SIZE + 1), classes=4, units=3)
    return untrained.with_weights(
        np.random.default_rng(0).normal(0, 0.7, len(untrained.weights.flat))
    )


def reference_log_likelihood(network: Network, symbols: list[int]) -> float:
    """Compute the log-likelihood one symbol at a time using the standard GRU equations."""
    weights = network.weights
    starts = network.class_starts
    state, total = np.zeros(network.units), 0.0
    for input_symbol, target in zip([END_SYMBOL, *symbols], symbols):
        input_proj = np.split(
            weights.from_input @ weights.embedding[input_symbol]
            + weights.gate_bias[:, 0],
            3,
        )
        state_proj = np.split(weights.from_state @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[gate] - state_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_exp = np.exp(weights.to_class @ state + weights.class_bias[:, 0])
        symbol_exp = np.exp(weights.to_symbol @ state + weights.symbol_bias[:, 0])
        class_id = np.searchsorted(starts, target, "right") - 1
        total += math.log(
            class_exp[class_id]
            / class_exp.sum()
            * symbol_exp[target]
            / symbol_exp[starts[class_id] : starts[class_id + 1]].sum()
        )
    return total


def expected_unigram_metrics(rows: list[tuple], is_held_out) -> list[dict]:
    tokenized = [(id, [*split_words(text, lowered=True), None]) for id, text in rows]
    counts = Counter(
        token for id, tokens in tokenized if not is_held_out(id) for token in tokens
    )
    total = counts.total()
    return [
        {
            "doc_id": id,
            "held_out": is_held_out(id),
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": total,
            "base_score": sum(
                math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
                for token in tokens
            ),
        }
        for id, tokens in tokenized
    ]


def test_batched_windowed_log_likelihoods_match_reference(network):
    rng = random.Random(0)
    sequences = [
        [*rng.choices(range(1, VOCAB_SIZE), k=length), END_SYMBOL]
        for length in (3, 0, 700, 255, 256, 1)
    ]
    actual = network.log_likelihoods(
        np.concatenate(sequences), sizes_to_offsets(list(map(len, sequences)))
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, symbols) for symbols in sequences], rel=1e-5
    )


@pytest.mark.parametrize("shift", [-200, -50, 50, 200])
def test_softmax_is_numerically_stable_for_extreme_logits(network, shift):
    shifted = network.with_weights(network.weights.flat)
    symbols = np.array([*range(1, VOCAB_SIZE), END_SYMBOL])
    shifted.weights.class_bias += shift
    shifted.weights.symbol_bias += shift
    actual = shifted.log_likelihoods(symbols, sizes_to_offsets([len(symbols)]))
    assert actual == pytest.approx(
        [reference_log_likelihood(network, symbols)], rel=1e-4
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    window = (
        *rng.integers(VOCAB_SIZE, size=(2, 6, 4)),
        rng.normal(size=(network.units, 4)).astype(np.float32),
    )
    assert END_SYMBOL in window[0][1:]

    def compute_loss(delta: np.ndarray) -> float:
        return network.with_weights(network.weights.flat + delta).gradient(*window)[0]

    numerical_grad = [
        (compute_loss(step) - compute_loss(-step)) / 0.02
        for step in 0.01 * np.eye(len(network.weights.flat))
    ]
    assert network.gradient(*window)[1].flat == pytest.approx(numerical_grad, abs=2e-3)


@pytest.mark.parametrize(
    ("rows", "held_out"),
    [
        (make_edge_case_documents(), {2, 7, 8, 500}),
        (make_edge_case_documents()[:9], set(range(9))),
        ([], {0}),
    ],
    ids=["odd", "nothing to learn from", "empty"],
)
def test_unigram_metrics_cover_frequent_and_rare_words(spark, rows, held_out):
    settings = ModelSettings(
        common_words=20, endings=5, classes=4, rounds=1, shared_words=50
    )
    actual = collect_rows(
        score_documents(
            documents(spark, rows), F.col("doc_id").isin(held_out), settings
        )
    )
    assert all(-math.inf < row.pop("score") < 0 for row in actual)
    assert_same_rows(actual, expected_unigram_metrics(rows, held_out.__contains__))


def test_model_learns_word_order_unlike_unigram_baseline(spark):
    """The first word of each three-word sentence determines its last word."""
    rng = random.Random(0)

    def make_text(shift: int) -> str:
        pair_ids = rng.sample(range(8), 8) * 4
        return " ".join(
            f"open{pair_id} then close{(pair_id + shift) % 8}" for pair_id in pair_ids
        )

    rows = [(id, make_text(shift=0)) for id in range(600)] + [
        (-1, make_text(shift=0)),
        (-2, make_text(shift=1)),
    ]
    scores = collect_by_key(
        score_documents(documents(spark, rows), F.col("doc_id") < 0),
        "doc_id",
        "score",
        "base_score",
    )
    (matched_score, matched_baseline), (mismatched_score, mismatched_baseline) = (
        scores[-1],
        scores[-2],
    )
    assert matched_baseline == pytest.approx(mismatched_baseline)
    assert mismatched_score < 2 * matched_score and matched_baseline < 2 * matched_score


def test_untrained_model_matches_unigram_baseline(spark):
    settings = ModelSettings(common_words=20, endings=1, rounds=0, shared_words=50)
    for row in collect_rows(
        score_documents(
            documents(spark, make_edge_case_documents()), F.col("doc_id") > 6, settings
        )
    ):
        assert row["score"] == pytest.approx(row["base_score"], rel=1e-5)


def test_model_outperforms_unigram_baseline_on_held_out_sample(spark, sample_dir):
    corpus = collect_by_key(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ).items()
    actual = collect_rows(queries.language_model_scores(spark, sample_dir))
    score_ratios = [row.pop("score") / row["base_score"] for row in actual]
    assert_same_rows(
        actual,
        expected_unigram_metrics(
            corpus, lambda id: zlib.crc32(str(id).encode()) % 10 == 0
        ),
    )
    assert (
        np.median(
            [ratio for ratio, row in zip(score_ratios, actual) if row["held_out"]]
        )
        < 0.95
    )
