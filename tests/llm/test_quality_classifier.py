import zlib

import numpy as np
import pyarrow as pa
import pytest

from spendmart.llm import queries
from spendmart.llm.boosting import BoostingParams, fit_forest
from spendmart.llm.quality_classifier import (
    FEATURE_NAMES,
    extract_document_features,
    filter_by_quality_score,
    predict_quality_scores,
    extract_text_features,
    train_classifier,
    train_on_documents,
)
from spendmart.storage.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    make_edge_case_documents,
    prose,
)
from tests.support import collect_by_key, column, collect_rows

pytestmark = pytest.mark.usefixtures("side_by_side")


def make_labels_df(spark, rows: list[tuple]):
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


@pytest.fixture(scope="module")
def ring():
    """Return points labelled 1 inside a circle, so no single split separates the classes. The third feature is noise."""
    features = np.random.default_rng(0).normal(size=(6000, 3))
    return features, (np.hypot(features[:, 0], features[:, 1]) < 1.2).astype(int)


def test_forest_learns_nonlinear_decision_boundary(ring):
    features, labels = ring
    probabilities = fit_forest(features[:4000], labels[:4000]).probabilities(
        features[4000:]
    )
    assert ((probabilities >= 0.5) == labels[4000:]).mean() > 0.97


def test_vectorized_prediction_matches_per_tree_traversal(ring):
    features, labels = ring
    forest = fit_forest(features, labels, BoostingParams(trees=5, depth=3))

    def get_leaf_value(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= 7:
            return forest.leaf[tree, node - 7]
        goes_right = row[forest.feature[tree, node]] > forest.threshold[tree, node]
        return get_leaf_value(row, tree, 2 * node + (2 if goes_right else 1))

    log_odds = np.array(
        [
            forest.bias + sum(get_leaf_value(row, tree) for tree in range(5))
            for row in features[:200]
        ]
    )
    assert forest.probabilities(features[:200]) == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )


@pytest.mark.parametrize(
    ("labels", "side"), [([], 0), ([1] * 5, 1), ([0], -1), ([0, 1], 0)]
)
def test_predictions_are_constant_when_no_split_is_possible(labels, side):
    forest = fit_forest(np.ones((len(labels), 2)), np.array(labels, int))
    assert np.sign(
        forest.probabilities(np.array([[1.0, 1.0], [-9.0, 9.0]])) - 0.5
    ).tolist() == [side, side]


def test_features_are_computed_independently_per_text():
    batch_features = extract_text_features(pa.array(EDGE_CASE_TEXTS[1:]))
    assert batch_features.tolist() == [
        extract_text_features(pa.array([text]))[0].tolist()
        for text in EDGE_CASE_TEXTS[1:]
    ]
    assert np.isfinite(batch_features).all() and not batch_features[0].any()

    actual = dict(
        zip(
            FEATURE_NAMES,
            extract_text_features(pa.array(["go GO on\n\nend!\nend!"]))[0],
            strict=True,
        )
    )
    expected = {
        "uppercase_share": 2 / 19,
        "words": 5,
        "doubled_word_share": 0.4,
        "lines": 3,
        "top_line_share": 2 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_filters_low_quality_documents_despite_edge_cases_and_invalid_labels(spark):
    corpus = [
        (1000 + id, (junk if id % 4 == 0 else prose)(id, 40 + id)) for id in range(240)
    ]
    labels = [(id, int(id % 4 != 0)) for id, _ in corpus[:100]]
    labels += [(1001, None), (None, 0), (5, 7), (9999, 0), (1003, 1)]
    docs_df = documents(spark, corpus + make_edge_case_documents())
    features_df = materialize(extract_document_features(docs_df))
    forest = train_classifier(features_df, make_labels_df(spark, labels), max_rows=60)

    scores = collect_rows(predict_quality_scores(features_df, forest))
    assert len(scores) == len(corpus + make_edge_case_documents()) and all(
        0 <= row["score"] <= 1 for row in scores
    )
    filtered_df = filter_by_quality_score(docs_df, forest)
    retained_ids = set(column(filtered_df, "doc_id"))
    assert filtered_df.columns == docs_df.columns
    assert retained_ids == {row["doc_id"] for row in scores if row["score"] >= 0.5}
    assert retained_ids & dict(corpus).keys() == {id for id, _ in corpus if id % 4}

    retrained = train_classifier(
        features_df.repartition(5), make_labels_df(spark, labels[::-1]), max_rows=60
    )
    assert retrained.leaf.tolist() == forest.leaf.tolist()
    assert (
        train_on_documents(
            docs_df, make_labels_df(spark, labels), max_rows=60
        ).leaf.tolist()
        == forest.leaf.tolist()
    )


def test_empty_input_returns_no_scores(spark):
    features_df = extract_document_features(documents(spark, []))
    assert predict_quality_scores(
        features_df, train_classifier(features_df, make_labels_df(spark, []))
    ).isEmpty()


def test_predicts_held_out_sample_labels_without_leakage(spark, sample_dir):
    predictions = collect_by_key(
        queries.quality_predictions(spark, sample_dir),
        "doc_id",
        "held_out",
        "predicted",
    )
    held_out = {id for id in predictions if zlib.crc32(str(id).encode()) % 3 == 1}
    assert {
        id for id, (is_held_out, _) in predictions.items() if is_held_out
    } == held_out
    assert held_out.isdisjoint(
        column(queries.read_training_labels(spark, sample_dir), "doc_id")
    )

    labels = collect_by_key(
        queries.read_table(spark, sample_dir, "labels"), "doc_id", "quality"
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predictions[id][1] == label
                    for id in held_out
                    if labels.get(id) == label
                ]
            )
            >= 0.9
        )
