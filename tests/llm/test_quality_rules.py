import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendmart.llm import quality_rules, queries
from spendmart.llm.quality_rules import (
    assess_documents,
    filter_by_quality_rules,
    fit_log_ratio_weights,
)
from tests.llm.support import (
    documents,
    junk,
    make_edge_case_documents,
    prose,
    uses_python_workers,
    split_words,
)
from tests.support import assert_same_rows, collect_by_key, column

NEUTRAL = [0]


def reference_metrics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    }


def ids(spark, values):
    return spark.createDataFrame(pa.table({"doc_id": pa.array(values, pa.int64())}))


def test_quality_metrics_match_reference(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "A\n", "c\t"], k=rng.randrange(12)))
        for _ in range(300)
    ]
    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        unique_words[1:],
        unique_words,
        unique_words[:25] + ["x"] * 25,
        unique_words[:25] + ["x"] * 26,
    ]
    rows = [
        *make_edge_case_documents(),
        *enumerate([*repetitive_texts, *map(" ".join, boundary_cases)], 1000),
    ]
    assessed_df = assess_documents(documents(spark, rows), NEUTRAL)

    expected = [
        {"doc_id": id, "likeness": 0.0} | reference_metrics(text) for id, text in rows
    ]
    assert_same_rows(
        assessed_df, [row | {"kept": not row["base_failed"]} for row in expected]
    )
    assert [row["base_failed"] for row in expected[-4:]] == [True, False, False, True]
    assert not uses_python_workers(assessed_df)


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    words_df = spark.range(300_000).select(
        F.md5(F.col("id").cast("string")).alias("word")
    )
    hash_groups_df = words_df.groupBy(F.hash("word", F.lit("b"), F.lit("c"))).agg(
        F.collect_list("word").alias("words")
    )
    first, second = hash_groups_df.filter("size(words) = 2").first().words
    rows = [
        (1, f"{first} b c {second} b c"),
        (2, f"{first} b c {second} b c x {first} b c"),
    ]
    assert collect_by_key(
        assess_documents(documents(spark, rows), NEUTRAL), "doc_id", "n_repeat_words"
    ) == {1: 0, 2: 6}


@pytest.mark.parametrize("max_broadcast_ids", [0, 100], ids=["shuffled", "broadcast"])
def test_likeness_is_mean_log_ratio_of_target_and_raw_models(
    spark, monkeypatch, max_broadcast_ids
):
    monkeypatch.setattr(quality_rules, "MAX_BROADCAST_IDS", max_broadcast_ids)
    texts = {1: "a b a c", 2: "b a b", 3: "x x x x a", 4: None}
    ngrams = {
        id: [*split_words(text), *zip([None, *split_words(text)], split_words(text))]
        for id, text in texts.items()
    }
    target_counts = Counter(ngrams[1] + ngrams[2])
    raw_counts = Counter(ngrams[1] + ngrams[2] + ngrams[3])

    def log_ratio(ngram) -> float:
        return math.log(
            (target_counts[ngram] + 1)
            / (raw_counts[ngram] * target_counts.total() / raw_counts.total() + 1)
        )

    docs_df = documents(spark, texts.items())
    weights = fit_log_ratio_weights(
        docs_df, ids(spark, [1, 2, 2, None, 9]), min_deviations=0
    )
    actual = collect_by_key(assess_documents(docs_df, weights), "doc_id", "likeness")
    assert actual == pytest.approx(
        {
            id: sum(map(log_ratio, doc_ngrams)) / max(len(doc_ngrams), 1)
            for id, doc_ngrams in ngrams.items()
        },
        abs=1e-4,
    )


def test_filter_removes_low_quality_documents_and_is_idempotent(spark):
    docs_df = documents(
        spark, [(id, (prose if id % 5 else junk)(id, 300)) for id in range(200)]
    )
    clean_ids = [id for id in range(200) if id % 5]
    for _ in range(2):
        filtered_df = filter_by_quality_rules(
            docs_df,
            fit_log_ratio_weights(docs_df, ids(spark, clean_ids[::3]), buckets=4096),
        )
        assert (column(filtered_df, "doc_id"), filtered_df.columns) == (
            clean_ids,
            docs_df.columns,
        )
        docs_df = docs_df.filter(F.col("doc_id").isin(clean_ids))


@pytest.mark.parametrize(
    "rows", [[(1, prose(1, 60))], []], ids=["nothing trusted", "no documents"]
)
def test_likeness_rejects_nothing_without_trusted_documents(spark, rows):
    docs_df = documents(spark, rows)
    assert filter_by_quality_rules(
        docs_df, fit_log_ratio_weights(docs_df, ids(spark, []))
    ).count() == len(rows)


def test_retains_high_quality_and_drops_most_low_quality_sample_documents(
    spark, sample_dir
):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    assessed_df = queries.quality_verdicts(spark, sample_dir).join(labels_df, "doc_id")
    retention_df = (
        assessed_df.filter("quality = 0 OR NOT base_failed")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept)) AS kept"))
    )
    retention_rates = collect_by_key(retention_df, "quality", "kept")
    assert retention_rates[1] == 1 and retention_rates[0] < 0.2
