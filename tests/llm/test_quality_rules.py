"""Tests for quality statistics and robust estimates against Python and NumPy references."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterlake.llm import queries, robust
from meterlake.llm.quality_rules import COUNTS, QualityRules, text_statistics
from meterlake.llm.robust import MinimumCovarianceDeterminant, chi_square_quantile
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_records,
    with_conflicting_columns,
)
from tests.rows import values


def expected_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def estimate(
    spark, floor: float, support_fraction: float, **groups: np.ndarray
) -> list[dict]:
    group_names = [name for name, points in groups.items() for _ in points]
    table = pa.table(
        {"group": group_names, "x": np.vstack(list(groups.values())).tolist()}
    )
    estimator = MinimumCovarianceDeterminant([floor, floor], support_fraction)
    return collect_sorted_records(
        estimator.fit(spark.createDataFrame(table)).table, "group"
    )


def test_text_statistics_match_reference_counts(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "spam " * 100_000, generate_text("long", 100_000)]
    texts += [
        "".join(rng.choices("ab#é   \n\n\r", k=rng.randrange(80))) for _ in range(300)
    ]
    actual = values(text_statistics(documents(spark, texts)), "doc_id", *COUNTS)
    assert actual == [
        (doc_id, *expected_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_chi_square_quantiles_match_reference_values():
    actual = [chi_square_quantile(*args) for args in ((0.95, 1), (0.5, 2), (0.999, 6))]
    assert actual == pytest.approx([3.8415, 1.3863, 22.4577], abs=1e-4)


def test_estimates_are_robust_to_outliers_and_match_exhaustive_search(spark):
    rng = np.random.default_rng(2)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    clean = rng.multivariate_normal([3, -1], covariance, 4000)
    large = np.vstack([clean, rng.normal([9, -7], 0.5, (2000, 2))])
    small = np.vstack([rng.normal(0, 1, (9, 2)), rng.normal(12, 6, (6, 2))])
    clean_fit, large_fit, small_fit = estimate(
        spark, 1e-3, 0.6, a=clean, b=large, c=small
    )

    cholesky = np.zeros((2, 2))
    cholesky[np.tril_indices(2)] = clean_fit["factor"]
    assert cholesky @ cholesky.T == pytest.approx(covariance, abs=0.12)
    assert large_fit["center"] == pytest.approx([3, -1], abs=0.1)
    subsets = map(np.array, itertools.combinations(small, 9))
    best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
    assert small_fit["center"] == pytest.approx(best_subset.mean(axis=0))


def test_skewed_group_is_split_when_estimates_are_too_large_to_broadcast(spark):
    estimates_df = spark.range(100).selectExpr(
        "string(id) AS group", "array(double(id)) AS center", "array(2d) AS factor"
    )
    # 90% of the points are duplicates in group 0, and the last group has no estimate.
    points_df = spark.range(1000).selectExpr(
        "id", "string(greatest(id - 899, 0)) AS group", "array(4d) AS x"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        distances_df = robust.Estimates(estimates_df, 10**6, 1).distances(
            points_df, how="left"
        )
        actual = collect_sorted_records(
            distances_df.withColumn("task", F.spark_partition_id()), "id"
        )
    finally:
        for name in settings:
            spark.conf.unset(name)
    expected = (
        [4.0] * 900 + [(4 - center) ** 2 / 4 for center in range(1, 100)] + [None]
    )
    assert [row["distance"] for row in actual] == expected
    assert max(Counter(row["task"] for row in actual).values()) < 450


def test_outliers_are_detected_per_source(spark):
    def make_word_list(seed: int) -> str:
        return " | ".join(dict.fromkeys(generate_text(seed, 80).split()))

    rows = [(generate_text(n, 80), "essays", True) for n in range(70)]
    rows += [(make_word_list(n), None, True) for n in range(25)]
    rows += [(make_word_list(n), "essays", False) for n in range(8)]
    rows += [(generate_text(n, 80).upper(), "essays", False) for n in range(8)]
    # A source with only two documents falls back to the language-level estimate.
    rows += [(generate_text(1, 80), "tiny", True), (make_word_list(1), "tiny", False)]
    rows += [
        (generate_text(1, 50), "essays", True),
        (generate_text(1, 49), "essays", False),
    ]
    rows += [(text, "essays", False) for text in [*EDGE_CASE_TEXTS, "again and " * 50]]
    texts, sources, keep_mask = zip(*rows)
    docs = documents(spark, texts, source=sources, lang=[None] * len(rows))
    docs = with_conflicting_columns(docs, "kept", "x", "group", "words", "n_words")
    filtered_df = QualityRules(min_group=20).drop_rejected(docs.union(docs.limit(1)))
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id") == [0, *np.flatnonzero(keep_mask)]


@pytest.mark.parametrize(
    ("texts", "kept"),
    [([], []), ([None], [False]), ([generate_text(1, 60)] * 3, [True] * 3)],
)
def test_handles_empty_and_zero_variance_input(spark, texts, kept):
    assert values(QualityRules().assess(documents(spark, texts)), "kept") == kept


def test_quality_rule_results_match_labels(spark, large_folder):
    labels_df = spark.read.parquet(f"{large_folder}/labels.parquet")
    assessed_df = queries.quality_rule_results(spark, large_folder).filter(
        "NOT base_failed"
    )
    keep_mask, quality = np.array(
        values(assessed_df.join(labels_df, "doc_id"), "kept", "quality")
    ).T
    assert (
        keep_mask[quality == 1].mean() > 0.995 and keep_mask[quality == 0].mean() < 0.02
    )
