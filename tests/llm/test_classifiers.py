"""Tests for the toxicity, quality and language models, evaluated on held-out documents."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.llm import queries
from meterlake.llm.language_id import LanguageFilters
from meterlake.llm.quality_model import QualityModel
from meterlake.llm.toxicity import ToxicityModel
from meterlake.llm.training import Features, SampleBounds, labelled_sample
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_records,
    with_conflicting_columns,
)
from tests.rows import values


def results(docs_df, score_col) -> list:
    return [
        row["score"]
        for row in collect_sorted_records(
            docs_df.withColumn("score", score_col), "doc_id"
        )
    ]


def held_out(spark, corpus_dir, scores_df, label_col) -> tuple[np.ndarray, np.ndarray]:
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    joined_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    return tuple(
        np.array(column) for column in zip(*values(joined_df, "predicted", label_col))
    )


def test_labelled_sample_respects_bounds_regardless_of_partitioning(spark):
    docs_df = documents(
        spark, ["x" * 10] * 50 + ["x" * 500], mark=[None, 7] + [0, 1] * 24 + [1]
    )
    duplicated_df = docs_df.union(docs_df).repartition(7)
    assert (
        labelled_sample(duplicated_df, duplicated_df, "mark", SampleBounds()).count()
        == 49
    )
    assert (
        labelled_sample(docs_df, docs_df, "mark", SampleBounds(max_rows=5)).count() == 5
    )
    byte_limited_df = labelled_sample(
        docs_df, docs_df, "mark", SampleBounds(max_bytes=205)
    )
    assert values(byte_limited_df, "text") == ["x" * 10] * 20
    resampled_df = labelled_sample(
        duplicated_df, docs_df, "mark", SampleBounds(max_bytes=205)
    )
    assert values(byte_limited_df, "doc_id") == values(resampled_df, "doc_id")


def test_toxicity_learns_unigrams_and_skip_grams_with_sparse_weights(spark):
    # Synthetic toxic patterns: a unigram, and two benign words that are toxic only as a skip-gram
    # with one word between them.
    def make_text(n: int) -> str:
        filler = generate_text(-n, 1)
        phrases = [
            "Grobnik!",
            f"go {filler} yourself",
            f"yourself {filler} go",
            "go",
            "yourself",
            "",
        ]
        return f"{generate_text(n, 20)} {phrases[n % 6]} {generate_text(n + 0.5, 20)}"

    docs_df = documents(
        spark, map(make_text, range(1800)), toxic=[int(n % 6 < 2) for n in range(1800)]
    )
    model = ToxicityModel.fit(
        with_conflicting_columns(docs_df, "label", "input"),
        docs_df.filter("doc_id < 1500"),
    )
    assert len(model.weights) < 1000
    retained_ids = values(model.drop_toxic(docs_df.filter("doc_id >= 1500")), "doc_id")
    assert retained_ids == [n for n in range(1500, 1800) if n % 6 >= 2]

    toxic_suffix_text = "harmless " * 300_000 + "grobniks, GROBNIK"
    *edge_case_scores, toxic_score = results(
        documents(spark, [*EDGE_CASE_TEXTS, toxic_suffix_text]), model.score()
    )
    assert (
        all(0 <= score < 0.5 for score in edge_case_scores)
        and edge_case_scores[0] == edge_case_scores[1]
        and toxic_score > 0.5
    )


def test_toxicity_on_held_out_documents(spark, large_folder):
    scores_df = queries.toxicity_scores(spark, large_folder)
    predicted, labels = held_out(spark, large_folder, scores_df, "toxic")
    assert predicted[labels == 1].mean() > 0.85 and predicted[labels == 0].mean() < 0.01


def test_sum_of_squares_identity_matches_explicit_pairwise_interactions():
    rng = np.random.default_rng(1)
    model = QualityModel(rng.normal(size=20), rng.normal(size=(20, 4)))
    features = Features(
        np.repeat([0, 1, 2], [1, 6, 9]), rng.permutation(16), rng.random(16)
    )
    expected = [
        model.weights[columns] @ x
        + sum(
            model.vectors[i] @ model.vectors[j] * x_i * x_j
            for (i, x_i), (j, x_j) in itertools.combinations(zip(columns, x), 2)
        )
        for columns, x in features.by_row(3)
    ]
    assert model.margins(features, 3) == pytest.approx(expected)


def test_quality_learns_nonlinear_feature_interaction(spark):
    # XOR labels: numeric text is high quality only in tables, and prose only outside them.
    def make_text(n: int) -> str:
        return (
            generate_text(n, 40)
            if n % 2
            else " ".join(str(n * k % 997) for k in range(40))
        )

    kinds = ["table", "table", None, None] * 300
    docs_df = documents(
        spark, map(make_text, range(1200)), kind=kinds, quality=[1, 0, 0, 1] * 300
    )
    docs_df = with_conflicting_columns(docs_df, "tags", "hash", "score")
    model = QualityModel.fit(
        docs_df, docs_df.filter("doc_id < 1000"), metadata=["kind"]
    )
    held_out_scores = results(docs_df.filter("doc_id >= 1000"), model.score())
    assert [round(score) for score in held_out_scores] == [1, 0, 0, 1] * 50

    edge_case_df = documents(
        spark, [*EDGE_CASE_TEXTS, generate_text(1, 300_000)]
    ).withColumn("kind", F.lit("new"))
    scores = results(edge_case_df, model.score())
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]


def test_quality_on_held_out_documents(spark, large_folder):
    scores_df = queries.quality_scores(spark, large_folder)
    predicted, labels = held_out(spark, large_folder, scores_df, "quality")
    assert predicted[labels == 1].mean() > 0.99 and predicted[labels == 0].mean() < 0.05


def test_language_id_supports_multiple_bit_planes(spark):
    alphabets = [
        [chr(0x4E00 + 3 * language + k) for k in range(6)] for language in range(11)
    ]
    texts = [generate_text(n, 30, alphabets[n % 11]) for n in range(330)]
    labels = [f"l{n % 11}" for n in range(330)]
    docs_df = with_conflicting_columns(
        documents(spark, texts, lang=labels), "gram", "n"
    )
    model = LanguageFilters.fit(docs_df.filter("doc_id < 220"))
    assert (
        results(docs_df.filter("doc_id >= 220"), model.identify().lang) == labels[220:]
    )


def test_language_id_corrects_for_saturated_filter_false_positives(spark):
    large_alphabet, small_alphabet, unseen_alphabet = (
        [chr(0x4E00 + k) for k in range(*r)] for r in ((40,), (50, 53), (60, 99))
    )
    docs_df = documents(
        spark,
        [generate_text(1, 400, large_alphabet), generate_text(2, 400, small_alphabet)],
        lang=["many", "few"],
    )
    model = LanguageFilters.fit(docs_df, slot_bits=12)
    assert model.false_positive_rates[model.languages.index("many")] > 0.4
    mixed_df = documents(
        spark,
        [
            f"{generate_text(3, 200, small_alphabet)} {generate_text(4, 800, unseen_alphabet)}"
        ],
    )
    assert results(mixed_df, model.identify().lang) == ["few"]


def test_language_is_undetermined_for_texts_without_letters(spark):
    texts = [*EDGE_CASE_TEXTS, "x", generate_text(1, 300_000)]
    docs_df = documents(
        spark, texts, lang=["none", "none", "none", None] + ["en"] * (len(texts) - 4)
    )
    model = LanguageFilters.fit(docs_df.union(docs_df))
    assert model.languages == ("en",)
    for text, prediction in zip(texts, results(docs_df, model.identify()), strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert prediction["lang"] == ("en" if has_letter else "und")
        assert 0 <= prediction["score"] <= has_letter


def test_language_id_on_held_out_documents(spark, sample_folder):
    predictions_df = queries.document_languages(spark, sample_folder).filter("held_out")
    joined_df = predictions_df.join(
        spark.read.parquet(f"{sample_folder}/documents.parquet"), "doc_id"
    )
    assert np.mean([a == b for a, b in values(joined_df, "lang", "lang_pred")]) > 0.98


def test_models_fit_on_empty_data_return_default_predictions(spark):
    docs_df = documents(spark, ["some text"], toxic=[1], quality=[1])
    empty_df = docs_df.limit(0)
    prediction_cols = [
        ToxicityModel.fit(empty_df, empty_df).score(),
        QualityModel.fit(empty_df, empty_df).score(),
        LanguageFilters.fit(empty_df).identify().lang,
    ]
    assert tuple(docs_df.select(*prediction_cols).first()) == (
        0,
        pytest.approx(0.5, abs=0.01),
        "und",
    )
    assert empty_df.select(*prediction_cols).isEmpty()
