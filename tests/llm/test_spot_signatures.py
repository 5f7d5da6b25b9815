"""Tests for spot signatures against a pure Python reference implementation."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from meterlake.llm.spot_signatures import (
    COMMON_WORDS,
    SpotSignatures,
    as_fingerprint,
    jaccard_similarity,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    brute_force_groups,
    documents,
    replace_words,
    generate_text,
    collect_sorted_records,
    with_conflicting_columns,
)
from tests.rows import values


def spots(text: str | None, chain: int = 2, distance: int = 1) -> set:
    lowered = (text or "").lower()
    words = re.findall(r"(?:[^\W_]|[̀-ͯ])+", lowered) or lowered.split()
    anchors = [index for index, word in enumerate(words) if word in COMMON_WORDS]
    signatures = set()
    for index in anchors or range(len(words)):
        content_words = [
            word for word in words[index + 1 : index + 50] if word not in COMMON_WORDS
        ]
        signatures.add((words[index], *content_words[distance - 1 :: distance][:chain]))
    return signatures


@pytest.mark.parametrize(("chain", "distance", "at_least"), [(2, 1, 0.0), (3, 2, 0.5)])
def test_signature_jaccard_similarity_matches_reference(
    spark, chain, distance, at_least
):
    base = generate_text("base", 150)
    long = generate_text("long", 50_000)
    pairs = [(base, replace_words(base, n, n)) for n in range(0, 60, 4)] + [
        (long, long[:100_000])
    ]
    pairs += [(a, b) for a in [*EDGE_CASE_TEXTS, "?! ##"] for b in EDGE_CASE_TEXTS]
    extractor = SpotSignatures(chain=chain, distance=distance)
    df = documents(spark, [a for a, _ in pairs], other=[b for _, b in pairs]).select(
        "doc_id",
        extractor.signatures().alias("a"),
        extractor.signatures("other").alias("b"),
    )
    left, right = F.col("a"), F.col("b")
    same_fingerprint = as_fingerprint(left) == as_fingerprint(right)
    scored_df = df.withColumns(
        {"near": jaccard_similarity(left, right, at_least), "same": same_fingerprint}
    )
    for row, pair in zip(
        collect_sorted_records(scored_df, "doc_id"), pairs, strict=True
    ):
        a, b = (spots(text, chain, distance) for text in pair)
        similarity = len(a & b) / len(a | b) if a | b else 1.0
        assert (len(row["a"]), row["same"]) == (len(a), a == b)
        assert row["near"] == (similarity if similarity >= at_least else 0)


def test_fingerprint_ignores_boilerplate_without_stopwords(spark):
    docs = documents(
        spark,
        [
            generate_text(1, 80),
            "Home | News | Contact\n" + generate_text(1, 80).upper(),
        ],
    )
    assert (
        docs.select(as_fingerprint(SpotSignatures().signatures())).distinct().count()
        == 1
    )


def test_length_partitioned_join_matches_brute_force(spark):
    words = generate_text("base", 400).split()
    texts = [
        " ".join(words[:length]) for length in range(8, 400, 9)
    ] + EDGE_CASE_TEXTS * 2
    texts += [replace_words(generate_text("other", 120), n, n % 9) for n in range(50)]
    docs = documents(
        spark, [*texts, texts[0], "no id"], doc_id=[*range(len(texts)), 0, None]
    )
    join = SpotSignatures().near_duplicates(
        with_conflicting_columns(docs, "id", "items")
    )
    roots, similarities = brute_force_groups(dict(enumerate(map(spots, texts))))
    assert dict(values(join.groups(), "id", "root")) == roots
    representatives = dict(values(join.members, "id", "representative"))
    edges = {
        tuple(sorted(map(representatives.get, pair)))
        for pair, s in similarities.items()
        if s < 1
    }
    assert values(join.links(), "a", "b") == sorted(edges)


def test_empty_input_produces_no_groups(spark):
    assert SpotSignatures().near_duplicates(documents(spark, [])).groups().isEmpty()
