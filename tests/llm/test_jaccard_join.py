"""Tests for the shingle join and connected components against a brute-force all-pairs baseline."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from meterlake.llm import queries, set_join, staging
from meterlake.llm.components import component_roots
from meterlake.llm.jaccard_join import FragmentJoin, ShingleJoin
from meterlake.operators import joins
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


def shingles(text: str | None) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words}


def expected_groups(texts: dict[int, str | None]) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    roots, _ = brute_force_groups(shingle_sets)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in shingle_sets
    )


@pytest.fixture(scope="module")
def tangled() -> dict[int, str | None]:
    """Return a deduplication test corpus keyed by document ID.

    Covers edge-case texts, duplicates, a loosely similar cluster, a transitive chain, a shared
    passage and pairs at the similarity threshold.
    """
    base_text = generate_text("family", 90)
    chain_words = generate_text("chain", 400).split()
    long_text = generate_text("long", 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_words(long_text, 1, 50),
        base_text.upper(),
        base_text.title(),
    ]
    texts += [replace_words(base_text, n, n % 5) for n in range(120)]
    texts += [" ".join(chain_words[n : n + 100]) for n in range(0, 300, 7)]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(n, 3 + n // 4)}"
        for n in range(40)
    ]
    texts += [
        " ".join(generate_text("edge", 200).split()[: 4 + size])
        for size in (100, 80, 63)
    ]
    return dict(zip(random.Random(1).sample(range(-500, 500), len(texts)), texts))


def test_groups_match_brute_force(spark, tangled):
    docs_df = documents(spark, tangled.values(), doc_id=list(tangled)).repartition(5)
    groups_df = ShingleJoin().groups(
        with_conflicting_columns(docs_df, "id", "size", "items", "component_id")
    )
    assert values(groups_df, *groups_df.columns) == expected_groups(tangled)


def test_links_and_members_cover_all_similar_pairs(spark, tangled):
    links_df, members_df = ShingleJoin().links(
        documents(spark, tangled.values(), doc_id=list(tangled))
    )
    representatives = dict(values(members_df, "doc_id", "representative"))
    _, pairs = brute_force_groups(
        {doc_id: shingles(text) for doc_id, text in tangled.items()}
    )
    assert all(
        (representatives[a] == representatives[b]) == (similarity == 1)
        for (a, b), similarity in pairs.items()
    )
    expected = {
        (*sorted(map(representatives.get, pair)), s)
        for pair, s in pairs.items()
        if s < 1
    }
    assert values(links_df, "a", "b", "similarity") == sorted(expected)


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs checked for overlap in each round."""
    pair_counts = []
    original_overlaps = FragmentJoin._overlaps

    def overlaps_spy(join, pairs, left, right):
        pair_counts.append(pairs.count())
        return original_overlaps(join, pairs, left, right)

    monkeypatch.setattr(FragmentJoin, "_overlaps", overlaps_spy)
    return pair_counts


def test_comparisons_are_bounded_for_large_tight_and_loose_clusters(spark, compared):
    def apply_unique_edits(text: str, seed: int) -> str:
        return replace_words(text, seed, 3).replace("edit", f"edit{seed}")

    tight_base = generate_text("close", 200)
    loose_base = generate_text("loose", 150)
    tight_cluster = [replace_words(tight_base, n, 2) for n in range(1500)]
    loose_cluster = {n: apply_unique_edits(loose_base, n) for n in range(1500, 2700)}
    groups = ShingleJoin().groups(
        documents(spark, [*tight_cluster, *loose_cluster.values()])
    )
    groups = values(groups, *groups.columns)
    assert {row[2] for row in groups[:1500]} == {0} and groups[
        1500:
    ] == expected_groups(loose_cluster)
    assert sum(compared) < 10 * len(groups)


def test_drop_duplicates_matches_brute_force_with_broadcast_disabled(
    spark, monkeypatch
):
    for module in (staging, joins):
        monkeypatch.setattr(module, "MAX_BROADCAST_KEYS", -1)
    monkeypatch.setattr(set_join, "_COMMON_ITEM_SETS", 30)
    monkeypatch.setattr(set_join, "_PAIRS_PER_BLOCK", 3)
    texts = {n: replace_words(generate_text("family", 90), n, n % 5) for n in range(40)}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        retained_ids = values(
            ShingleJoin().drop_duplicates(documents(spark, texts.values())), "doc_id"
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert retained_ids == sorted({root for *_, root in expected_groups(texts)})


def test_handles_duplicate_and_null_ids(spark):
    docs_df = documents(
        spark, ["a", "b", "b", "b", "c", "c"], doc_id=[1, 1, 2, None, 3, 3]
    )
    deduped_df = ShingleJoin().drop_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and values(deduped_df, "doc_id") == [
        None,
        1,
        1,
        3,
        3,
    ]


def test_empty_input_returns_no_groups(spark):
    assert ShingleJoin().groups(documents(spark, [])).isEmpty()


def test_connected_components_handle_chains_stars_self_loops_and_duplicate_edges(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(500, 600)),
        (700, 700),
        (500, 999),
    ]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
    expected = [(n, 0) for n in range(1, 200)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    assert values(component_roots(edges_df).rows, "id", "root") == expected


def test_near_duplicate_groups_query_matches_brute_force(spark, sample_folder):
    docs = collect_sorted_records(
        spark.read.parquet(f"{sample_folder}/documents.parquet"), "doc_id"
    )
    groups_df = queries.near_duplicate_groups(spark, sample_folder)
    assert values(groups_df, *groups_df.columns) == expected_groups(
        {d["doc_id"]: d["text"] for d in docs}
    )
