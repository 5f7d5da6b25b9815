"""Tests for sequence packing, validated against tokenizer output and exhaustive search."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterlake.llm import packing, queries
from meterlake.llm.corpus import tokenizer_file
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_records,
    with_conflicting_columns,
)


def min_sequence_count(lengths: list[int], capacity: int) -> int:
    @cache
    def solve(remaining: tuple[int, ...]) -> tuple[int, int]:
        """Return the minimum sequence count and, for that count, the last one's minimum length."""
        candidates = []
        for i, length in enumerate(remaining):
            count, used = solve(remaining[:i] + remaining[i + 1 :])
            fits = used + length <= capacity
            candidates.append((count, used + length) if fits else (count + 1, length))
        return min(candidates, default=(0, capacity))

    return solve(tuple(sorted(lengths)))[0]


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.integers(1, 9).flatmap(
        lambda min_length: st.lists(st.integers(min_length, 22), max_size=9)
    )
)
def test_fix_dominant_sets_preserves_optimal_sequence_count(lengths):
    counts = np.bincount(np.array(lengths, int), minlength=31)
    fixed_sets = packing.fix_dominant_sets(counts)
    remaining = np.repeat(np.arange(31), counts).tolist()
    assert sorted(sum(fixed_sets, remaining)) == sorted(lengths) and all(
        sum(fixed_set) <= 30 for fixed_set in fixed_sets
    )
    assert len(fixed_sets) + min_sequence_count(remaining, 30) == min_sequence_count(
        lengths, 30
    )


def test_fix_dominant_sets_finds_singletons_pairs_and_triples():
    counts = np.bincount([99, 70, 30, 60, 20, 18, 21], minlength=101)
    assert packing.fix_dominant_sets(counts) == [[99], [70, 30], [60, 21, 18], [20]]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_round_trip_all_documents(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text("long", 30_000),
        "x" * 5000,
    ]
    texts += [generate_text(n, n) for n in range(40)]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "ids", "piece", "length"
    )
    pieces_df = packing.tokenize_into_pieces(
        docs_df, tokenizer_file(vocabulary), end_id=1, capacity=64
    )
    packed_df = packing.pack(
        with_conflicting_columns(pieces_df, "row", "pool", "id", "offset"), 64, 500
    )

    actual = {}
    for sequence in collect_sorted_records(
        packing.build_sequences(packed_df), "sequence_id"
    ):
        token_ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert len(token_ids) == sequence["length"] <= 64
        for piece in sequence["pieces"]:
            actual[piece["doc_id"], piece["piece"]] = token_ids[piece["offset"] :][
                : piece["length"]
            ]
    tokenizer = Tokenizer.from_file(tokenizer_file(vocabulary))
    expected = {}
    for doc_id, text in enumerate(texts):
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected |= {
            (doc_id, n // 64): token_ids[n : n + 64]
            for n in range(0, len(token_ids), 64)
        }
    assert actual == expected


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = documents(spark, ["one", "one", "two words"], doc_id=[5, 5, None])
    plan_rows = collect_sorted_records(queries.packing_plan(docs_df), "offset")
    assert [(row["doc_id"], row["offset"]) for row in plan_rows] == [
        (None, 0),
        (5, 3),
        (5, 5),
    ]
    assert queries.packing_plan(docs_df.limit(0)).isEmpty()


def test_pieces_with_same_doc_id_are_distributed_across_pools(spark):
    pieces_df = spark.range(4000).selectExpr(
        "bigint(NULL) AS doc_id", "0 AS piece", "4L AS length"
    )
    packed_rows = collect_sorted_records(
        packing.pack(pieces_df, capacity=8, pieces_per_pool=500), "sequence_id"
    )
    pool_sizes = Counter(row["sequence_id"] >> 32 for row in packed_rows)
    assert pool_sizes.total() == 4000 and max(pool_sizes.values()) < 1000


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.pack_lengths(np.array([3, 9]), 8)


def test_packed_pieces_query_has_near_optimal_sequence_count(spark, sample_folder):
    packed_rows = collect_sorted_records(
        queries.packed_pieces(spark, sample_folder), "doc_id", "piece"
    )
    lower_bound = math.ceil(sum(row["length"] for row in packed_rows) / 4096)
    assert len({row["sequence_id"] for row in packed_rows}) <= lower_bound + 1

    first_doc = collect_sorted_records(
        spark.read.parquet(f"{sample_folder}/documents.parquet"), "doc_id"
    )[0]
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.WORD_TOKENIZER))
    token_ids = tokenizer.encode(first_doc["text"], add_special_tokens=False).ids + [1]
    assert packed_rows[0]["ids_crc32"] == zlib.crc32(np.array(token_ids[:4096], "<u4"))
