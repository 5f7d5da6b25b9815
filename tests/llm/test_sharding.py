"""Tests for sharding, with jump consistent hashing checked against the published algorithm."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterlake.llm import queries
from meterlake.llm.sharding import assign_shards, jump_hash, moved_rows, write_shards
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_records,
    with_conflicting_columns,
)


def published(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_positions(rows: list[dict]) -> None:
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(1)
    shard_counts = [1, 2, 16, 17, 1000, 2**31 - 1]
    keys = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    df = spark.createDataFrame(pa.table({"key": keys}))
    actual = df.select(
        F.array(*(jump_hash(F.col("key"), n) for n in shard_counts))
    ).toArrow()
    assert actual[0].to_pylist() == [
        [published(key, n) for n in shard_counts] for key in keys
    ]


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    moved = collect_sorted_records(moved_rows(spark.range(17_000), "id", 16, 17), "id")
    assert {row["to_shard"] for row in moved} == {16} and 900 < len(moved) < 1100


def test_edge_case_rows_get_same_positions_regardless_of_partitioning(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000, "twice", "twice", "no id"]
    docs = documents(spark, texts, doc_id=[*range(len(texts) - 3), 77, 77, None])
    docs = with_conflicting_columns(
        docs, "shard", "slot", "row", "hash", "number", "_slice"
    )
    actual = collect_sorted_records(assign_shards(docs, "doc_id", 3), "doc_id", "slot")
    assert [row["text"] for row in actual] == texts and actual[0]["hash"] == "unrelated"
    assert_contiguous_positions(actual)
    assert actual == collect_sorted_records(
        assign_shards(docs.repartition(5), "doc_id", 3), "doc_id", "slot"
    )
    assert assign_shards(docs.limit(0), "doc_id", 3).isEmpty()


def test_hot_key_maps_to_one_shard_across_multiple_tasks(spark, tmp_path):
    df = spark.range(3000).withColumn("site", F.greatest(F.col("id"), F.lit(1500)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sharded_df = assign_shards(df, "site", 4, ["id"]).withColumn(
            "task", F.spark_partition_id()
        )
        write_shards(sharded_df, str(tmp_path / "shards"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    actual = collect_sorted_records(spark.read.parquet(str(tmp_path / "shards")), "id")
    assert len({row["shard"] for row in actual[:1500]}) == 1
    assert len({row["task"] for row in actual[:1500]}) > 3
    assert_contiguous_positions(actual)


def test_rejects_invalid_shard_count(spark):
    with pytest.raises(ValueError, match="number of shards"):
        jump_hash(F.lit(1), 0)


def test_document_shards_covers_full_corpus(spark, sample_folder):
    actual = collect_sorted_records(
        queries.document_shards(spark, sample_folder), "doc_id"
    )
    docs = collect_sorted_records(
        spark.read.parquet(f"{sample_folder}/documents.parquet"), "doc_id"
    )
    assert [row["size"] for row in actual] == [
        len(doc["text"].encode()) + 1 for doc in docs
    ]
    assert all(row["grown_shard"] in (row["shard"], 16) for row in actual)
    assert {row["shard"] for row in actual} == set(range(16))
    assert_contiguous_positions(actual)
