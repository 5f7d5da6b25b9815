"""Tests for the corpus pipeline, using a corpus with known rejects for each filter stage."""

from __future__ import annotations

import re

import pytest

import corpus_pipeline
from meterlake.llm.chat import ChatFormat
from meterlake.llm.quality_rules import text_statistics
from meterlake.llm.sharding import assign_shards
from meterlake.llm.spot_signatures import SpotSignatures
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import values

# Texts keyed by the stage that should drop them. "grobnik" is a made-up toxic term.
TEXTS_BY_DROP_REASON = {
    None: [generate_text(n, 150) for n in range(150)] + [generate_text("long", 5000)],
    "quality_rules": [*EDGE_CASE_TEXTS, generate_text(1, 150).replace(" ", "### ")],
    "toxicity": [f"{generate_text(-n, 150)} grobnik grobnik" for n in range(1, 40)],
    "near_duplicates": [
        generate_text(3, 150),
        replace_words(generate_text(4, 150), 1, 2),
    ],
}


def write_corpus(spark, folder, texts_by_reason: dict) -> str:
    reasons = [reason for reason, texts in texts_by_reason.items() for _ in texts]
    docs = documents(spark, sum(texts_by_reason.values(), []), source=reasons)
    docs.selectExpr("doc_id", "int(source <=> 'toxicity') AS toxic").write.parquet(
        f"{folder}/labels.parquet"
    )
    docs = docs.selectExpr(
        "doc_id", "text", "lang", "'web' AS source", "source AS reason"
    )
    with_conflicting_columns(docs, "kept", "score", "component_id").write.parquet(
        f"{folder}/documents.parquet"
    )
    return str(folder)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    folder = write_corpus(spark, tmp_path, TEXTS_BY_DROP_REASON)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for stage_name, transform in filter_stages:
        expected_df = docs.filter(~docs.reason.eqNullSafe(stage_name))
        transform(spark, docs, folder).write.parquet(f"{folder}/{stage_name}")
        docs = spark.read.parquet(f"{folder}/{stage_name}")
        assert docs.columns == expected_df.columns
        assert values(docs, "doc_id", "text") == values(expected_df, "doc_id", "text")
    packed_doc_ids = values(pack(spark, docs, folder), "doc_id")
    assert (
        sorted(set(packed_doc_ids)) == list(range(151))
        and packed_doc_ids.count(150) > 1
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {})).isEmpty()


@pytest.mark.parametrize(
    ("table", "apply"),
    [
        ("documents", text_statistics),
        ("documents", lambda docs: assign_shards(docs, "doc_id", 16)),
        ("documents", lambda docs: docs.select(SpotSignatures().signatures())),
        ("conversations", ChatFormat().windows),
    ],
)
def test_sql_operators_avoid_python_udfs_and_cross_joins(
    spark, thin_folder, capsys, table, apply
):
    apply(spark.read.parquet(f"{thin_folder}/{table}.parquet")).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
