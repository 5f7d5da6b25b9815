"""Tests that the SentencePiece codec matches the sentencepiece package and round-trips text."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from meterlake.llm import queries
from meterlake.llm.corpus import tokenizer_file
from meterlake.llm.sentence_pieces import SentencePieces, SuffixMatcher
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_records,
    with_conflicting_columns,
)


def random_texts(alphabet: str, count: int) -> list[str]:
    rng = random.Random(alphabet)
    return ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(count)]


def write_test_model(path, model_type: int, piece_scores: dict[str, float]) -> str:
    """Write a SentencePiece model with a synthetic vocabulary and return its path."""
    model = ModelProto()
    model.trainer_spec.model_type = model_type
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece, score in piece_scores.items():
        model.pieces.add(piece=piece, score=score)
    path.write_bytes(model.SerializeToString())
    return str(path)


@pytest.mark.parametrize("block", [1, 7, 10_000])
def test_suffix_matcher_finds_all_occurrences(block):
    pieces = dict(enumerate(["a", "ab", "aba", "b", "bb", "🔌", "a🔌"]))
    text = "".join(random_texts("aabb🔌?", 20))
    expected = [
        (start, start + len(piece), piece_id)
        for start in range(len(text))
        for piece_id, piece in (pieces | {-1: "?"}).items()
        if text.startswith(piece, start)
    ]
    actual = list(SuffixMatcher(pieces).edges(text, block))
    assert actual == sorted(expected, key=lambda edge: (edge[1], edge[0]))


def test_token_ids_match_sentencepiece_and_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 50,
        "a" * 100_000,
        "=" * 777,
        generate_text("long", 50_000),
        "<s> <0x41>",
    ]
    texts += random_texts("ethan  ", 400) + random_texts("-=*_.\n \t01語é", 400)
    path = tokenizer_file(queries.PIECE_MODEL)
    codec = SentencePieces(path)
    docs = with_conflicting_columns(documents(spark, texts), "ids").withColumn(
        "ids", codec.encode()
    )
    actual = collect_sorted_records(docs.withColumn("back", codec.decode()), "doc_id")
    texts = [text or "" for text in texts]
    assert [row["ids"] for row in actual] == SentencePieceProcessor(
        model_file=path
    ).encode(texts)
    assert [row["back"] for row in actual] == texts
    assert docs.limit(0).select(codec.decode()).isEmpty()


@pytest.mark.parametrize("model_type", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
def test_encodes_with_arbitrary_scores_and_no_byte_fallback(
    spark, tmp_path, model_type
):
    rng = random.Random(2)
    words = sorted(
        {"".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(70)}
    )
    pieces = ["▁", *words, *("▁" + word for word in words[::3])]
    path = write_test_model(
        tmp_path / "m", model_type, {p: -rng.uniform(1, 9) for p in pieces}
    )
    texts = random_texts("aaabbbccc ?", 300)
    encoded_df = documents(spark, texts).withColumn(
        "ids", SentencePieces(path).encode()
    )
    actual = collect_sorted_records(encoded_df, "doc_id")
    expected = SentencePieceProcessor(model_file=path).encode(texts)
    # Ignore order for unigram: reordered pieces have equal total scores, so rounding breaks the tie.
    normalize = sorted if model_type == TrainerSpec.UNIGRAM else list
    assert [normalize(row["ids"]) for row in actual] == list(map(normalize, expected))


def test_decode_handles_null_special_and_invalid_ids(spark):
    ids = pa.array([None, [], [1, 2], [3 + 0xFF], [0], [None], [-4], [10**12]])
    df = spark.createDataFrame(pa.table({"ids": ids}))
    actual = df.select(
        SentencePieces(tokenizer_file(queries.PIECE_MODEL)).decode()
    ).toArrow()
    assert actual[0].to_pylist() == ["", "", "", "�"] + ["⁇ "] * 4


def test_rejects_pieces_that_span_words(tmp_path):
    with pytest.raises(ValueError, match="spans words"):
        SentencePieces(write_test_model(tmp_path / "m", TrainerSpec.BPE, {"a▁b": -1.0}))


def test_sentence_piece_ids_encodes_full_corpus(spark, sample_folder):
    actual = collect_sorted_records(
        queries.sentence_piece_ids(spark, sample_folder), "doc_id"
    )
    docs = collect_sorted_records(
        spark.read.parquet(f"{sample_folder}/documents.parquet"), "doc_id"
    )
    processor = SentencePieceProcessor(model_file=tokenizer_file(queries.PIECE_MODEL))
    assert [row["ids"] for row in actual] == processor.encode(
        [doc["text"] for doc in docs]
    )
    assert all(row["round_trip"] for row in actual)
