"""Predefined queries that each apply one operator to a whole corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import packing, sharding, toxicity
from meterlake.llm.corpus import in_fold, read_table, tokenizer_file
from meterlake.llm.expressions import null_to_empty
from meterlake.llm.jaccard_join import ShingleJoin
from meterlake.llm.language_id import LanguageFilters
from meterlake.llm.quality_model import QualityModel
from meterlake.llm.quality_rules import QualityRules
from meterlake.llm.sentence_pieces import SentencePieces
from meterlake.llm.spot_signatures import SpotSignatures

SHARDS = 16
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
PIECE_MODEL = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.3

# (number of folds, index of the fold held out for evaluation)
LABEL_FOLD = (5, 0)
LANGUAGE_FOLD = (4, 2)


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard if the shard count grew by one."""
    text = null_to_empty("text")
    doc_sizes = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    new_shard = sharding.shard_of(F.col("doc_id"), SHARDS + 1)
    return sharding.assign_shards(doc_sizes, "doc_id", SHARDS).withColumn(
        "grown_shard", new_shard
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the training sequence and offset of every document piece in the corpus."""
    return packing_plan(read_table(spark, corpus_dir, "documents"))


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise and pack ``docs``, replacing token ids with a checksum to avoid shuffling them."""
    tokenizer_path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    pieces = packing.tokenize_into_pieces(docs, tokenizer_path, END_OF_DOCUMENT)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def toxicity_model(spark: SparkSession, corpus_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on the corpus labels, excluding the held-out fold."""
    train_labels = read_table(spark, corpus_dir, "labels").filter(~in_fold(*LABEL_FOLD))
    return toxicity.ToxicityModel.fit(
        read_table(spark, corpus_dir, "documents"), train_labels
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    score = toxicity_model(spark, corpus_dir).score()
    return _predict_labels(
        read_table(spark, corpus_dir, "documents"), score, toxicity.THRESHOLD
    )


def sentence_piece_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token ids, the decoded text's digest and whether it round-trips."""
    codec = SentencePieces(tokenizer_file(PIECE_MODEL))
    encoded = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        F.sha2(null_to_empty("text"), 256).alias("sent"),
        codec.round_trip().alias("coded"),
    )
    return encoded.withColumn(
        "decoded_sha256", F.sha2("coded.decoded", 256)
    ).selectExpr(
        "doc_id",
        "coded.ids",
        "bigint(size(coded.ids)) AS n_ids",
        "decoded_sha256",
        "decoded_sha256 = sent AS round_trip",
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate documents that share 80% of their five-word shingles."""
    return ShingleJoin().groups(read_table(spark, corpus_dir, "documents"))


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language from its text alone."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(*LANGUAGE_FOLD)
    prediction = LanguageFilters.fit(docs.filter(~held_out)).identify()
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score AS score"
    )


def quality_rule_results(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules."""
    return QualityRules().assess(read_table(spark, corpus_dir, "documents"))


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the probability that each document is high quality.

    Size class is the only metadata feature, so identical texts score the same regardless of source.
    """
    size_class = F.floor(F.log2(F.octet_length("text")))
    docs = read_table(spark, corpus_dir, "documents").withColumn(
        "size_class", size_class
    )
    train_labels = read_table(spark, corpus_dir, "labels").filter(~in_fold(*LABEL_FOLD))
    model = QualityModel.fit(docs, train_labels, metadata=["size_class"])
    return _predict_labels(docs, model.score(), QUALITY_THRESHOLD)


def spot_signature_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate documents that share 80% of their spot signatures."""
    similarity_join = SpotSignatures().near_duplicates(
        read_table(spark, corpus_dir, "documents")
    )
    return similarity_join.groups().toDF("doc_id", "n_signatures", "component_id")


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", in_fold(*LABEL_FOLD).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
