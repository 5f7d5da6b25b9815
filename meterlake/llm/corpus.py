"""Read a corpus of documents, labels and conversations from a folder of ``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``conversations`` table."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a row is in ``fold`` of a stable split by CRC-32 of ``doc_id`` as a string."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_FOLDER_VARIABLE)
    if not folder:
        raise ValueError(
            f"Set {TOKENIZER_FOLDER_VARIABLE} to the folder that holds {name}."
        )
    return os.path.join(folder, name)
