"""Shared text classifier utilities: bounded training samples and sparse feature matrices."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.batches import configure_python_workers, sanitize_text

Model = TypeVar("Model")


@dataclass(frozen=True)
class SampleBounds:
    """Limits on the labelled documents and total text bytes held in memory during training."""

    max_rows: int = 20_000
    max_bytes: int = 24 * 2**20


class Features(NamedTuple):
    """Sparse feature matrix in coordinate (COO) format, sorted by ascending row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counted(cls, rows: np.ndarray, columns: np.ndarray) -> Features:
        """Count occurrences of each (row, column) pair. Column indices must be below 2^31."""
        cells, counts = np.unique(
            (rows << 31) | columns.astype(np.int64), return_counts=True
        )
        return cls(
            cells >> 31,
            (cells & (2**31 - 1)).astype(np.int32),
            counts.astype(np.float32),
        )

    def by_row(self, num_rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the column indices and values for each of ``num_rows`` rows."""
        for start, end in pairwise(np.searchsorted(self.rows, np.arange(num_rows + 1))):
            yield self.columns[start:end], self.values[start:end]


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    bounds: SampleBounds,
    *extras: Column,
) -> DataFrame:
    """Sample labelled documents, returning ``doc_id``, ``label``, ``text`` and named ``extras``.

    Documents are selected in ``doc_id`` hash order as long as they fit within ``bounds``, so the
    sample does not depend on partitioning. Rows with a null id or a label other than 0 or 1 are
    dropped. Rows are deduplicated by id, keeping the maximum label and text.
    """
    doc_id = F.col("doc_id").cast("bigint")
    doc_labels = labels.select(doc_id, F.col(label_col).try_cast("int").alias("label"))
    texts = docs.select(
        doc_id, F.struct(sanitize_text("text").alias("text"), *extras).alias("input")
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    candidates = (
        texts.select("doc_id", F.octet_length("input.text").alias("bytes"))
        .join(doc_labels.filter("label IN (0, 1)"), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("label"), F.max("bytes"))
        .orderBy(*sort_keys)
        .limit(bounds.max_rows)
    )
    selected, remaining_bytes = {}, bounds.max_bytes
    for candidate_id, label, num_bytes in candidates.collect():
        if num_bytes <= remaining_bytes:
            selected[candidate_id] = label
            remaining_bytes -= num_bytes
    columns = [
        pa.array(selected.keys(), pa.int64()),
        pa.array(selected.values(), pa.int32()),
    ]
    selected_df = docs.sparkSession.createDataFrame(
        pa.table(columns, ["doc_id", "label"])
    )
    return (
        texts.join(F.broadcast(selected_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("input").alias("input"))
        .select("doc_id", "label", "input.*")
    )


def fit_on_executor(sample: DataFrame, fit: Callable[[pa.Table], Model]) -> Model:
    """Run ``fit`` on a :func:`labelled_sample`, sorted by id, and collect only the model."""
    configure_python_workers(sample.sparkSession)

    def fit_partition(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if record_batches := list(batch_iter):
            model = fit(pa.Table.from_batches(record_batches).sort_by("doc_id"))
            yield pa.record_batch({"model": [pickle.dumps(model)]})

    model_rows = (
        sample.repartition(1).mapInArrow(fit_partition, "model binary").collect()
    )
    return (
        pickle.loads(model_rows[0].model)
        if model_rows
        else fit(sample.limit(0).toArrow())
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
