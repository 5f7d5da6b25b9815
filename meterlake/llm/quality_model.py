"""Document quality scoring with a factorisation machine (Rendle, 2010).

Each feature (hashed words, structural text statistics and metadata) has a linear weight and a
low-rank latent vector. Feature pairs interact through the dot product of their vectors, so the
model can learn that a given digit ratio is normal alongside some words and suspicious alongside
others. Pairwise interactions are computed in linear time as half the difference between the square
of the sum and the sum of squares.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm import batches
from meterlake.llm.training import (
    Features,
    SampleBounds,
    fit_on_executor,
    labelled_sample,
    sigmoid,
)

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
    " \t\r",
    "\n",
)
_CLASS_OF_BYTE = np.array(
    [
        sum(
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
            if chr(byte) in chars
        )
        for byte in range(256)
    ],
    np.uint8,
)

# Feature layout: bias and interpolation knots for the statistics, hashed metadata, hashed words.
_KNOTS = 16
_FIRST_METADATA = 2**9
_FIRST_WORD = 2**13
_NUM_FEATURES = 2**17


@dataclass(frozen=True)
class Adagrad:
    """Adagrad trainer and its hyperparameters, including the latent vector size ``rank``."""

    rank: int = 8
    weight_rate: float = 0.5
    vector_rate: float = 0.02
    l2: float = 1e-4
    epochs: int = 6

    def train(self, sample: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Fit weights and latent vectors on a table of ``text``, ``tags`` and ``label``."""
        texts = sample["text"].combine_chunks()
        tags = sample["tags"].combine_chunks()
        examples = [
            example
            for chunk in batches.chunk_slices(texts)
            for example in _extract_features(texts[chunk], tags[chunk]).by_row(
                chunk.stop - chunk.start
            )
        ]
        labels = sample["label"].to_pylist()
        rng = np.random.default_rng(0)
        # Each row holds a feature's weight followed by its vector, so one step updates both.
        params = rng.normal(0, [0] + [0.01] * self.rank, (_NUM_FEATURES, 1 + self.rank))
        params, grad_sq_sums = params.astype(np.float32), np.full(
            params.shape, 0.01, np.float32
        )
        learning_rates = np.float32([self.weight_rate] + [self.vector_rate] * self.rank)
        for _ in range(self.epochs):
            for example_index in rng.permutation(len(examples)):
                columns, values = examples[example_index]
                active_params = params[columns]
                scaled = active_params * values[:, None]
                sums = scaled.sum(axis=0)
                margin = (
                    sums[0] + (sums[1:] @ sums[1:] - (scaled[:, 1:] ** 2).sum()) / 2
                )
                partials = sums - scaled
                partials[:, 0] = 1
                error = sigmoid(margin) - labels[example_index]
                gradient = (
                    partials * (error * values)[:, None] + self.l2 * active_params
                )
                grad_sq_sums[columns] = accumulated = (
                    grad_sq_sums[columns] + gradient**2
                )
                params[columns] = active_params - learning_rates * gradient / np.sqrt(
                    accumulated
                )
        return params[:, 0].copy(), params[:, 1:].copy()


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A trained factorisation machine and the metadata columns it expects.

    ``weights`` and ``vectors`` cover 2^17 features and take 5 MB at rank 8.
    """

    weights: np.ndarray
    vectors: np.ndarray
    metadata: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        metadata: Sequence[str] = (),
        bounds: SampleBounds = SampleBounds(),
        optimizer: Adagrad = Adagrad(),
    ) -> QualityModel:
        """Train on ``docs`` joined to binary (0 or 1) ``labels`` by ``doc_id``.

        ``metadata`` lists categorical feature columns; null is its own category. See
        :func:`labelled_sample` for row selection. With no training rows, scores stay near 0.5.
        """
        sample = labelled_sample(
            docs, labels, label_col, bounds, _categories(metadata).alias("tags")
        )
        return cls(*fit_on_executor(sample, optimizer.train), tuple(metadata))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a document is high quality, given its full text and metadata.

        Null text is treated as empty.
        """
        score_udf = batches.batch_udf(self._score, "double")
        return score_udf(batches.sanitize_text(text), _categories(self.metadata))

    def margins(self, features: Features, num_rows: int) -> np.ndarray:
        """Return the log-odds for ``num_rows`` rows. Each row must have at least one feature."""
        scaled = self.vectors[features.columns] * features.values[:, None]
        row_starts = np.searchsorted(features.rows, np.arange(num_rows))
        sums = np.add.reduceat(scaled, row_starts, dtype=np.float64)
        squared_norms = np.einsum("ij,ij->i", scaled, scaled)
        feature_terms = (
            self.weights[features.columns] * features.values - squared_norms / 2
        )
        return (
            np.bincount(features.rows, feature_terms, num_rows)
            + (sums**2).sum(axis=1) / 2
        )

    def _score(self, texts: pa.Array, tags: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(self.margins(_extract_features(texts, tags), len(texts)))
        )


def _categories(metadata: Sequence[str]) -> Column:
    hashes = (F.xxhash64(F.lit(name), F.col(name).cast("string")) for name in metadata)
    columns = (
        _FIRST_METADATA + F.pmod(value, _FIRST_WORD - _FIRST_METADATA)
        for value in hashes
    )
    # Feature 0 is the bias term and is present in every row.
    return F.array(F.lit(0).cast("bigint"), *columns)


def _extract_features(texts: pa.Array, tags: pa.ListArray) -> Features:
    words = batches.split_words(pc.utf8_lower(texts))
    term_counts = Features.counted(
        words.rows, _FIRST_WORD + words.hashes % (_NUM_FEATURES - _FIRST_WORD)
    )
    n_words = np.bincount(words.rows, minlength=len(texts))
    tag_rows = np.repeat(np.arange(len(tags)), pc.list_value_length(tags).to_numpy())
    feature_blocks = [
        term_counts._replace(
            values=np.sqrt(term_counts.values / n_words[term_counts.rows])
        ),
        Features(tag_rows, tags.flatten().to_numpy(), np.ones(len(tag_rows))),
        _interpolate_knots(_structural_statistics(texts, words, n_words)),
    ]
    rows, columns, values = map(np.concatenate, zip(*feature_blocks))
    order = np.argsort(rows, kind="stable")
    return Features(
        rows[order], columns[order].astype(np.int32), values[order].astype(np.float32)
    )


def _structural_statistics(
    texts: pa.Array, words: batches.Words, n_words: np.ndarray
) -> np.ndarray:
    """Return one row of structural statistics per text, scaled to [0, 1]."""
    num_texts = len(texts)
    num_classes = len(_CHARACTER_CLASSES) + 1
    byte_lengths = pc.binary_length(texts).to_numpy()
    text_bytes = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    bins = (
        np.repeat(np.arange(num_texts) * num_classes, byte_lengths)
        + _CLASS_OF_BYTE[text_bytes]
    )
    class_counts = np.bincount(bins, minlength=num_texts * num_classes).reshape(
        num_texts, num_classes
    )
    inv_word_count = 1 / np.maximum(n_words, 1)

    def repetition_ratio(ngrams: batches.Words) -> np.ndarray:
        ngram_counts = Features.counted(ngrams.rows, ngrams.hashes >> np.uint64(33))
        return (
            np.bincount(ngram_counts.rows, ngram_counts.values - 1, num_texts)
            * inv_word_count
        )

    statistics = [
        np.sqrt(class_counts / np.maximum(byte_lengths, 1)[:, None]),
        np.log2(1 + n_words) / 16,
        n_words / 75,
        byte_lengths * inv_word_count / 16,
        np.log2(1 + n_words / (1 + class_counts[:, -1])) / 10,
        repetition_ratio(words),
        repetition_ratio(words.grams(0, 1)),
    ]
    return np.clip(np.column_stack(statistics), 0, 1)


def _interpolate_knots(statistics: np.ndarray) -> Features:
    """Interpolate each statistic between its two nearest knots to allow nonlinear effects."""
    position = statistics * (_KNOTS - 1)
    lower = np.minimum(position.astype(np.int64), _KNOTS - 2)
    columns = 1 + np.arange(statistics.shape[1]) * _KNOTS + lower
    return Features(
        np.repeat(np.arange(len(statistics)), 2 * statistics.shape[1]),
        np.hstack([columns, columns + 1]).ravel(),
        np.hstack([lower + 1 - position, position - lower]).ravel(),
    )
