"""Toxicity scoring with logistic regression, trained by FTRL-proximal (McMahan et al., 2013).

The features are hashed words, stems, bigrams and skip-grams. Per-feature learning rates let the
model learn a rare insult from few examples, and L1 regularisation drives most weights to exactly
zero. Only the non-zero weights are stored and broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from meterlake.llm import batches
from meterlake.llm.training import (
    Features,
    SampleBounds,
    fit_on_executor,
    labelled_sample,
    sigmoid,
)

THRESHOLD = 0.5

# Words and stems hash into the first half of the feature columns, and phrases into the second.
_COLUMNS_PER_KIND = 2**22
_PHRASES = ((0, 1), (0, 2), (0, 3))
_BIAS = 2 * _COLUMNS_PER_KIND
# Phrases far outnumber words, so they need more evidence to get a non-zero weight.
_PHRASE_SCALE = 0.4
# Smoothing prior: a feature's observed toxic rate gets half weight at this document count.
_PRIOR_DOCUMENTS = 10
_STEM_LETTERS = 5
_CHUNK_BYTES = 2**18
_PUNCTUATION = r"[^\pL\pN\pM\s]+"


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser with per-feature learning rate ``alpha / (beta + sqrt(sum(gradient^2)))``."""

    alpha: float = 1.5
    beta: float = 1.0
    l1: float = 1.5
    l2: float = 0.0
    epochs: int = 5

    def train(
        self, examples: Sequence[tuple], labels: np.ndarray, num_features: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train on ``(columns, values)`` examples and return the non-zero columns and weights."""
        z = np.zeros(num_features, np.float32)
        grad_sq = np.zeros(num_features, np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                columns, values = examples[i]
                columns = columns.astype(np.intp)
                values = values.astype(np.float32)
                prev_z = z[columns]
                prev_grad_sq = grad_sq[columns]
                weights = self._weights(prev_z, prev_grad_sq)
                gradient = (sigmoid(weights @ values) - int(labels[i])) * values
                grad_sq[columns] = new_grad_sq = prev_grad_sq + gradient**2
                sigma = (np.sqrt(new_grad_sq) - np.sqrt(prev_grad_sq)) / self.alpha
                z[columns] = prev_z + gradient - sigma * weights
        nonzero = np.flatnonzero((z > self.l1) | (z < -self.l1))
        return nonzero, self._weights(z[nonzero], grad_sq[nonzero])

    def _weights(self, z: np.ndarray, grad_sq: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / (
            (self.beta + np.sqrt(grad_sq)) / self.alpha + self.l2
        )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Sparse model holding up to 2^23 + 1 non-zero ``weights`` and their feature ``columns``."""

    columns: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        bounds: SampleBounds = SampleBounds(),
        optimiser: Ftrl = Ftrl(),
    ) -> ToxicityModel:
        """Train on the ``text`` of ``docs``, joined on ``doc_id`` to binary (0 or 1) ``labels``.

        See :func:`labelled_sample` for row selection. If the sample is empty, every text scores 0.
        """
        sample = labelled_sample(docs, labels, label_col, bounds)
        return fit_on_executor(sample, partial(cls._learn, optimiser=optimiser))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null is scored as empty text."""
        return batches.batch_udf(self._score, "double", _CHUNK_BYTES)(
            batches.sanitize_text(text)
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows whose ``text`` scores below ``threshold``, preserving duplicates."""
        return docs.filter(self.score() < threshold)

    @classmethod
    def _learn(cls, sample: pa.Table, optimiser: Ftrl) -> ToxicityModel:
        if not sample.num_rows:
            return cls(np.array([_BIAS]), np.array([-np.inf], np.float32))
        examples = [
            (columns, values.astype(np.float16))
            for texts in batches.iter_chunks(sample["text"], _CHUNK_BYTES)
            for columns, values in _extract_features(texts.combine_chunks()).by_row(
                len(texts)
            )
        ]
        labels = sample["label"].to_numpy()
        scales = _log_count_ratios(examples, labels)
        for columns, values in examples:
            values *= scales[columns]
        columns, weights = optimiser.train(examples, labels, _BIAS + 1)
        return cls(columns, weights * scales[columns])

    @cached_property
    def _dense(self) -> np.ndarray:
        weights = np.zeros(_BIAS + 1, np.float32)
        weights[self.columns] = self.weights
        return weights

    def _score(self, texts: pa.Array) -> pa.Array:
        rows, columns, values = _extract_features(texts)
        return pa.array(
            sigmoid(np.bincount(rows, self._dense[columns] * values, len(texts)))
        )


def _extract_features(texts: pa.Array) -> Features:
    """Return log-scaled counts, not length-normalised, so long texts do not dilute an insult."""
    cleaned = pc.utf8_lower(pc.replace_substring_regex(texts, _PUNCTUATION, " "))
    word_rows, encoded = batches.dictionary_encode_words(cleaned)
    words = batches.Words(
        word_rows, batches.hash_texts(encoded.dictionary)[encoded.indices]
    )
    stems = pc.utf8_slice_codeunits(encoded.dictionary, 0, _STEM_LETTERS)
    phrases = [words.grams(*offsets) for offsets in _PHRASES]

    rows = [
        np.arange(len(texts)),
        word_rows,
        word_rows,
        *(phrase.rows for phrase in phrases),
    ]
    columns = [
        np.full(len(texts), _BIAS, np.uint64),
        words.hashes % _COLUMNS_PER_KIND,
        batches.mix64(batches.hash_texts(stems))[encoded.indices] % _COLUMNS_PER_KIND,
        *(_COLUMNS_PER_KIND + phrase.hashes % _COLUMNS_PER_KIND for phrase in phrases),
    ]
    counts = Features.counted(np.concatenate(rows), np.concatenate(columns))
    return counts._replace(values=1 + np.log(counts.values))


def _log_count_ratios(examples: Sequence[tuple], labels: np.ndarray) -> np.ndarray:
    """Compute feature scales from absolute naive Bayes log-count ratios (Wang and Manning, 2012).

    Training on the scaled features regularises the least informative ones most heavily.
    """
    non_toxic, toxic = doc_counts = np.zeros((2, _BIAS + 1), np.float32)
    for (columns, _), label in zip(examples, labels):
        doc_counts[label][columns] += 1
    base_rate = float(labels.sum() + 1) / (len(labels) + 2)
    doc_counts /= np.float32([[1 - base_rate], [base_rate]])
    doc_counts += _PRIOR_DOCUMENTS
    toxic /= non_toxic
    scales = np.abs(np.log(toxic, out=toxic), dtype=np.float16)
    scales[_COLUMNS_PER_KIND:] *= _PHRASE_SCALE
    scales[_BIAS] = 1
    return scales
