"""Utilities for processing Arrow batches of text in Spark tasks with bounded memory."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.expressions import null_to_empty

BATCH_BYTES = 8 * 2**20
CHUNK_BYTES = 2**20
ID_LISTS = pa.list_(pa.int32())

_WORD_CACHE_BYTES = 32 * 2**20
_NEW_WORD_BYTES = 2**17
_PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])
_WORKER_DEFAULTS = {
    # Spark already runs one worker per core.
    "TOKENIZERS_PARALLELISM": "false",
    # Workers are reused across jobs. Use a single allocator that releases large arrays to the OS,
    # so they do not retain memory from earlier jobs.
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_MMAP_THRESHOLD_": str(4 * 2**20),
    "MALLOC_TRIM_THRESHOLD_": str(32 * 2**20),
}


class Words(NamedTuple):
    """The row index and 64-bit hash of each word in a batch of texts, in order."""

    rows: np.ndarray
    hashes: np.ndarray

    def grams(self, *offsets: int) -> Words:
        """Hash the n-grams or skip-grams defined by ascending word ``offsets``, such as 0, 2."""
        count = max(len(self.rows) - offsets[-1], 0)
        hashes = np.zeros(count, np.uint64)
        for offset in offsets:
            hashes = mix64(
                hashes + self.hashes[offset : offset + count] + np.uint64(offset)
            )
        same_row = self.rows[:count] == self.rows[offsets[-1] :]
        return Words(self.rows[:count][same_row], hashes[same_row])


class WordCache:
    """Encodes texts word by word, caching token ids up to a size limit without eviction."""

    def __init__(self, encode_words: Callable[[list[str]], list[list[int]]]):
        self._encode_words = encode_words
        self._words = pa.array([""])
        self._ids = pa.array([[]], ID_LISTS)
        # Sorted word hashes, and the cache index of the word for each hash.
        self._hashes = hash_texts(self._words)
        self._places = np.zeros(1, np.int32)

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the token ids of each text, given as a list of words."""
        encoded = pc.dictionary_encode(texts.flatten())
        ids = self._ids_of(encoded.dictionary).take(encoded.indices)
        word_offsets = pc.subtract(texts.offsets, texts.offsets[0])
        return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        hashes = hash_texts(words)
        order = np.argsort(hashes)
        indices = self._places.take(
            np.searchsorted(self._hashes, hashes[order]), mode="clip"
        )
        is_cached = np.asarray(pc.equal(self._words.take(indices), words.take(order)))
        new_words = words.take(order[~is_cached])
        chunks = (c.to_pylist() for c in iter_chunks(new_words, _NEW_WORD_BYTES))
        new_ids = pa.concat_arrays(
            [pa.array(self._encode_words(c), ID_LISTS) for c in chunks]
        )
        all_ids = pa.concat_arrays([self._ids.take(indices[is_cached]), new_ids])
        self._remember(new_words, hashes[order[~is_cached]], new_ids)
        return all_ids.take(np.argsort(np.r_[order[is_cached], order[~is_cached]]))

    def _remember(self, words: pa.Array, hashes: np.ndarray, ids: pa.ListArray) -> None:
        if (
            sum(array.nbytes for array in (self._words, self._ids, words, ids))
            > _WORD_CACHE_BYTES
        ):
            return
        positions = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, positions, hashes)
        self._places = np.insert(
            self._places, positions, len(self._words) + np.arange(len(words))
        )
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, ids])


def configure_python_workers(spark: SparkSession) -> None:
    """Limit Python worker memory usage and make the package importable by local workers."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    environment = spark.sparkContext.environment
    paths = [*environment.get("PYTHONPATH", "").split(os.pathsep), _PACKAGE_ROOT]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
    environment.update(_WORKER_DEFAULTS | environment)


def sanitize_text(text: Column | str) -> Column:
    """Make text safe for Python: replace null with an empty string, invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def batch_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of rows.

    ``func`` is broadcast along with any model it is bound to, so the model's size must be bounded.
    Its first argument, a string or array column, determines the chunk boundaries.
    """
    spark = SparkSession.active()
    configure_python_workers(spark)
    func_bc = spark.sparkContext.broadcast(func)

    def apply(*columns):
        slices = chunk_slices(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [func_bc.value(*(col[s] for col in columns)) for s in slices]
        )

    return F.arrow_udf(apply, return_type)


def chunk_slices(values: pa.Array, size: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of whole rows, each with about ``size`` bytes of text or array elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).fill_null(0).to_numpy() + 1)
    split_points = np.flatnonzero(np.diff(end_offsets // size)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(values)])
    ]


def iter_chunks(values: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Iterate over the chunks of ``values`` defined by :func:`chunk_slices`."""
    return (values[s] for s in chunk_slices(values, size))


def dictionary_encode_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split on ASCII whitespace and return the row indices and dictionary-encoded words."""
    word_lists = pc.ascii_split_whitespace(texts)
    non_empty = pc.not_equal(word_lists.flatten(), "")
    rows = pc.list_parent_indices(word_lists).filter(non_empty).to_numpy()
    return rows, pc.dictionary_encode(word_lists.flatten().filter(non_empty))


def split_words(texts: pa.Array) -> Words:
    """Split texts with :func:`dictionary_encode_words` and hash each word."""
    rows, encoded = dictionary_encode_words(texts)
    return Words(rows, hash_texts(encoded.dictionary)[encoded.indices])


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text that is stable across processes."""
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(texts))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    # The multiplier is the odd number nearest to 2^64 divided by the golden ratio.
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    return np.r_[True, values[1:] != values[:-1]][: len(values)]


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def as_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` between consecutive ``bounds`` into one binary value."""
    offsets = pa.array(np.asarray(bounds, np.int64) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
