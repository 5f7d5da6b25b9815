"""Pack documents into training sequences without splitting any that fit in a single sequence.

Pieces are hash-partitioned into bounded-size pools, each with a representative length
distribution. Within a pool, the reduction procedure of Martello and Toth (1990) first fixes sets
of up to three pieces that are guaranteed to appear in some optimal packing. The remaining pieces
are packed with best-fit decreasing.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType
from tokenizers import Tokenizer

from meterlake.llm import batches
from meterlake.llm.staging import stage

SEQUENCE_TOKENS = 4096
# Each pool leaves about one partially filled sequence out of several thousand.
PIECES_PER_POOL = 25_000

_MAX_PIECES_PER_KEY = 100
_CHUNK_BYTES = 3 * 2**20
_PIECE_COLUMNS = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_WHITESPACE_PROBE = " one\ttwo,  3\r\n\x0b\x0cFour "


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and split into pieces of at most ``capacity``.

    Returns ``doc_id``, a zero-based ``piece`` index, ``start`` and ``length`` in tokens, and
    ``ids`` as little-endian uint32 values. Only a document's last piece may be shorter than
    ``capacity``. Null or empty text yields just ``end_id``. Every row is processed, including
    duplicates and rows with a null id, and other columns are ignored. ``tokenizer_file`` is the
    path to a ``tokenizer.json`` on the submitting machine.
    """
    batches.configure_python_workers(docs.sparkSession)
    tokenizer = _TextTokenizer(Path(tokenizer_file).read_text(encoding="utf-8"))
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for chunk in batches.chunk_slices(batch["text"], _CHUNK_BYTES):
                token_ids = tokenizer_bc.value.encode(batch["text"][chunk])
                yield _build_piece_batch(
                    batch["doc_id"][chunk], token_ids, end_id, capacity
                )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), batches.sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(tokenize_partition, _PIECE_COLUMNS)


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, overwriting those columns if present.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other
    columns are passed through. Pieces are contiguous from offset 0, and with unique ids the result
    is independent of partitioning. Duplicate rows are packed individually, and empty input returns
    no rows.
    """
    staged, count = stage(
        pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    )
    pooled = _assign_pools(staged, 1 + count // pieces_per_pool)

    def pack_pool(key: tuple, table: pa.Table) -> pa.Table:
        rows = table["row"].combine_chunks()
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        rows = rows.take(
            pc.sort_indices(pa.RecordBatch.from_struct_array(rows), sort_keys)
        )
        seq_ids, offsets = pack_lengths(
            rows.field("length").fill_null(0).to_numpy(), capacity
        )
        return pa.table(
            {"row": rows, "id": seq_ids + (key[0].as_py() << 32), "offset": offsets}
        )

    schema = (
        StructType(list(staged.schema)).add("id", LongType()).add("offset", LongType())
    )
    packed = pooled.groupBy("pool").applyInArrow(pack_pool, schema)
    return packed.select("row.*", F.col("id").alias("sequence_id"), "offset")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, token ``ids`` and ``pieces``."""
    ordered = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    parts = F.col("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), ordered.alias("parts"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                parts.ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.transform(parts, lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack one pool and return the sequence index and offset of each piece."""
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    counts = np.bincount(lengths, minlength=capacity + 1)
    sequences = fix_dominant_sets(counts) + best_fit(counts)

    slot_lengths = np.concatenate(sequences)
    seq_ids = np.repeat(
        np.arange(len(sequences)), [len(sequence) for sequence in sequences]
    )
    pool_offsets = np.cumsum(slot_lengths) - slot_lengths
    offsets = pool_offsets - pool_offsets[np.searchsorted(seq_ids, seq_ids)]
    # Equal-length pieces are interchangeable, so the n-th one takes the n-th slot of that length.
    slot_indices = np.empty(len(lengths), np.int64)
    slot_indices[np.argsort(lengths, kind="stable")] = np.argsort(
        slot_lengths, kind="stable"
    )
    return seq_ids[slot_indices], offsets[slot_indices]


def fix_dominant_sets(counts: np.ndarray) -> list[list[int]]:
    """Return the provably optimal sequences and subtract their pieces from ``counts`` in place.

    ``counts`` holds the number of pieces of each length from 0 to the capacity.
    """
    capacity, sequences = len(counts) - 1, []
    for length in np.flatnonzero(counts)[::-1].tolist():
        while counts[length]:
            counts[length] -= 1
            partners = _dominant_partners(counts[: capacity - length + 1])
            if partners is None:
                counts[length] += 1
                break
            for partner in partners:
                counts[partner] -= 1
            sequences.append([length, *partners])
    return sequences


def best_fit(counts: np.ndarray) -> list[list[int]]:
    """Pack pieces longest first, each into the fullest sequence that can still hold it."""
    capacity = len(counts) - 1
    sequences: list[list[int]] = []
    open_sequences: list[tuple[int, int]] = []
    for length in np.repeat(np.arange(capacity + 1), counts)[::-1].tolist():
        best_index = bisect_left(open_sequences, (length, 0))
        if best_index == len(open_sequences):
            remaining, seq_id = capacity, len(sequences)
            sequences.append([])
        else:
            remaining, seq_id = open_sequences.pop(best_index)
        sequences[seq_id].append(length)
        if remaining > length:
            insort(open_sequences, (remaining - length, seq_id))
    return sequences


def _assign_pools(staged: DataFrame, num_pools: int) -> DataFrame:
    """Hash pieces into pools by ``doc_id`` and ``piece``, salting hot keys with the row index."""
    piece_key = F.xxhash64("row.doc_id", "row.piece").alias("identity")
    hot_keys = stage(
        staged.groupBy(piece_key).count().filter(F.col("count") > _MAX_PIECES_PER_KEY)
    )
    salt = F.when(F.col("count").isNotNull(), F.col("row_index"))
    return (
        staged.select("row", piece_key, "_metadata.row_index")
        .join(hot_keys.as_join_side(), "identity", "left")
        .select("row", F.pmod(F.xxhash64("identity", salt), num_pools).alias("pool"))
    )


def _dominant_partners(counts: np.ndarray) -> list[int] | None:
    """Return the dominant set of lengths for the remaining capacity, or None if none is provable.

    ``counts`` holds the number of unassigned pieces of each length up to the remaining capacity.
    Set A dominates set B if B can be partitioned into subsets that each fit in the space of a
    distinct member of A.
    """
    remaining = len(counts) - 1
    if counts[remaining]:
        return [remaining]
    # The dominance checks below need at most three pieces of each length.
    lengths = np.repeat(np.arange(remaining + 1), np.minimum(counts, 3))
    if len(lengths) < 2:
        return lengths.tolist()
    if len(lengths) > 2 and lengths[:3].sum() <= remaining:
        return None

    longest, others = int(lengths[-1]), lengths[:-1]
    partner_indices = (
        np.minimum(
            np.searchsorted(lengths, remaining - lengths, "right"),
            np.arange(len(lengths)),
        )
        - 1
    )
    pair_sums = np.where(partner_indices >= 0, lengths + lengths[partner_indices], 0)
    if pair_sums.max() <= longest:
        return [longest]
    if partner_indices[-1] < 0:
        return None
    # A better pair would need both pieces to be longer than the longest piece's partner.
    alt_pair = others[others > lengths[partner_indices[-1]]][:2]
    return (
        None
        if len(alt_pair) == 2 and alt_pair.sum() <= remaining
        else [longest, int(lengths[partner_indices[-1]])]
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: pa.ListArray, end_id: int, capacity: int
) -> pa.RecordBatch:
    doc_lengths = pc.list_value_length(token_ids).to_numpy().astype(np.int64)
    tokens = np.insert(
        token_ids.flatten().to_numpy().astype("<u4"), np.cumsum(doc_lengths), end_id
    )
    doc_indices = np.repeat(np.arange(len(doc_lengths)), doc_lengths // capacity + 1)
    piece_indices = np.arange(len(doc_indices)) - np.searchsorted(
        doc_indices, doc_indices
    )
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] + 1 - piece_indices * capacity, capacity
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids": batches.as_binary(tokens, np.r_[0, np.cumsum(piece_lengths)]),
        }
    )


class _TextTokenizer:
    """Tokenizer wrapper that caches encodings per word if the tokenizer discards whitespace."""

    def __init__(self, definition: str):
        self._definition = definition

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._cache:
            return self._cache.encode(pc.ascii_split_whitespace(texts))
        encoded = (
            self._encode(chunk.to_pylist())
            for chunk in batches.iter_chunks(texts, 2**17)
        )
        return pa.concat_arrays([pa.array(ids, batches.ID_LISTS) for ids in encoded])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> batches.WordCache | None:
        text_ids, *ids_per_word = self._encode(
            [_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()]
        )
        flattened_ids = [token for word_ids in ids_per_word for token in word_ids]
        return batches.WordCache(self._encode) if text_ids == flattened_ids else None

    def _encode(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]
