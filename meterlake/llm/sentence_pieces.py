"""SentencePiece encoding (via suffix-array matching) and decoding.

The uncached words in a batch are concatenated and indexed with a suffix array. A binary search for
each vocabulary piece finds the range of suffixes that start with it, which yields every edge of
the lattice. The edges are sorted by position and relaxed in a single pass:

* for a unigram model, an edge is selected if it ends the highest-scoring path (Viterbi);
* for a BPE model, whose scores are merge priorities and are not additive, an edge is selected if
  BPE would not merge across its boundary with the previous piece. Exactly one path satisfies this
  at every boundary, and it is the BPE segmentation.

The sentencepiece package is used only to load the model and apply its normalisation rules.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from meterlake.llm import batches

_SPACE_MARK = "▁"
# Normalised text contains no spaces, so a space is a safe word separator.
_SEPARATOR = " "
_NO_PIECE = -1
_NO_MERGE = -math.inf
_PAIR_CACHE_SIZE = 2**18
_CHUNK_BYTES = 3 * 2**20
_BLOCK_CHARACTERS = 2**18
_Kind = ModelProto.SentencePiece


class SentencePieces:
    """Encoder and decoder for a unigram or BPE ``.model`` file on the submitting machine.

    Encoding and decoding are column functions that need no shuffle, so row order is preserved
    regardless of the other columns. Models with pieces that span words, or with user-defined or
    unused pieces, are rejected.
    """

    def __init__(self, model_file: str):
        self._model = Path(model_file).read_bytes()
        _check_supported(ModelProto.FromString(self._model))

    def encode(self, text: Column | str = "text") -> Column:
        """Encode the full text as token ids. Null or empty text returns an empty array."""
        return batches.batch_udf(self._encode, "array<int>", _CHUNK_BYTES)(
            batches.sanitize_text(text)
        )

    def decode(self, ids: Column | str = "ids") -> Column:
        """Decode token ids to normalised text. A literal U+2581 is decoded as a space.

        A null array decodes to an empty string. Control ids are dropped, null or out-of-range ids
        map to the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
        """
        token_ids = F.coalesce(ids, F.array()).try_cast("array<int>")
        return batches.batch_udf(self._decode, "string")(token_ids)

    def round_trip(self, text: Column | str = "text") -> Column:
        """Encode and decode in a single worker, returning a struct of ``ids`` and ``decoded``."""
        udf = batches.batch_udf(
            self._round_trip, "ids array<int>, decoded string", _CHUNK_BYTES
        )
        return udf(batches.sanitize_text(text))

    @cached_property
    def _vocabulary(self) -> _Vocabulary:
        return _Vocabulary(self._model)

    def _encode(self, texts: pa.Array) -> pa.Array:
        return self._vocabulary.encode(texts)

    def _decode(self, ids: pa.ListArray) -> pa.Array:
        return self._vocabulary.decode(ids)

    def _round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self._encode(texts)
        decoded = pa.concat_arrays(
            [self._decode(chunk) for chunk in batches.iter_chunks(ids, 2**18)]
        )
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])


class _Vocabulary:
    """Lookup tables for a model, built once per worker."""

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        processor = SentencePieceProcessor(model_proto=model)
        self._normalize = processor.normalize
        self._unknown = processor.unk_id()
        self._dummy_prefix = " " * proto.normalizer_spec.add_dummy_prefix
        self._bytes = [
            i for i, piece in enumerate(proto.pieces) if piece.type == _Kind.BYTE
        ]
        self._surfaces = pa.array(
            [_surface(piece, proto) for piece in proto.pieces], pa.binary()
        )

        pieces = {
            i: piece
            for i, piece in enumerate(proto.pieces)
            if piece.type == _Kind.NORMAL
        }
        texts = {i: piece.piece for i, piece in pieces.items()}
        self._scores = {i: piece.score for i, piece in pieces.items()}
        self._lengths = {_NO_PIECE: 1} | {i: len(text) for i, text in texts.items()}
        self._matcher = SuffixMatcher(texts)
        is_bpe = proto.trainer_spec.model_type == TrainerSpec.BPE
        self._relax = (
            _MergeOrder(texts, self._scores).relax if is_bpe else self._relax_by_score
        )
        self._cache = batches.WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = pa.array(map(self._normalize, texts.to_pylist()), pa.string())
        # Each run of space marks starts a word: insert a separator before every mark, then
        # remove the separators that directly follow a mark.
        delimited = pc.replace_substring(
            normalized, _SPACE_MARK, _SEPARATOR + _SPACE_MARK
        )
        delimited = pc.replace_substring(
            delimited, _SPACE_MARK + _SEPARATOR, _SPACE_MARK
        )
        return self._cache.encode(pc.split_pattern(delimited, _SEPARATOR))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat = ids.flatten().fill_null(self._unknown).to_numpy()
        flat = np.where((flat >= 0) & (flat < len(self._surfaces)), flat, self._unknown)
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(flat)), b""
        )
        texts = (data.decode(errors="replace") for data in joined.to_pylist())
        return pa.array(
            (text.removeprefix(self._dummy_prefix) for text in texts), pa.string()
        )

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        text = _SEPARATOR.join(words)
        last_ids = self._relax(self._matcher.edges(text), len(text))
        bounds = accumulate((len(word) + 1 for word in words), initial=0)
        return [
            self._walk_back(text, last_ids, start, end - 1)
            for start, end in pairwise(bounds)
        ]

    def _relax_by_score(self, edges: Iterable[tuple], text_length: int) -> list[int]:
        # As in SentencePiece, an unknown character scores 10 below the lowest-scoring piece.
        scores = self._scores | {_NO_PIECE: min(self._scores.values()) - 10}
        best_scores = [0.0] + [-math.inf] * text_length
        last_ids = [_NO_PIECE] * (text_length + 1)
        for start, end, piece_id in edges:
            if (score := best_scores[start] + scores[piece_id]) > best_scores[end]:
                best_scores[end], last_ids[end] = score, piece_id
        return last_ids

    def _walk_back(
        self, text: str, last_ids: list[int], start: int, end: int
    ) -> list[int]:
        ids = []
        while end > start:
            piece_id = last_ids[end]
            end -= self._lengths[piece_id]
            if piece_id != _NO_PIECE:
                ids.append(piece_id)
            elif self._bytes:
                ids += [self._bytes[byte] for byte in reversed(text[end].encode())]
            elif ids[-1:] != [self._unknown]:
                ids.append(self._unknown)
        return ids[::-1]


class SuffixMatcher:
    """Finds all occurrences of vocabulary pieces, given a mapping from id to piece text."""

    def __init__(self, pieces: dict[int, str]):
        self._ids = np.array(sorted(pieces, key=pieces.get))
        texts = sorted(pieces.values())
        self._lengths = np.array([len(text) for text in texts])
        self._depth = int(self._lengths.max())
        # Matching suffixes sort between the piece and the piece padded with the max code point.
        self._lowest = np.array(texts)
        self._highest = np.array(
            [text.ljust(self._depth, "\U0010ffff") for text in texts]
        )

    def edges(
        self, text: str, block_size: int = _BLOCK_CHARACTERS
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, id)`` for each match, ordered by end and then start.

        An out-of-vocabulary character gets its own edge with id -1. Text longer than
        ``block_size`` is indexed in overlapping blocks, bounding memory even for very long words.
        """

        def get_block_edges(offset: int) -> Iterator[tuple[int, int, int]]:
            base = max(offset - self._depth, 0)
            starts, ends, ids = self._search(text[base : offset + block_size])
            mask = ends + base > offset
            return zip(
                *map(memoryview, (starts[mask] + base, ends[mask] + base, ids[mask]))
            )

        return chain.from_iterable(
            map(get_block_edges, range(0, len(text), block_size))
        )

    def _search(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Truncate suffixes to the longest piece length, as later characters cannot affect a match.
        padded = batches.code_points(text + "\0" * self._depth)
        suffixes = np.ndarray(
            len(text), f"<U{self._depth}", padded, strides=padded.strides
        ).copy()
        suffix_array = np.argsort(suffixes, kind="stable")
        sorted_suffixes = suffixes[suffix_array]
        lower = np.searchsorted(sorted_suffixes, self._lowest, "left")
        counts = np.searchsorted(sorted_suffixes, self._highest, "right") - lower

        ranks = np.arange(counts.sum()) + np.repeat(
            lower - (np.cumsum(counts) - counts), counts
        )
        starts = suffix_array[ranks]
        lengths = np.repeat(self._lengths, counts)
        unknown = np.flatnonzero(
            np.bincount(starts[lengths == 1], minlength=len(text)) == 0
        )
        ids = np.r_[np.repeat(self._ids, counts), np.full(len(unknown), _NO_PIECE)]
        starts, ends = np.r_[starts, unknown], np.r_[starts + lengths, unknown + 1]
        order = np.argsort(ends * self._depth + starts - ends)
        return starts[order], ends[order], ids[order]


class _MergeOrder:
    """Checks which pieces can be adjacent in BPE, which merges by top score, leftmost first."""

    def __init__(self, texts: dict[int, str], scores: dict[int, float]):
        self._texts = texts
        self._score_of = {text: scores[piece_id] for piece_id, text in texts.items()}
        self._history = lru_cache(None)(self._merge_history)
        self._stay_apart = lru_cache(_PAIR_CACHE_SIZE)(self._replay)

    def relax(self, edges: Iterable[tuple], text_length: int) -> list[int]:
        """Return the id of the last piece in the encoding of each prefix of the text."""
        last_ids = [_NO_PIECE] + [None] * text_length
        for start, end, piece_id in edges:
            if last_ids[end] is None and self._stay_apart(last_ids[start], piece_id):
                last_ids[end] = piece_id
        return last_ids

    def _replay(self, prev_id: int, piece_id: int) -> bool:
        """Return whether both pieces form before any merge across their boundary is applied."""
        if piece_id == _NO_PIECE:
            return True
        right = self._history(piece_id)
        if prev_id == _NO_PIECE or not right:
            return bool(right)
        left = self._history(prev_id)
        left_step = 0
        right_step = 0
        while True:
            (_, tail, left_score), (head, _, right_score) = (
                left[left_step],
                right[right_step],
            )
            boundary_score = self._score_of.get(tail + head, _NO_MERGE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE:
                return True
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1

    def _merge_history(self, piece_id: int) -> list[tuple[str, str, float]]:
        """Return (first part, last part, next merge score) per step, or [] if it never forms."""
        parts, history = list(self._texts[piece_id]), []
        while len(parts) > 1:
            scores = [self._score_of.get(a + b, _NO_MERGE) for a, b in pairwise(parts)]
            if (best_score := max(scores)) == _NO_MERGE:
                return []
            history.append((parts[0], parts[-1], best_score))
            pos = scores.index(best_score)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return [*history, (parts[0], parts[0], _NO_MERGE)]


def _surface(piece: ModelProto.SentencePiece, model: ModelProto) -> bytes:
    if piece.type == _Kind.BYTE:
        return bytes.fromhex(piece.piece[3:5])
    if piece.type == _Kind.UNKNOWN:
        return model.trainer_spec.unk_surface.encode()
    return (
        b""
        if piece.type == _Kind.CONTROL
        else piece.piece.replace(_SPACE_MARK, " ").encode()
    )


def _check_supported(model: ModelProto) -> None:
    if model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("Only unigram and BPE models are supported.")
    if not model.normalizer_spec.escape_whitespaces:
        raise ValueError("The model must write blanks as U+2581.")
    for piece in model.pieces:
        spans_words = _SPACE_MARK in piece.piece.lstrip(_SPACE_MARK)
        if spans_words or piece.type in (_Kind.USER_DEFINED, _Kind.UNUSED):
            raise ValueError(
                f"The piece {piece.piece!r} spans words, is user-defined or unused."
            )
