"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions
and are packed with one bit per language in each slot, so the bitwise AND of an n-gram's slots
gives all languages that contain it. A text is assigned the language with the most hits, after
correcting for each filter's false positive rate.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm import batches
from meterlake.session import materialize

UNDETERMINED = "und"
# Eight languages share a plane of at most 2 MB, so a model never exceeds 64 MB.
MAX_LANGUAGES = 256
MAX_SLOT_BITS = 21

_LONGEST_GRAM = 4
_CHUNK_BYTES = 2**17
_BLOCK_CHARACTERS = 2**19
# Bit offsets of the three slot indices within an n-gram's 64-bit hash.
_PROBE_SHIFTS = (0, 21, 42)
_BLANK = ord(" ")
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


@dataclass(frozen=True, eq=False)
class LanguageFilters:
    """Bloom filters for ``languages``, ordered by descending training data size.

    Each row of ``planes`` holds the slots for eight languages.
    """

    languages: tuple[str, ...]
    planes: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        min_rate: float = 2e-6,
        min_rate_ratio: float = 0.25,
        slot_bits: int = MAX_SLOT_BITS,
    ) -> LanguageFilters:
        """Build the filters from the n-gram counts of every ``text`` with a non-null ``lang``.

        An n-gram is added to a language's filter if its relative frequency is at least
        ``min_rate``, which caps the filter at ``1 / min_rate`` entries. The frequency must also be
        at least ``min_rate_ratio`` times its maximum across languages, which excludes quotations
        and foreign boilerplate. Rows are not deduplicated. Texts without letters contribute
        nothing, and other columns are ignored.
        """
        if not 1 <= slot_bits <= MAX_SLOT_BITS:
            raise ValueError(
                f"slot_bits must be from 1 to {MAX_SLOT_BITS}, not {slot_bits}."
            )
        batches.configure_python_workers(docs.sparkSession)
        counts = materialize(
            docs.select(
                F.col("lang").cast("string"),
                batches.sanitize_text("text").alias("text"),
            )
            .filter(F.col("lang").isNotNull())
            .mapInArrow(_count_ngrams, "lang string, gram bigint, n bigint")
            .groupBy("lang", "gram")
            .agg(F.sum("n").alias("n"))
        )
        by_size = (
            counts.groupBy("lang")
            .agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "lang")
        )
        totals = dict(by_size.take(MAX_LANGUAGES + 1))
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages.")

        planes = np.zeros(((len(totals) + 7) // 8, 2**slot_bits), np.uint8)
        if totals:
            assignments = _assign_grams_to_languages(
                counts, totals, min_rate, min_rate_ratio
            )
            for plane_idx, plane in enumerate(planes):
                slots = _build_plane_slots(assignments, plane_idx, len(plane)).toArrow()
                plane[slots["slot"].to_numpy()] = slots["mask"].to_numpy()
        return cls(tuple(totals), planes)

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of the full text's ``lang`` and ``score``, its share of matching n-grams.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no
        languages. Ties are broken in favour of the language with more training data.
        """
        identify_udf = batches.batch_udf(
            self._identify, "lang string, score double", _CHUNK_BYTES
        )
        return identify_udf(batches.sanitize_text(text))

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """The false positive rate of each language's Bloom filter."""
        set_bits = [
            np.bincount(plane, minlength=256) @ _BITS_OF_BYTE for plane in self.planes
        ]
        fill_ratios = np.ravel(set_bits)[: len(self.languages)] / self.planes.shape[1]
        return fill_ratios ** len(_PROBE_SHIFTS)

    def _identify(self, texts: pa.Array) -> pa.Array:
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            ngram_counts = np.zeros(len(texts))
            hits = np.zeros((len(texts), len(self.languages)))
            for rows, hashes in _iter_ngrams(texts):
                ngram_counts += np.bincount(rows, minlength=len(texts))
                hits += self._hits(rows, hashes, len(texts))
            has_ngrams = ngram_counts > 0
            fp_rates = self.false_positive_rates
            hit_rates = hits[has_ngrams] / ngram_counts[has_ngrams, None]
            adjusted_rates = np.clip(
                (hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1
            )
            langs[has_ngrams] = np.array(self.languages, object)[
                adjusted_rates.argmax(axis=1)
            ]
            scores[has_ngrams] = adjusted_rates.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), scores], ["lang", "score"]
        )

    def _hits(self, rows: np.ndarray, hashes: np.ndarray, n_texts: int) -> np.ndarray:
        probes = [
            (hashes >> shift) & (self.planes.shape[1] - 1) for shift in _PROBE_SHIFTS
        ]
        hits = []
        for plane in self.planes:
            masks = np.bitwise_and.reduce([plane[probe] for probe in probes])
            counts = np.bincount(rows * 256 + masks, minlength=n_texts * 256).reshape(
                n_texts, 256
            )
            hits.append(counts @ _BITS_OF_BYTE)
        return np.hstack(hits)[:, : len(self.languages)]


def _assign_grams_to_languages(
    counts: DataFrame, totals: dict[str, int], min_rate: float, min_rate_ratio: float
) -> DataFrame:
    """Pair each ``gram`` with the index (``number``) of every language it qualifies for."""
    lang_idx = (F.array_position(F.lit(list(totals)), F.col("lang")) - 1).cast("int")
    rate = F.col("n") / F.get(F.lit(list(totals.values())), lang_idx)
    rates = counts.select("gram", lang_idx.alias("number"), rate.alias("rate"))
    rates = rates.filter(F.col("rate") >= min_rate)
    max_rates = rates.groupBy("gram").agg(F.max("rate").alias("best"))
    return rates.join(max_rates, "gram").filter(
        F.col("rate") >= min_rate_ratio * F.col("best")
    )


def _build_plane_slots(
    assignments: DataFrame, plane_idx: int, n_slots: int
) -> DataFrame:
    probes = (
        F.shiftright("gram", shift).bitwiseAND(n_slots - 1) for shift in _PROBE_SHIFTS
    )
    return (
        assignments.filter(F.floor(F.col("number") / 8) == plane_idx)
        .select(F.explode(F.array(*probes).cast("array<int>")).alias("slot"), "number")
        .groupBy("slot")
        .agg(F.expr("bit_or(shiftleft(1, number % 8)) AS mask"))
    )


def _count_ngrams(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams per batch and language, extracting them only once per distinct word."""
    for batch in rows:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            words, freqs = pc.value_counts(
                pc.ascii_split_whitespace(texts).flatten()
            ).flatten()
            for word_indices, hashes in _iter_ngrams(words):
                encoded = pc.dictionary_encode(hashes)
                counts = np.bincount(encoded.indices, freqs.to_numpy()[word_indices])
                columns = [
                    pa.repeat(language, len(counts)),
                    encoded.dictionary,
                    counts.astype(int),
                ]
                yield pa.record_batch(columns, ["lang", "gram", "n"])


def _iter_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of row indices and hashes for the n-grams of each space-padded word."""
    chars = _case_folding_table()[
        batches.code_points(" ".join(["", *texts.to_pylist(), ""]))
    ]
    # Each text includes its leading space, so an n-gram maps to the row of its first character.
    row_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32), pc.utf8_length(texts).to_numpy() + 1
    )
    for start in range(0, len(row_ids), _BLOCK_CHARACTERS):
        end = start + _BLOCK_CHARACTERS
        yield _hash_ngrams(chars[start : end + _LONGEST_GRAM - 1], row_ids[start:end])


def _hash_ngrams(
    chars: np.ndarray, row_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows and hashes of n-grams (n >= 2) starting at positions ``row_ids`` covers."""
    is_letter = chars != _BLANK
    running_hashes = chars.astype(np.uint64) << 32
    rows, hashes = [], []
    for order in range(2, _LONGEST_GRAM + 1):
        running_hashes = batches.mix64(running_hashes[:-1] + chars[order - 1 :])
        if order == 2:
            valid = is_letter[:-1] | is_letter[1:]
        else:
            valid = (
                is_letter[1:-1]
                if order == 3
                else valid[:-1] & is_letter[order - 2 : -1]
            )
        starts = np.flatnonzero(valid[: len(row_ids)])
        rows.append(row_ids[starts])
        hashes.append(running_hashes[starts])
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64)


@cache
def _case_folding_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and the rest to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (ord(char.lower()[0]) if char.isalpha() else _BLANK for char in characters)
    return np.fromiter(folded, np.uint32)
