"""Document fingerprinting with spot signatures (Theobald et al., 2008), in pure Spark SQL.

Stop words are far more frequent in prose than in menus, lists and banners. A *spot signature* is a
stop word (the anchor) plus a short chain of the content words that follow it, so a document's
signature set captures its main content and ignores most boilerplate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.expressions import WORD, null_to_empty
from meterlake.llm.set_join import SetJoin
from meterlake.operators.barrier import let

# Articles, auxiliary verbs and the most common particles in English, French, German and Spanish.
COMMON_WORDS = tuple("""
    a an the this that it is are was were be been has have had and of to in for on with
    le la les un une des du de est sont et en que qui dans pour
    der die das den dem ein eine ist sind und von zu mit
    el los las una es son y del se por con
    """.split())

_TOKEN = r"[\p{L}\p{N}\p{M}]+"


@dataclass(frozen=True)
class SpotSignatures:
    """Builds signatures from one of ``anchors`` and ``chain`` content words, ``distance`` apart.

    Text is lowercased and tokenised into alphanumeric runs, falling back to runs of other symbols
    if there are none. If a text has no anchor, every word is used as one, so only null or blank
    text has no signatures. Texts are processed in full, in time linear in their length.
    """

    anchors: tuple[str, ...] = COMMON_WORDS
    chain: int = 2
    distance: int = 1

    def __post_init__(self):
        if self.chain < 1 or self.distance < 1:
            raise ValueError(
                "The length of a chain and its distance must be at least 1."
            )

    def signatures(self, text: Column | str = "text") -> Column:
        """Return the text's distinct signatures as 64-bit hashes in ascending order."""

        def tokenize(lowered: Column) -> Column:
            tokens = F.regexp_extract_all(lowered, F.lit(_TOKEN), 0)
            return _default_if_empty(
                tokens, F.regexp_extract_all(lowered, F.lit(WORD), 0)
            )

        words = let(F.lower(null_to_empty(text)), tokenize)
        hashes = let(
            words,
            lambda arr: _default_if_empty(self._spots(arr), self._plain_chains(arr)),
        )
        return F.sort_array(F.array_distinct(hashes))

    def near_duplicates(
        self, docs: DataFrame, percent: int = 80
    ) -> LengthPartitionedJoin:
        """Build a join of documents whose signature similarity is at least ``percent`` per cent.

        Rows are deduplicated by ``doc_id``, keeping the maximum signature array. Rows with a null
        id are dropped, and texts without signatures never match. Columns other than ``doc_id``
        and ``text`` are ignored. Empty input returns no rows.
        """
        sets = docs.select(F.col("doc_id").cast("bigint"), self.signatures()).toDF(
            "id", "items"
        )
        deduped = (
            sets.filter("id IS NOT NULL")
            .groupBy("id")
            .agg(F.max("items").alias("items"))
        )
        return LengthPartitionedJoin(deduped, percent)

    def _spots(self, words: Column) -> Column:
        positions = F.transform(
            words, lambda word, pos: F.when(word.isin(*self.anchors), pos)
        )

        def hash_chains(content_words: Column) -> Column:
            # Anchor n (zero-based) is preceded by n anchors and therefore pos - n content words.
            return F.transform(
                F.filter(positions, lambda pos: pos.isNotNull()),
                lambda pos, n: self._signature(
                    F.get(words, pos), content_words, pos - n
                ),
            )

        return let(F.filter(words, lambda word: ~word.isin(*self.anchors)), hash_chains)

    def _plain_chains(self, words: Column) -> Column:
        return F.transform(
            words, lambda word, pos: self._signature(word, words, pos + 1)
        )

    def _signature(
        self, anchor: Column, content_words: Column, start: Column
    ) -> Column:
        offsets = (self.distance * i - 1 for i in range(1, self.chain + 1))
        return F.xxhash64(
            anchor, *(F.get(content_words, start + offset) for offset in offsets)
        )


class LengthPartitionedJoin(SetJoin):
    """Set join that only compares sets in the same or adjacent length partitions."""

    def _partitions(self, size: Column) -> Column:
        partition = length_partition(size, self.percent)
        return F.array(partition, partition + 1)

    def _overlaps(
        self, pairs: DataFrame, left: DataFrame, right: DataFrame
    ) -> DataFrame:
        joined = pairs.join(left.toDF("a", "of_a"), "a").join(right, ["b", "block"])
        overlap = F.size(F.array_intersect("of_a", "ranks")).cast("bigint")
        return joined.select("a", "b", "sizes", overlap.alias("overlap"))


def length_partition(size: Column, percent: int = 80) -> Column:
    """Bucket set sizes so that sets more than one bucket apart cannot reach ``percent``."""
    # The epsilon stops rounding error from separating sizes whose ratio is exactly the threshold.
    return F.floor(F.log(F.greatest(size, F.lit(1))) / (math.log(100 / percent) + 1e-9))


def jaccard_similarity(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if it is below ``threshold``.

    The intersection is skipped when the sizes alone rule out a match. Two empty sets score 1.
    """
    sizes = F.size(left), F.size(right)

    def compute_similarity(overlap: Column) -> Column:
        similarity = overlap / (sizes[0] + sizes[1] - overlap)
        return F.when(similarity >= threshold, similarity).otherwise(0.0)

    return (
        F.when(F.greatest(*sizes) == 0, 1.0)
        .when(F.least(*sizes) / F.greatest(*sizes) < threshold, 0.0)
        .otherwise(let(F.size(F.array_intersect(left, right)), compute_similarity))
    )


def as_fingerprint(signatures: Column) -> Column:
    """Serialise a signature set to a string with 16 hex digits per signature."""
    return F.array_join(
        F.transform(signatures, lambda sig: F.lpad(F.hex(sig), 16, "0")), ""
    )


def _default_if_empty(items: Column, fallback: Column) -> Column:
    return let(items, lambda arr: F.when(F.size(arr) > 0, arr).otherwise(fallback))
