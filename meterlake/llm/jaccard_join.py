"""Exact Jaccard similarity join on word shingles using vertical partitioning (Rong et al., 2017).

The global shingle ordering is partitioned into *fragments*, which splits each document's set into
*segments*. A pair's overlap is counted per fragment and then summed, so comparisons with a long
or heavily duplicated document are distributed across its fragments.

Most documents have no near-duplicates. A cheap prefilter excludes from the join those with too
many unique shingles to reach the similarity threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm import batches
from meterlake.llm.screen import count_shared
from meterlake.llm.set_join import RANK_HASH_BITS, SetJoin
from meterlake.llm.staging import stage, exclude_doc_ids
from meterlake.operators.barrier import let

# Each frequency band is split into two fragments.
_FRAGMENT_SHIFT = RANK_HASH_BITS - 1


class FragmentJoin(SetJoin):
    """A set similarity join that counts overlaps per fragment."""

    def _overlaps(
        self, pairs: DataFrame, left: DataFrame, right: DataFrame
    ) -> DataFrame:
        segments = F.inline_outer(_segments(F.col("ranks")))
        fragment_overlap = F.size(F.array_intersect("of_a", "of_b"))
        right = right.select("b", "block", segments.alias("fragment", "of_b"))
        return (
            pairs.join(left, "a")
            .select("a", "b", "block", "sizes", segments.alias("fragment", "of_a"))
            .join(right, ["b", "block", "fragment"])
            .groupBy("a", "b", "sizes")
            .agg(F.sum(fragment_overlap).alias("overlap"))
        )


@dataclass(frozen=True)
class ShingleJoin:
    """Matches documents whose ``words``-word shingles reach ``percent``% Jaccard similarity.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``words`` words
    forms a single shingle. Null or blank text has an empty shingle set and matches nothing.
    Shingles are compared by hashes of at least 56 bits.

    Input rows have an integer ``doc_id`` and a ``text``; other columns are ignored. Rows with the
    same id are deduplicated by keeping the maximum text. Rows with a null id are ignored, and
    empty input returns no rows.
    """

    words: int = 5
    percent: int = 80

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``n_shingles`` and ``component_id`` (the lowest connected id) per ``doc_id``."""
        singletons, join = self._join(docs)
        grouped = join.groups().unionByName(singletons.withColumn("root", F.col("id")))
        return grouped.toDF("doc_id", "n_shingles", "component_id")

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matches ``a``, ``b``, ``similarity`` of distinct sets, and a membership table.

        The membership table maps each ``doc_id`` to its ``n_shingles`` and the ``representative``
        id used in the matches. The number of matches is quadratic in the size of a near-duplicate
        cluster; :meth:`groups` avoids that cost.
        """
        singletons, join = self._join(docs)
        members = join.members.unionByName(
            singletons.withColumn("representative", F.col("id"))
        )
        return join.links(), members.toDF("doc_id", "n_shingles", "representative")

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the rows with the lowest id in each group, and all rows with a null id."""
        return exclude_doc_ids(docs, self.groups(docs).filter("doc_id != component_id"))

    def _join(self, docs: DataFrame) -> tuple[DataFrame, FragmentJoin]:
        """Return ``id`` and ``size`` of documents that cannot match, and a join over the rest."""
        texts = docs.select(
            F.col("doc_id").cast("bigint").alias("id"),
            batches.sanitize_text("text").alias("text"),
        ).filter("id IS NOT NULL")
        counts = stage(count_shared(texts, self._shingle_lists)).rows
        is_candidate = F.expr(
            f"size > 0 AND 100 * shared >= {self.percent} * size OR `rows` > 1"
        )
        candidates = stage(counts.filter(is_candidate).select("id"))
        shingle_udf = batches.batch_udf(self._shingle_lists, "array<bigint>")
        sets = (
            texts.join(candidates.as_join_side(), "id", "left_semi")
            .groupBy("id")
            .agg(F.max("text").alias("text"))
            .select("id", shingle_udf("text").alias("items"))
        )
        return counts.filter(~is_candidate).select("id", "size"), FragmentJoin(
            sets, self.percent
        )

    def _shingle_lists(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's distinct shingle hashes in ascending order."""
        words = batches.split_words(pc.ascii_lower(texts))
        word_counts = np.bincount(words.rows, minlength=len(texts))
        # Pad short texts with blank words so they produce exactly one shingle.
        pad_counts = np.where(
            word_counts > 0, np.maximum(self.words - word_counts, 0), 0
        )
        pad_rows = np.repeat(np.arange(len(texts)), pad_counts)
        pos = np.cumsum(word_counts)[pad_rows]
        padded = batches.Words(
            np.insert(words.rows, pos, pad_rows), np.insert(words.hashes, pos, 0)
        )
        rows, hashes = padded.grams(*range(self.words))

        hashes = hashes.view(np.int64)
        row_indices = np.arange(len(texts) + 1)
        for row_hashes in np.split(hashes, np.searchsorted(rows, row_indices)):
            row_hashes.sort()
        is_first = batches.is_run_start(hashes) | batches.is_run_start(rows)
        offsets = np.searchsorted(rows[is_first], row_indices).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, hashes[is_first])


def _segments(ranks: Column) -> Column:
    """Split sorted ranks into an array of (``fragment``, ``ranks``) structs."""

    def fragment_at(index: Column) -> Column:
        return F.shiftright(F.get(ranks, index), _FRAGMENT_SHIFT)

    def split_at(bounds: Column) -> Column:
        def build_segment(start: Column, index: Column) -> Column:
            segment_ranks = F.slice(ranks, start + 1, F.get(bounds, index + 1) - start)
            return F.struct(
                fragment_at(start).alias("fragment"), segment_ranks.alias("ranks")
            )

        return F.transform(F.slice(bounds, 1, F.size(bounds) - 1), build_segment)

    indices = F.sequence(F.lit(0), F.size(ranks))
    return let(
        F.filter(indices, lambda i: ~fragment_at(i).eqNullSafe(fragment_at(i - 1))),
        split_at,
    )
