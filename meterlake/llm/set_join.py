"""Shared candidate generation for exact Jaccard similarity joins on hashed sets.

Identical sets are deduplicated to one *representative*. Items are ordered globally, rarest first,
and items that occur in only one set are dropped. Prefix and positional filtering then apply (Xiao
et al., 2008): two sets can reach the threshold only if their *prefixes* in that order share an
item, and only if enough items follow it in both sets.

Enumerating all matching pairs in a cluster of near-duplicates is quadratic in its size, so
grouping avoids it. Each set is first compared with the *hub* (the most typical set) of each of its
prefix items, which connects a cluster in linear time. A second pass compares only the pairs that
are still in different groups, so no match that would merge two groups is missed. Parity bitmaps
prune most of those pairs that fall just below the threshold (Sandes et al., 2020).
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.components import component_roots
from meterlake.llm.staging import Staged, stage
from meterlake.operators.joins import MAX_BROADCAST_KEYS, prefilter

# An item's global rank is the log2 of its frequency in the high bits, followed by this many bits
# of its hash.
RANK_HASH_BITS = 56

_POSTINGS_PER_BLOCK = 1_000
_PAIRS_PER_BLOCK = 10_000
# An item that occurs in more sets than this is a hot key, too large to shuffle to one task.
_COMMON_ITEM_SETS = 100_000
_BITMAP_WORDS = 4


class SetJoin(ABC):
    """Similarity self-join of ``sets``, with a unique bigint ``id`` and sorted, distinct ``items``.

    Two sets match if their Jaccard similarity is at least ``percent`` per cent. Empty sets never
    match. Subclasses define how overlaps are computed.

    ``members`` holds each set's ``id``, ``size`` and ``representative``, which is the lowest id
    among identical sets.
    """

    def __init__(self, sets: DataFrame, percent: int):
        if not 0 < percent <= 100:
            raise ValueError(
                f"The threshold must be from 1 to 100 per cent, not {percent}."
            )
        self.percent = percent
        # Include the id in an empty set's digest so that empty sets are never deduplicated.
        content = ("items", F.when(F.size("items") == 0, F.array("id", "id")))
        digest = F.struct(
            *(F.xxhash64(F.lit(salt), *content).alias(salt) for salt in "ab")
        )
        size = F.size("items").cast("bigint")
        sets = stage(
            sets.select("id", "items", size.alias("size"), digest.alias("digest"))
        ).rows
        min_ids = stage(sets.groupBy("digest").agg(F.min("id").alias("representative")))
        members = min_ids.join_to(sets.drop("items"), "digest")
        self.members = members.select("id", "size", "representative")
        is_min_id = F.col("id") == F.col("representative")
        self._ranked = stage(
            self._rank(sets.join(min_ids.as_join_side(), is_min_id, "semi"))
        ).rows

    def links(self) -> DataFrame:
        """Return all matching pairs of representatives (``a`` < ``b``) and their ``similarity``."""
        postings = self._postings()
        key_counts = postings.groupBy("key").count().filter("count > 1")
        postings = stage(key_counts).join_to(postings, "key")
        return self._verified(self._meetings(postings, postings, F.expr("a.id < b.id")))

    def groups(self) -> DataFrame:
        """Return each set's ``id``, ``size`` and ``root`` (its connected component's lowest id)."""
        roots = component_roots(self._verified(self._pairs_with_hubs()))
        cross_edges = self._verified(self._pairs_across(roots))
        for side in ("a", "b"):
            cross_edges = _replace_with_roots(cross_edges, side, roots)
        resolved = _replace_with_roots(self.members, "representative", roots)
        resolved = _replace_with_roots(
            resolved, "representative", component_roots(cross_edges)
        )
        return resolved.select("id", "size", F.col("representative").alias("root"))

    @abstractmethod
    def _overlaps(
        self, pairs: DataFrame, left: DataFrame, right: DataFrame
    ) -> DataFrame:
        """Add ``overlap`` to ``pairs``, which has ``a``, ``b`` and their summed ``sizes``.

        ``left`` holds the ``ranks`` of the ``a`` sets. ``right`` holds the ``ranks`` of the ``b``
        sets, replicated for each ``block`` that their pairs are split into.
        """

    def _partitions(self, size: Column) -> Column:
        """Return the partitions to search for matches for a set of this size."""
        return F.array(F.lit(0))

    def _rank(self, sets: DataFrame) -> DataFrame:
        """Return sets with enough shared items to match, and those items' ascending ``ranks``."""
        items = sets.select("id", "size", F.explode("items").alias("item"))
        frequencies = items.groupBy("item").count().filter("count > 1")
        frequency_band = F.shiftleft(F.floor(F.log2("count")), RANK_HASH_BITS)
        rank = frequency_band + F.shiftrightunsigned("item", 64 - RANK_HASH_BITS)
        parities = (
            f"bit_xor(if(pmod(item >> 6, {_BITMAP_WORDS}) = {word}, 1L << int(item & 63), 0))"
            for word in range(_BITMAP_WORDS)
        )
        return (
            _with_frequencies(items, stage(frequencies).rows)
            .groupBy("id", "size")
            .agg(
                F.sort_array(F.collect_list(rank)).alias("ranks"),
                (F.sum("count") / F.col("size")).alias("typical"),
                F.array(*map(F.expr, parities)).alias("bitmap"),
            )
            .filter(
                100 * F.size("ranks").cast("bigint") >= self.percent * F.col("size")
            )
        )

    def _postings(self) -> DataFrame:
        """Return a row per set and prefix ``key``; ``rest`` counts the items from that key on."""
        min_overlap = F.expr(f"({self.percent} * size + 99) DIV 100")
        prefix = F.slice("ranks", 1, (F.size("ranks") - min_overlap + 1).cast("int"))
        set_cols = ("id", "size", "shared", "typical", "bitmap")
        return (
            self._ranked.withColumn("shared", F.size("ranks").cast("bigint"))
            .select(*set_cols, F.posexplode(prefix).alias("place", "rank"))
            .withColumn("part", F.explode(self._partitions(F.col("size"))))
            .selectExpr(
                "xxhash64(rank, part) AS key", "shared - place AS rest", *set_cols
            )
        )

    def _can_link(self, overlap: Column, sizes: Column) -> Column:
        return (100 + self.percent) * overlap >= self.percent * sizes

    def _pairs_with_hubs(self) -> DataFrame:
        set_info = F.struct("typical", "id", "size", "rest")
        postings = self._postings().select("key", set_info.alias("a"))
        hubs = postings.groupBy("key").agg(
            F.max("a").alias("b"), F.count("*").alias("count")
        )
        pairs = stage(hubs.filter("count > 1")).join_to(postings, "key")
        return self._viable(pairs.filter("a.id != b.id"))

    def _pairs_across(self, roots: Staged) -> DataFrame:
        """Return cross-group candidate pairs, without self-joining a key's main group."""
        postings = _replace_with_roots(
            self._postings().withColumn("group", F.col("id")), "group", roots
        )
        key_stats = postings.groupBy("key").agg(
            F.count("*").alias("count"),
            F.min("size").alias("least"),
            F.max_by("group", "typical").alias("main"),
            (F.min("group") != F.max("group")).alias("mixed"),
        )
        postings = stage(
            stage(key_stats.filter("mixed"))
            .join_to(postings, "key")
            .filter(self._can_link(F.col("rest"), F.col("size") + F.col("least")))
            .withColumn("in_main", F.col("group") == F.col("main"))
            .drop("typical", "least", "main", "mixed")
        ).rows
        dedup_condition = F.expr("b.in_main OR a.group < b.group")
        return self._meetings(postings.filter("NOT in_main"), postings, dedup_condition)

    def _meetings(
        self, probes: DataFrame, postings: DataFrame, condition: Column
    ) -> DataFrame:
        """Join on key to find candidates, splitting its ``count`` postings into bounded blocks."""
        num_blocks = F.ceil(F.col("count") / _POSTINGS_PER_BLOCK)
        all_blocks = F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block")
        block_id = F.pmod(F.xxhash64("id"), num_blocks).alias("block")
        left = probes.select("key", F.struct("*").alias("a"), all_blocks)
        right = postings.select("key", F.struct("*").alias("b"), block_id)
        # Each bit that differs between the bitmaps implies an item present in only one set.
        diffs = (
            f"bit_count(a.bitmap[{word}] ^ b.bitmap[{word}])"
            for word in range(_BITMAP_WORDS)
        )
        max_overlap = F.expr(f"(a.shared + b.shared - {' - '.join(diffs)}) DIV 2")
        can_match = self._can_link(max_overlap, F.col("a.size") + F.col("b.size"))
        return self._viable(
            left.join(right, ["key", "block"]).filter(condition & can_match)
        )

    def _viable(self, pairs: DataFrame) -> DataFrame:
        sizes = F.col("a.size") + F.col("b.size")
        candidates = pairs.filter(self._can_link(F.least("a.rest", "b.rest"), sizes))
        return (
            candidates.select("a.id", "b.id", sizes).toDF("a", "b", "sizes").distinct()
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        pairs, count = stage(candidates)
        left, right = (
            prefilter(
                self._ranked.selectExpr(f"id AS {side}", "ranks"),
                pairs.select(side),
                count,
            )
            for side in ("a", "b")
        )
        pairs, right = _assign_blocks(pairs, right)
        return (
            self._overlaps(pairs, left, right)
            .filter(self._can_link(F.col("overlap"), F.col("sizes")))
            .selectExpr("a", "b", "overlap / (sizes - overlap) AS similarity")
        )


def _assign_blocks(pairs: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign each pair to a ``block`` of bounded size and replicate each ``b`` set per block."""
    required_blocks = F.ceil(F.count("*") / _PAIRS_PER_BLOCK).alias("blocks")
    hot_keys = stage(pairs.groupBy("b").agg(required_blocks).filter("blocks > 1"))
    num_blocks = F.coalesce("blocks", F.lit(1))
    block_id = F.pmod(F.xxhash64("a"), num_blocks)
    all_blocks = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    return (
        hot_keys.join_to(pairs, "b", "left")
        .withColumn("block", block_id)
        .drop("blocks"),
        hot_keys.join_to(right, "b", "left")
        .withColumn("block", all_blocks)
        .drop("blocks"),
    )


def _with_frequencies(items: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Join frequencies on ``item``, broadcasting the most frequent items to avoid shuffle skew."""
    by_count = frequencies.filter(F.col("count") > _COMMON_ITEM_SETS).orderBy(
        F.desc("count")
    )
    hot_items = stage(by_count.limit(MAX_BROADCAST_KEYS))
    if not hot_items.size:
        return items.join(frequencies, "item")
    other_items = items.join(hot_items.as_join_side(), "item", "left_anti")
    return other_items.join(frequencies, "item").unionByName(
        hot_items.join_to(items, "item")
    )


def _replace_with_roots(rows: DataFrame, column: str, roots: Staged) -> DataFrame:
    """Replace the ids in ``column`` with their component roots."""
    joined = Staged(roots.rows.toDF(column, "_root"), roots.size).join_to(
        rows, column, "left"
    )
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_root")
