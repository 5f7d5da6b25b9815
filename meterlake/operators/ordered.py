"""Window functions over groups that are too large for one task.

A plain window sorts each group in a single task, and an unpartitioned window sorts the whole
table in one. Here the keys are first range-partitioned into *slices* of similar size. The window
runs within each slice, and the state a group needs from its other slices (the *carry*) comes
from a small table of per-slice partial aggregates.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from meterlake.functions.times import MICROSECOND_JSON
from meterlake.session import get_shuffle_partitions

_MIN_SLICES = 32
_MAX_SLICES = 2**14
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 8


class Measure(ABC):
    """A window function that can be computed per slice and combined across slices."""

    backwards = False

    def __init__(self, value: Column | str):
        self.value = F.col(value) if isinstance(value, str) else value

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the partial aggregate of a group's rows in one slice."""

    @abstractmethod
    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Compute a slice's carry from the partial aggregates of the group's slices."""

    @abstractmethod
    def result(self, carry: Column, rows: WindowSpec) -> Column:
        """Compute a row's final value. The carry is null for groups with no slice boundary."""


class RunningSum(Measure):
    """Cumulative sum of a non-null value from the group's first row through the current row."""

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def result(self, carry: Column, rows: WindowSpec) -> Column:
        cumulative_window = rows.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(self.value).over(cumulative_window) + F.coalesce(carry, F.lit(0))


class RemainingSum(RunningSum):
    """Sum of a non-null value from the current row through the group's last row."""

    backwards = True


class RowNumber(RunningSum):
    """The 1-based row number within the group, as a bigint."""

    def __init__(self):
        super().__init__(F.lit(1))


class GroupSum(Measure):
    """Sum of a value over the whole group."""

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(_with_unbounded_frame(slice_window))

    def result(self, carry: Column, rows: WindowSpec) -> Column:
        return F.coalesce(carry, F.sum(self.value).over(_with_unbounded_frame(rows)))


class Lag(Measure):
    """The value from the previous row in the group, or null for the first row."""

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self.value, sort_key)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.lag(summary).over(slice_window)

    def result(self, carry: Column, rows: WindowSpec) -> Column:
        is_first_in_slice = F.lag(F.lit(True)).over(rows).isNull()
        return F.when(is_first_in_slice, carry).otherwise(F.lag(self.value).over(rows))


class Lead(Measure):
    """The value from the next row in the group, or null for the last row."""

    def summary(self, sort_key: Column) -> Column:
        return F.min_by(self.value, sort_key)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.lead(summary).over(slice_window)

    def result(self, carry: Column, rows: WindowSpec) -> Column:
        is_last_in_slice = F.lead(F.lit(True)).over(rows).isNull()
        return F.when(is_last_in_slice, carry).otherwise(F.lead(self.value).over(rows))


class OrderedGroups:
    """Rows grouped on the ``by`` columns and sorted by ascending ``order``, with no ties allowed.

    Slice boundaries come from a random sample of the keys in ``rows``, which costs one scan of
    those columns. They are then embedded as literals, so task retries see the same boundaries.
    Boundaries affect only load balancing, never the result, so they can be reused for any
    DataFrame filtered or aggregated from ``rows``.
    """

    def __init__(self, rows: DataFrame, by: Sequence[str], order: Sequence[str]):
        self._by = list(by)
        self._order = list(order)
        group_key = F.struct(*by) if by else F.lit(0)
        self._key = F.struct(group_key.alias("group"), *order)
        self._tree = _build_boundary_tree(rows.select(self._key.alias("key")))

    def annotate(self, rows: DataFrame, **measures: Measure) -> DataFrame:
        """Add one column per measure, evaluating and shuffling ``rows`` only once."""
        # The generator blocks column pruning and predicate pushdown. The carry and result branches
        # therefore share an identical shuffle exchange, which Spark runs once and reuses.
        pushdown_barrier = F.inline(F.array(F.struct(*rows.columns, "_cut")))
        sliced = (
            self._with_slice(rows)
            .repartition("_slice")
            .select("_slice", pushdown_barrier)
        )
        join_conditions = [sliced["_slice"] == F.col("_part._slice")]
        join_conditions += [
            sliced[name].eqNullSafe(F.col(f"_part.{name}")) for name in self._by
        ]
        # Safe to broadcast: each boundary splits at most one group, adding at most two carry rows.
        joined = sliced.join(
            F.broadcast(self._carries(sliced, measures)), join_conditions, "left"
        )
        result_cols = [
            measure.result(
                F.col(f"_carry.{name}"),
                _build_window_spec(["_slice", *self._by], self._order, measure),
            ).alias(name)
            for name, measure in measures.items()
        ]
        return joined.select(*rows.columns, *result_cols)

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Assign ``_slice`` by binary search of the boundary tree, one bit per level.

        The search visits both boundaries of the slice, so it also sets ``_cut``, which flags rows
        whose group contains one of them and may continue in another slice.
        """
        levels = {
            f"_level_{level}": boundaries for level, boundaries in enumerate(self._tree)
        }
        exprs = ["0 AS _slice_0", "false AS _cut_0"]
        for level, level_col in enumerate(levels):
            boundary = f"get({level_col}, _slice_{level})"
            exprs.append(
                f"2 * _slice_{level} + if({boundary} <= _key, 1, 0) AS _slice_{level + 1}"
            )
            exprs.append(
                f"_cut_{level} OR {boundary}.group = _key.group AS _cut_{level + 1}"
            )
        output_exprs = (
            f"{name}_{len(levels)} AS {name}" for name in ("_slice", "_cut")
        )
        return (
            rows.withColumns({"_key": self._key, **levels})
            .selectExpr("*", *exprs)
            .selectExpr(*rows.columns, *output_exprs)
        )

    def _carries(self, sliced: DataFrame, measures: dict[str, Measure]) -> DataFrame:
        sort_key = F.struct(*self._order)
        summary_cols = [
            measure.summary(sort_key).alias(name) for name, measure in measures.items()
        ]
        carry_cols = [
            measure.carry(
                F.col(name), _build_window_spec(self._by, ["_slice"], measure)
            ).alias(name)
            for name, measure in measures.items()
        ]
        return (
            sliced.filter("_cut")
            .groupBy("_slice", *self._by)
            .agg(*summary_cols)
            .withColumns(
                {
                    "_part": F.struct("_slice", *self._by),
                    "_carry": F.struct(*carry_cols),
                }
            )
            .select("_part", "_carry")
        )


def with_window_measures(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add ``measures`` to ``rows`` in one step. See :class:`OrderedGroups`."""
    return OrderedGroups(rows, by, order).annotate(rows, **measures)


def get_top_n(rows: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order``, with a 1-based ``rank`` column."""
    top_rows = rows.orderBy(*order).limit(n)
    return top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def _build_window_spec(
    by: Sequence[str], order: Sequence[str], measure: Measure
) -> WindowSpec:
    direction = F.desc if measure.backwards else F.asc
    return Window.partitionBy(*by).orderBy(*map(direction, order))


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _sample_rows(rows: DataFrame, sample_size: int) -> DataFrame:
    """Sample the ``sample_size`` rows with the lowest random scores, without counting rows first.

    Assuming similarly sized partitions, row i of partition p implies at least i * p rows in total.
    Scores too high to be selected from that many rows are filtered out early, so most tasks emit
    very few rows.
    """
    row_number = F.monotonically_increasing_id() % 2**33 + 1
    min_row_count = row_number * (F.spark_partition_id() + 1)
    scored = rows.select("*", F.rand(0).alias("_draw"), min_row_count.alias("_rivals"))
    candidates = scored.filter(F.col("_draw") * F.col("_rivals") < 2 * sample_size)
    return candidates.orderBy("_draw").limit(sample_size).select(*rows.columns)


def _build_boundary_tree(keys: DataFrame) -> list[Column]:
    """Build a binary search tree of key quantiles, one array per level: median, quartiles, etc."""
    target_slices = _SLICES_PER_TASK * get_shuffle_partitions(keys.sparkSession)
    depth = (min(max(target_slices, _MIN_SLICES), _MAX_SLICES) - 1).bit_length()
    sample_size = _SAMPLES_PER_SLICE * 2**depth

    # Collect the sample as JSON so each level becomes a single literal, regardless of its size.
    sorted_keys = F.sort_array(F.collect_list("key"))
    as_json = F.transform(sorted_keys, lambda key: F.to_json(key, MICROSECOND_JSON))
    samples = _sample_rows(keys, sample_size).agg(as_json).first()[0]
    level_type = ArrayType(keys.schema["key"].dataType)

    def build_level(width: int) -> Column:
        boundaries = (
            samples[len(samples) * i // (2 * width)] for i in range(1, 2 * width, 2)
        )
        return F.from_json(
            F.lit(f"[{','.join(boundaries)}]"), level_type, MICROSECOND_JSON
        )

    return [build_level(2**level) for level in range(depth)] if samples else []
