"""Format conversations as training windows within a token budget, using only Spark SQL.

Each turn is rendered as ``<turn role>text</turn>`` plus a newline. ``&``, ``<`` and ``>`` in roles
and texts are HTML-escaped, which prevents marker injection and keeps the format reversible.

Cumulative token counts split a conversation into spans of whole turns. A window contains the
conversation's initial system turn, as much of the previous span as fits the history limit, and
its own span. Only assistant texts in its own span are loss targets, so each is trained on once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.expressions import null_to_empty
from meterlake.llm.staging import stage
from meterlake.operators.ordered import RowNumber, with_window_measures

SYSTEM, ASSISTANT = "system", "assistant"

_OPEN, _CLOSE = "<turn ", "</turn>\n"
_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
_MARKER_TOKENS = 4
# Partition into sections of 2**_SECTION_BITS turn numbers so no conversation overloads a task.
_SECTION_BITS = 12
_MAX_SECTION_ROWS = 2 * 2**_SECTION_BITS
_OVERLAP_TURNS = 2
_MAX_POSITION = 2**63 - 1


def estimate_tokens(text: Column) -> Column:
    """Estimate the token count: one per four letters or digits, and one per other symbol."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|\S"))


@dataclass(frozen=True)
class ChatFormat:
    """Builds windows of at most ``budget`` tokens, with up to ``history`` tokens of prior turns.

    If ``learn_to_stop`` is set, each loss span also includes the turn's closing marker.
    """

    budget: int = 1024
    history: int = 384
    learn_to_stop: bool = False

    def __post_init__(self):
        if not 0 <= 2 * self.history < self.budget:
            raise ValueError("The history must be less than half of the budget.")

    def windows(self, turns: DataFrame, tokens: Column | None = None) -> DataFrame:
        """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

        Returns the sort keys ``conv_id``, ``section`` and ``window``, along with ``text``,
        ``loss_spans`` (code point offsets, ``start`` inclusive and ``end`` exclusive),
        ``n_tokens``, ``n_repeated`` (the number of leading turns repeated from an earlier window)
        and ``over_budget``. Pass ``tokens`` to use exact token counts instead of the estimate.
        Grouping by ``part``, a struct of ``conv_id`` and ``section``, needs no further shuffle.
        ``whole`` is true when a part covers its entire conversation.

        Turns are never truncated or dropped: one that does not fit alongside the system turn gets
        a window flagged ``over_budget``. Null roles and texts are treated as empty, null turn
        numbers sort last, and ties are broken by role and text. Duplicate rows are kept as separate
        turns, and rows with a null ``conv_id`` form one conversation. Empty input returns no rows.

        A new ``section`` starts at every multiple of 4,096 in ``turn`` and repeats the previous
        two turn numbers as history. If duplicate or null turn numbers would put more than 8,192
        rows in a section, the conversation is first renumbered, preserving its order.
        """
        text = null_to_empty("text")
        token_count = (
            estimate_tokens(text) if tokens is None else F.greatest(tokens, F.lit(0))
        )
        normalized = turns.select(
            "conv_id",
            F.coalesce(F.col("turn").cast("bigint"), F.lit(_MAX_POSITION)).alias(
                "place"
            ),
            null_to_empty("role").alias("role"),
            text.alias("text"),
            (token_count + _MARKER_TOKENS).cast("bigint").alias("tokens"),
        )
        sectioned = _split_into_sections(_renumber_oversized_conversations(normalized))
        parts = _summarize_parts(sectioned)
        system_tokens = parts.select(
            "part", "opens", F.col("system.tokens").alias("reserved")
        )
        spans = self._spans(sectioned.join(system_tokens, "part", "left"))
        return self._render(self._with_context(spans.join(parts, "part", "left")))

    def _spans(self, turns: DataFrame) -> DataFrame:
        """Group turns into spans by the first window that contains the end of each turn.

        Window k starts at token offset k * stride. A turn that starts before its window is longer
        than the history limit and gets its own span.
        """
        window_spec = Window.partitionBy("part").orderBy("place", "role", "text")
        cum_tokens = F.sum("tokens").over(
            window_spec.rowsBetween(Window.unboundedPreceding, 0)
        )
        reserved = F.coalesce("reserved", F.lit(0))
        capacity = F.greatest(self.budget - reserved, F.lit(1))
        stride = F.greatest(capacity - self.history, F.ceil(capacity / 2))
        # The initial system turn is budgeted separately, so it is placed before offset 0.
        turns = turns.withColumn(
            "end", cum_tokens - F.when(F.col("opens"), reserved).otherwise(0)
        )
        begin = F.col("end") - F.col("tokens")
        window_idx = F.greatest(F.ceil((F.col("end") - capacity) / stride), F.lit(0))
        is_long_turn = (window_idx > 0) & (begin < window_idx * stride)
        turn = F.struct(begin.alias("begin"), "tokens", "role", "text", "repeated")
        return turns.groupBy(
            "part", (2 * window_idx - is_long_turn.cast("int")).alias("span")
        ).agg(
            F.sort_array(F.collect_list(turn)).alias("own"),
            F.sum("tokens").alias("own_tokens"),
        )

    def _with_context(self, spans: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("part").orderBy("span")
        own_turns = F.col("own")
        system_turn = F.col("system")
        remaining = (
            self.budget - F.coalesce(system_turn.tokens, F.lit(0)) - F.col("own_tokens")
        )
        cutoff = F.greatest(
            own_turns[0].begin - F.least(remaining, F.lit(self.history)), F.lit(0)
        )
        history = F.filter(
            F.coalesce("before", F.array()), lambda turn: turn.begin >= cutoff
        )
        system_prefix = F.array_compact(
            F.array(F.when(own_turns[0].begin >= 0, system_turn))
        )
        context = F.transform(
            F.concat(system_prefix, history),
            lambda turn: turn.withField("repeated", F.lit(True)),
        )
        return (
            spans.withColumn("before", F.lag(own_turns).over(window_spec))
            .filter(F.exists(own_turns, lambda turn: ~turn.repeated))
            .select(
                "part",
                F.coalesce("whole", F.lit(True)).alias("whole"),
                (F.row_number().over(window_spec) - 1).alias("window"),
                F.concat(context, own_turns).alias("turns"),
            )
        )

    def _render(self, windows: DataFrame) -> DataFrame:
        def render_turn(turn: Column) -> Column:
            return F.struct(
                F.concat(F.lit(_OPEN), escape(turn.role), F.lit(">")).alias("head"),
                escape(turn.text).alias("body"),
                ((turn.role == ASSISTANT) & ~turn.repeated).alias("target"),
            )

        def add_loss_span(acc: Column, turn: Column) -> Column:
            start = acc.length + F.length(turn.head)
            body_end = start + F.length(turn.body)
            end = body_end + len(_CLOSE) * self.learn_to_stop
            appended = F.array_append(
                acc.spans, F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn.target, appended).otherwise(acc.spans)
            return F.struct(
                (body_end + len(_CLOSE)).alias("length"), spans.alias("spans")
            )

        empty_spans = F.array().cast("array<struct<start: int, end: int>>")
        initial_acc = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
        lines = F.transform(
            "written", lambda turn: F.concat(turn.head, turn.body, F.lit(_CLOSE))
        )
        n_tokens = F.aggregate(
            "turns.tokens", F.lit(0).cast("bigint"), lambda acc, n: acc + n
        )
        return windows.withColumn("written", F.transform("turns", render_turn)).select(
            "part.*",
            "window",
            F.array_join(lines, "").alias("text"),
            F.aggregate("written", initial_acc, add_loss_span).spans.alias(
                "loss_spans"
            ),
            n_tokens.alias("n_tokens"),
            F.size(F.filter("turns", lambda turn: turn.repeated)).alias("n_repeated"),
            (n_tokens > self.budget).alias("over_budget"),
            "part",
            "whole",
        )


def escape(text: Column) -> Column:
    """HTML-escape ``&``, ``<`` and ``>`` so the text cannot contain a turn marker."""
    for plain, escaped in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    for plain, escaped in reversed(_ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def read_turns(text: Column) -> Column:
    """Parse a formatted window into the ``role`` and ``text`` of each turn."""
    turn_pattern = F.lit(f"{_OPEN}([^>]*)>([^<]*){_CLOSE}")
    return F.zip_with(
        F.regexp_extract_all(text, turn_pattern, 1),
        F.regexp_extract_all(text, turn_pattern, 2),
        lambda role, body: F.struct(
            unescape(role).alias("role"), unescape(body).alias("text")
        ),
    )


def read_targets(text: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each loss span in a formatted window."""
    return F.transform(
        loss_spans,
        lambda span: unescape(F.substr(text, span.start + 1, span.end - span.start)),
    )


def _renumber_oversized_conversations(df: DataFrame) -> DataFrame:
    """Assign each row a unique ``place`` in conversations that exceed the section row limit."""
    section_sizes = df.groupBy("conv_id", F.shiftright("place", _SECTION_BITS)).count()
    oversized_sections = section_sizes.filter(F.col("count") > _MAX_SECTION_ROWS)
    oversized_ids = stage(oversized_sections.select(F.col("conv_id").alias("crowded")))
    if not oversized_ids.size:
        return df
    ids = oversized_ids.as_join_side()
    join_cond = F.expr("conv_id <=> crowded")
    # A materialized tie-breaker lets even identical rows be split across tasks.
    skewed = df.join(ids, join_cond, "left_semi").withColumn(
        "tie", F.monotonically_increasing_id()
    )
    order_by = ["place", "role", "text", "tie"]
    numbered = with_window_measures(
        stage(skewed).rows, ["conv_id"], order_by, number=RowNumber()
    )
    renumbered = numbered.withColumn("place", F.col("number") - 1).select(df.columns)
    return df.join(ids, join_cond, "left_anti").union(renumbered)


def _split_into_sections(df: DataFrame) -> DataFrame:
    """Assign each turn to a conversation ``part``, copying a part's last turns into the next."""
    section = F.shiftright("place", _SECTION_BITS)
    in_overlap = F.pmod("place", 2**_SECTION_BITS) >= 2**_SECTION_BITS - _OVERLAP_TURNS
    sections = F.when(in_overlap, F.array(section, section + 1)).otherwise(
        F.array(section)
    )
    return df.withColumn("section", F.explode(sections)).select(
        F.struct("conv_id", "section").alias("part"),
        *("place", "role", "text", "tokens"),
        (F.col("section") != section).alias("repeated"),
    )


def _summarize_parts(df: DataFrame) -> DataFrame:
    """Return the conversation's initial ``system`` turn for each ``part``.

    ``opens`` marks the part that starts the conversation. Parts that are a ``whole`` conversation
    with no initial system turn are omitted.
    """
    turn = F.struct(
        F.lit(-1).cast("bigint").alias("begin"), "tokens", "role", "text", "repeated"
    )
    # Shuffle the text of system turns only.
    system = F.when(
        F.col("role") == SYSTEM, F.struct("text", turn.alias("turn"))
    ).alias("system")
    first_turns = df.groupBy("part").agg(
        F.min(F.struct("place", "role", system)).alias("first")
    )
    conv_window = Window.partitionBy("part.conv_id")
    opening_turn = F.min("first").over(conv_window)
    is_whole = F.count("*").over(conv_window) == 1
    return (
        first_turns.withColumns({"opening": opening_turn, "whole": is_whole})
        .filter((F.col("opening.role") == SYSTEM) | ~F.col("whole"))
        .select(
            "part",
            "whole",
            F.col("opening.system.turn").alias("system"),
            (
                F.shiftright("opening.place", _SECTION_BITS) == F.col("part.section")
            ).alias("opens"),
        )
    )
