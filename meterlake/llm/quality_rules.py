"""Quality filtering in pure Spark SQL: fixed thresholds, then robust outlier detection.

Text statistics vary by language and source, so only the two base rules use manual thresholds. Each
document is mapped to a vector of transformed statistics and rejected if it is too far from the
minimum covariance determinant (MCD) estimate for its language and source.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.expressions import WORD, null_to_empty
from meterlake.llm.robust import MinimumCovarianceDeterminant, chi_square_quantile
from meterlake.llm.staging import stage, exclude_doc_ids
from meterlake.operators.barrier import let
from meterlake.session import materialize

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Standard deviation floor per feature: the deviation tolerated even in a zero-variance group.
FLOORS = {
    "word_length": 0.08,
    "symbols": 0.07,
    "capitals": 0.08,
    "non_letters": 0.09,
    "repeated_lines": 0.25,
    "repeated_words": 0.25,
}

_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Quality filter with two base thresholds and a multivariate outlier rule.

    ``confidence`` is the fraction of normally distributed documents expected to pass. If fewer
    than ``min_group`` documents of a (language, source) group pass the base rules, the group falls
    back to its language's estimate. A language below that size falls back to the whole corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    confidence: float = 0.9999
    min_group: int = 60
    floors: Mapping[str, float] = field(default_factory=FLOORS.copy)

    def assess(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, :data:`COUNTS`, ``base_failed``, ``kept`` and ``distance`` per row.

        ``distance`` is the Mahalanobis distance, or null if a base rule fails. Null or empty text
        has no words and fails. A null ``lang`` or ``source`` is treated as a regular value.
        Duplicate rows are counted and assessed individually, other columns are ignored, and empty
        input returns no rows. Text is read once and never shuffled.
        """
        too_short = F.col("n_words") < max(self.min_words, 1)
        repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        features = _outlier_features()
        feature_vector = F.array(*(features[name] for name in self.floors))
        # Materialised row ids let the joins below spread even identical texts across tasks.
        stats = text_statistics(docs).withColumn(
            "number", F.monotonically_increasing_id()
        )
        rows = materialize(stats).select(
            "number",
            "doc_id",
            *COUNTS,
            (too_short | repetitive).alias("base_failed"),
            F.when(~(too_short | repetitive), feature_vector).alias("x"),
            F.to_json(F.array("lang", "source")).alias("own"),
            F.to_json(F.array("lang")).alias("language"),
        )
        passed = rows.filter("NOT base_failed")
        groups = F.explode(F.array("own", "language", F.lit(""))).alias("group")
        comparison_groups = stage(self._comparison_groups(passed))
        points = materialize(
            comparison_groups.join_to(passed.select(groups, "x", "number"), "group")
        )
        estimates = MinimumCovarianceDeterminant(list(self.floors.values())).fit(points)

        for level in ("own", "language"):
            rows = estimates.attach(rows, level, f"group AS {level}_group", how="left")
        rows = rows.withColumn(
            "group", F.coalesce("own_group", "language_group", F.lit(""))
        )
        threshold = chi_square_quantile(self.confidence, len(self.floors))
        return estimates.distances(rows, how="left").select(
            "doc_id",
            *COUNTS,
            "base_failed",
            (~F.col("base_failed") & (F.col("distance") <= threshold)).alias("kept"),
            F.sqrt("distance").alias("distance"),
        )

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Drop rejected rows and any rows sharing their ``doc_id``, treating null ids as equal."""
        return exclude_doc_ids(docs, self.assess(docs).filter("NOT kept"))

    def _comparison_groups(self, passed: DataFrame) -> DataFrame:
        """Return each ``group`` used as a baseline. The empty string denotes the whole corpus."""
        group_sizes = passed.groupBy("own", "language").count()
        language_sizes = group_sizes.groupBy("language").agg(
            F.sum("count").alias("in_language")
        )
        group = (
            F.when(F.col("count") >= self.min_group, F.col("own"))
            .when(F.col("in_language") >= self.min_group, F.col("language"))
            .otherwise("")
        )
        return (
            group_sizes.join(language_sizes, "language")
            .select(group.alias("group"))
            .distinct()
        )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and exact counts over each document's full text.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words``
    counts words covered by any trigram that occurs more than once in the text.
    """
    text = F.col("text")
    tokenized = docs.select(
        "doc_id",
        F.col("lang").cast("string"),
        F.col("source").cast("string"),
        null_to_empty("text").alias("text"),
    ).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD), 0),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
    }
    count_cols = (count.cast("bigint").alias(name) for name, count in counts.items())
    return tokenized.select("doc_id", "lang", "source", *count_cols)


def _outlier_features() -> dict[str, Column]:
    """Return the text statistics with variance-stabilising transforms applied."""

    def arcsine_ratio(numerator: str, denominator: str) -> Column:
        return F.asin(F.sqrt(F.try_divide(numerator, denominator)))

    return {
        "word_length": F.log(F.try_divide("word_chars", "n_words")),
        "symbols": F.sqrt(F.try_divide("n_symbols", "n_words")),
        "capitals": arcsine_ratio("n_capitals", "word_chars"),
        "non_letters": arcsine_ratio("n_non_letters", "word_chars"),
        "repeated_lines": arcsine_ratio("n_dup_lines", "n_lines"),
        "repeated_words": arcsine_ratio("n_repeat_words", "n_words"),
    }


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting by hash finds a small set of candidates, which are then verified by sorting on text.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(_WINDOW_WORDS)]

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*ngram_at(start)), 32) + start

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("text"), start.alias("start")
        )

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_WINDOW_WORDS - 1), F.lit(0))
    )
    candidates = _filter_duplicates(
        F.transform(start_words, pack_hash_and_start),
        lambda packed: F.shiftright(packed, 32),
    )
    repeats = _filter_duplicates(
        F.transform(candidates, resolve_ngram), lambda ngram: ngram.text
    )
    spans = F.transform(
        repeats,
        lambda ngram: F.sequence(ngram.start, ngram.start + (_WINDOW_WORDS - 1)),
    )
    return F.size(F.array_distinct(F.flatten(spans)))


def _filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. Items must sort by ``key`` first."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_item = F.get(sorted_items, index - 1)
            next_item = F.get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), keep_duplicates)
