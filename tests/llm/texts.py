"""Builders for test documents. All text, including toxic terms, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "WORD",
    "one two  three\nfour",
    "1234 !!!",
    "É é é ß İ ΟΔΟΣ     \x1f \x00 x",
    "語言模型 🔌🔌 <|endoftext|> it's",
    "a b c a b c\r\na b c a b c\r\n\n\n",
]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu".split()


def generate_text(
    seed: object, num_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate deterministic text from pseudowords and about 25% English stopwords."""
    rng = random.Random(str(seed))

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "is"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(num_words))


def replace_words(text: str, seed: object, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split()
    rng = random.Random(str(seed))
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: list
) -> DataFrame:
    """Create documents with IDs from 0 and one language and source, unless set in ``columns``."""
    texts = list(texts)
    count = len(texts)
    data = {
        "doc_id": range(count),
        "text": texts,
        "lang": ["en"] * count,
        "source": ["s"] * count,
    }
    dtypes = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    arrays = {
        name: pa.array(values, dtypes.get(name))
        for name, values in (data | columns).items()
    }
    return spark.createDataFrame(pa.table(arrays))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or temporary columns."""
    return df.withColumns({name: F.lit("unrelated") for name in (*names, "odd.name")})


def collect_sorted_records(df: DataFrame, *sort_columns: str) -> list[dict]:
    return (
        df.toArrow().sort_by([(name, "ascending") for name in sort_columns]).to_pylist()
    )


def brute_force_groups(
    sets: dict[int, set], threshold_pct: int = 80
) -> tuple[dict, dict]:
    """Return the minimum ID in each ID's connected component and each edge's Jaccard similarity."""
    roots = {doc_id: doc_id for doc_id in sets}
    edges = {}
    for a in sets:
        for b in (other_id for other_id in sets if other_id > a and sets[other_id]):
            intersection_size = len(sets[a] & sets[b])
            union_size = len(sets[a]) + len(sets[b]) - intersection_size
            if 100 * intersection_size >= threshold_pct * union_size:
                edges[a, b] = intersection_size / union_size
                min_root, max_root = sorted((roots[a], roots[b]))
                roots.update(
                    {doc_id: min_root for doc_id in sets if roots[doc_id] == max_root}
                )
    return roots, edges
