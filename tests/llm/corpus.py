"""Small test corpora and brute-force reference helpers. All words and texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from larder.runtime import create_small_df

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMN_NAMES = "doc id row size weight score gone parts place drawn stripe digest rate `a.b`".split()


def generate_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mé",
        "nu",
        "pri",
        "sto",
        "tä",
        "vi",
        "wu",
        "zen",
        "bo",
        "dra",
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_sentence(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


LONG_TEXT = "\n".join(generate_sentence(9000 + line, 4000) for line in range(5))

# (doc_id, text, source): nulls in every column, blank and very long texts, duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (9001, None, "web"),
    (9002, "", None),
    (9003, " \t\n\x0b ", "web"),
    (9004, "", "books"),
    (9005, LONG_TEXT, "books"),
    (9006, generate_sentence(9106, 30), None),
    (9006, generate_sentence(9106, 30), None),
    (9007, generate_sentence(9107, 30), "web"),
    (9007, generate_sentence(9207, 30), "web"),
    (None, generate_sentence(9108, 30), "web"),
    (None, None, None),
    (9009, "🍲\x00 <|endoftext|> " + "x" * 5000, "Ünï"),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame of (doc_id, text[, source]) plus conflicting columns."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    df = create_small_df(
        spark, padded_rows, "doc_id bigint, text string, source string"
    )
    return df.repartition(3, "doc_id").selectExpr(
        "*", *(f"'x' AS {c}" for c in CONFLICTING_COLUMN_NAMES)
    )


def rows_equal(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> bool:
    return Counter(map(tuple, actual)) == Counter(map(tuple, expected))


def tokenize_ascii(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def find_connected_components(
    sets: Sequence[set], threshold_pct: int = 80
) -> list[int]:
    """Label each set with the lowest index in its connected component.

    Two sets are linked if they overlap with a Jaccard similarity of at least `threshold_pct`.
    """
    labels = list(range(len(sets)))
    for (i, x), (j, y) in combinations(enumerate(sets), 2):
        overlap = len(x & y)
        if overlap and 100 * overlap >= threshold_pct * (len(x) + len(y) - overlap):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels
