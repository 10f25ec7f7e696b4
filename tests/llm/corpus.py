"""Small test corpora and pure-Python reference implementations of the operators.

All texts generated here are synthetic.
"""

import random
import re
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wirewatch.sources.tables import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "?!",
    "Émile\xa0ÉMILE émile",
    "😀 漢字 \x00 e\u0301",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "size",
        "digest",
        "bucket",
        "cell",
        "row",
        "rank",
        "kept",
        "score",
        "words",
        "hash",
        "label",
    ),
    *(
        "host",
        "path",
        "rule",
        "verdict",
        "start",
        "length",
        "offset",
        "version",
        "prediction",
    ),
    *(
        "text_key",
        "wanted_key",
        "item_id",
        "place",
        "n_words",
        "features",
        "findings",
        "a.b",
    ),
)

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing the wh".split(),
    "de": "ch en ung sch ge ver keit ü ß ä ein pf tz".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ость".split(),
}


def prose(seed: object, length: int, lang: str = "en") -> list[str]:
    """Generate random words in a synthetic language."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(length)
    ]


def text(seed: object, length: int, lang: str = "en") -> str:
    return " ".join(prose(seed, length, lang))


def apply_random_edits(words: list[str], seed: object, num_edits: int) -> str:
    """Replace, insert or delete words at random."""
    rng, words = random.Random(str(seed)), list(words)
    for new_word in prose(("edit", seed), num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[new_word], [new_word, words[pos]], []])
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, any extra fields and the conflicting columns."""
    return with_conflicting_columns(
        create_local_dataframe(
            spark, rows, f"doc_id long, text string{extra_schema}"
        ).repartition(3)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def word_ngrams(words: list[str], width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def shingle_set(words: list[str], width: int) -> set[tuple]:
    return set(word_ngrams(words, min(width, len(words)))) if words else set()


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(
    rows: list[tuple], width: int, threshold: str
) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id, kept)`` using all-pairs Jaccard similarity."""
    shingles = {
        doc_id: shingle_set(split_lowercase_words(text), width) for doc_id, text in rows
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and overlap >= Fraction(threshold) * len(shingles[a] | shingles[b])
    ]
    components = reference_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in components.items()
    )
