"""Synthetic test corpora and brute-force reference implementations of shared steps."""

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from furrowcast.sources.tables import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string"
SORT_LAST = float("inf")
SYLLABLES = "ka lo mi ne su ta ri vo ché ßa ño 雨".split()
FUNCTION_WORDS = {
    "en": "the of and to in is".split(),
    "de": "der die und den von zu".split(),
    "es": "el los que y del por".split(),
    "fr": "le les et du une pour".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "result key place doc variant node lines rows spans pos col all block copy found".split()


def generate_text(seed: Hashable, n_words: int, lang: str = "en") -> str:
    """Generate synthetic text in which every third word is a function word of `lang`."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join(
        w if n % 3 else rng.choice(FUNCTION_WORDS[lang]) for n, w in enumerate(words)
    )


def replace_random_words(text: str, seed: Hashable, n_words: int = 1) -> str:
    """Return the text with `n_words` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_words):
        words[index] = "".join(rng.choices(SYLLABLES, k=3))
    return " ".join(words)


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return null, empty, blank and very long texts, duplicate rows, and shared, null and negative IDs."""
    duplicate_text = generate_text("again", 80)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "two words \0",
        generate_text("long", 30_000),
    ]
    rows = [*enumerate(texts, first_id)]
    duplicate_id = first_id + 10
    shared_id = first_id + 11
    rows += [
        (duplicate_id, duplicate_text),
        (duplicate_id, duplicate_text),
        (shared_id, generate_text("a", 70)),
        (shared_id, generate_text("b", 70)),
    ]
    return [
        *rows,
        (None, duplicate_text),
        (None, generate_text("nameless", 60)),
        (-5, generate_text("negative", 60)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of (doc_id, text) rows with extra columns to expose name collisions."""
    extra_columns = {
        name: lit("mine") for name in [*CONFLICTING_COLUMNS, "dotted.name"]
    }
    return (
        create_local_df(spark, rows, DOCUMENT_SCHEMA)
        .repartition(n_partitions)
        .withColumns(extra_columns)
    )


def assert_extra_columns_preserved(result_df: DataFrame, row: dict) -> None:
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert {row[name] for name in [*CONFLICTING_COLUMNS, "dotted.name"]} == {"mine"}


def brute_force_components(
    nodes: Iterable, has_edge: Callable[[object, object], bool]
) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    roots = {node: node for node in nodes}
    for left, right in combinations(list(roots), 2):
        if roots[left] != roots[right] and has_edge(left, right):
            low, high = sorted((roots[left], roots[right]))
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots
