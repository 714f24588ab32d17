"""Builders for small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

SYLLABLES = {
    "north": ["th", "er", "ing", "sh", "wo", "and", "ly", "st"],
    "south": ["ción", "ña", "os", "que", "ll", "ado", "í", "ez"],
    "east": ["ко", "ли", "на", "ст", "ов", "ый", "же", "пр"],
}
# Names that the operators also use for intermediate and output columns.
COLLIDING_COLUMNS = [
    "row",
    "key",
    "words",
    "size",
    "rank",
    "count",
    "n_words",
    "n_removed",
    "kept",
    "score",
    "shard",
    "_slice",
]


def generate_words(seed: int, count: int, lang: str = "north") -> list[str]:
    """Generate words in a synthetic language. About a third come from its small set of one-syllable words."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 3, 4])))
        for _ in range(count)
    ]


def text(seed: int, count: int, lang: str = "north") -> str:
    return " ".join(generate_words(seed, count, lang))


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build documents from (id, text[, lang[, source]]) rows, with extra columns to expose name collisions."""
    padded_rows = [(*row, *("north", "web")[len(row) - 2 :]) for row in rows]
    docs = table(
        spark, "doc_id long, text string, lang string, source string", padded_rows
    ).coalesce(2)
    return docs.withColumns(
        {name: F.lit(name) for name in COLLIDING_COLUMNS}
        | {"a.b": F.create_map(F.lit(1), F.lit(2))}
    )


def edge_case_rows(long_text_words: int = 80_000) -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and duplicate ids."""
    return [
        (900, None, "north", "web"),
        (901, "", "north", "web"),
        (902, " \t\n ", None, None),
        (903, text(903, long_text_words), "north", None),
        (None, text(904, 120), None, "web"),
        (None, text(905, 120), "north", "web"),
        (906, text(906, 120), "north", "web"),
        (906, text(906, 120), "north", "web"),
        (906, text(907, 120), "north", "web"),
    ]


def make_null_id_duplicates(spark: SparkSession) -> DataFrame:
    """Build null-id rows with the same text that are identical, or differ only in null position or by a microsecond."""
    noon = datetime(2024, 1, 1, 12)
    extra_values = [
        ("north", None, [1, None], noon),
        ("north", None, [1, None], noon),
        (None, "north", [1, None], noon),
        ("north", None, [None, 1], noon),
        ("north", None, [1, None], noon.replace(microsecond=1)),
    ]
    schema = "doc_id long, text string, source string, lang string, key string, marks array<int>, seen timestamp_ntz"
    return table(
        spark, schema, [(None, text(1, 10), "web", *row) for row in extra_values]
    )


def preserves_input_columns(result: DataFrame, docs: DataFrame) -> bool:
    return result.columns[: len(docs.columns)] == docs.columns and len(
        set(result.columns)
    ) == len(result.columns)
