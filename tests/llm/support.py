"""Synthetic test data and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import table

DOC_SCHEMA = "doc_id bigint, text string"
FULL_DOC_SCHEMA = f"{DOC_SCHEMA}, lang string, source string, n_chars bigint"
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """row node root count key position lane rank host page lines places words repeats seeds
    best scores slots labels content ticket stratum part terms id unwanted has_word trip
    fingerprint component_id shard slot score margin keep n_words n_lines token_ids""".split()


def generate_text(
    seed: object, length: int, syllables: str = "ta re mo li su ken dor pa vi nu"
) -> str:
    """Generate `length` synthetic words, with a few short words occurring frequently."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    syllable_counts = rng.choices((1, 2, 3, 4), (3, 2, 2, 3), k=length)
    return " ".join(
        "".join(rng.choices(syllable_list, k=count)) for count in syllable_counts
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two  WORDS\n",
    "É é no-break wide \x1c \x00 漢字 🙂",
    "same " * 3_000,
    "x" * 50_000,
    generate_text("long", 60_000),
]


def documents(spark: SparkSession, texts, first_id: int = 0) -> DataFrame:
    return table(spark, DOC_SCHEMA, enumerate(texts, first_id)).repartition(3)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    extra_columns = (
        f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "odd.name"]
    )
    return rows.selectExpr("*", *extra_columns)


def assert_columns_preserved(result: DataFrame, *overwritten: str) -> None:
    preserved = [
        f"`{name}`"
        for name in [*CONFLICTING_COLUMNS, "odd.name"]
        if name not in overwritten
    ]
    assert {value for row in result.select(*preserved).collect() for value in row} == {
        "mine"
    }
    assert len(set(result.columns)) == len(result.columns)
