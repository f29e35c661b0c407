"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.compare import collect_rows

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "ve",
    "dor",
    "pi",
    "né",
    "zö",
    "qua",
    "bel",
    "os",
]
# Column names that the operators use internally or in their output.
CLASHING_COLUMNS = (
    "hash count version label parent node chunks spans anchor start stop position score kept keep_id component_id "
    "n_shingles document finding token_ids severity grade contaminated host path rule verdict token slot"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One",
    "a\x00b c\xa0d",
    "😀 二 ÉCOLE x",
    "x" * 100_000,
]


def random_words(seed: object, length: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5))) for _ in range(length)
    ]


def random_sentence(seed: object, length: int = 9) -> str:
    return " ".join(random_words(seed, length))


def replace_words(words: list[str], positions, seed: object = 0) -> list[str]:
    return [
        f"new{seed}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


def build_corpus(texts: list, seed: int = 1) -> dict:
    """Return ``texts`` followed by the edge-case texts, keyed by shuffled ids including negative and extreme values."""
    texts = [*texts, *EDGE_CASE_TEXTS]
    ids = [-(2**63), 2**63 - 1, *range(-3, len(texts) - 5)]
    return dict(zip(random.Random(seed).sample(ids, len(ids)), texts))


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from ``doc_id, text`` rows or a dict, with extra columns to test for name collisions."""
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in [*CLASHING_COLUMNS, "odd.name"]}
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = collect_rows(df.select("doc_id", *columns))
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1:] if len(columns) > 1 else row[1] for row in rows}
