"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.bounded import create_local_dataframe

TEXTS_DDL = "doc_id bigint, text string"
DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "word",
    "WORD",
    "Éa éa \U0001f600 中文",
    "nul\x00inside nul\x00",
    "?! ...",
    "x" * 70_000,
    "same " * 60,
]

# The operators' intermediate and output column names, plus some names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "key node size rank count row group block doc draw others digest kept dropped repeated planned "
    "findings decision characters unit origin lines _part Score n_words spans shard a.b c`d"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_words(
    rng: random.Random, count: int, vocab_size: int = 5_000
) -> list[str]:
    """Generate random words with a long-tailed frequency distribution."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_words(rng, rng.randint(0, 1))
    return words


def assign_random_ids(
    texts: Iterable[str | None], seed: int = 0
) -> list[tuple[int, str | None]]:
    """Pair the texts with shuffled IDs, including negative values and values beyond 32 bits."""
    texts = list(texts)
    ids = random.Random(seed).sample(range(-20, len(texts)), len(texts))
    return [
        (base_id * (1 << 33), text) for base_id, text in zip(ids, texts, strict=True)
    ]


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str = TEXTS_DDL
) -> DataFrame:
    return create_local_dataframe(spark, rows, ddl).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    extra_cols = (F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return docs.select(
        "*", *extra_cols, F.create_map(F.lit(1), F.lit(2)).alias("a map")
    )


def assert_extra_columns_preserved(
    result_df: DataFrame, replaced_cols: Sequence[str] = ()
) -> None:
    """Assert that column names are unique and extra columns are unchanged unless replaced."""
    names = [name.lower() for name in result_df.columns]
    assert len(names) == len(set(names))
    row = result_df.first()
    assert all(
        row[name] == name
        for name in CONFLICTING_COLUMN_NAMES
        if name.lower() not in replaced_cols
    )
    assert row["a map"] == {1: 2}


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            smaller, larger = sorted((components[src], components[dst]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}
