"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from duecast.operators.frames import create_local_df

_SYLLABLES = "ka lo mi ter un ve ра ñe shi dor é pul".split()


def generate_text(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new tokens."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, duplicates, one ID with two texts, and extreme IDs."""
    text = generate_text(70, 1)
    long_text = generate_text(30_000, 2)
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "one"),
        (904, "ONE"),
        (905, text),
        (905, text),
        (906, text.replace(" ", " \n ")),
        (906, generate_text(60, 3)),
        (None, text),
        (None, None),
        (907, long_text),
        (908, long_text[5000:] + " 😀\x00 end"),
        (909, "z" * 20_000),
        (2**63 - 1, "z" * 300),
        (-(2**63), generate_text(60, 3)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").coalesce(
        n_partitions
    )


def labels(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, label int").coalesce(1)


def add_conflicting_columns(docs_df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal columns."""
    return docs_df.withColumns({name: lit("mine") for name in column_names.split()})


def read_stored_rows(
    data_dir: str, *columns: str, table: str = "documents"
) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns or ("doc_id", "text"))
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))
