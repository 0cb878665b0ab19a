from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from duecast.llm import arrays
from duecast.llm.tables import attach, salted_join
from duecast.llm.text import CHUNK_BYTES, Texts
from duecast.operators.frames import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import collect_row_counts

TEXT_LISTS = st.lists(
    st.none() | st.text("ab \t\n\x0b\x1c\x00é 😀", max_size=40), max_size=6
)


@given(TEXT_LISTS)
@settings(deadline=None, database=None)
def test_tokenization_and_word_hashes_match_brute_force(texts):
    spans = Texts.of(pa.array(["skipped", *texts], pa.string())[1:]).words()
    expected = [word for text in texts for word in brute_force.words(text)]
    assert [word.decode() for word in spans.column().to_pylist()] == expected
    assert np.diff(spans.bounds).tolist() == [
        len(brute_force.words(text)) for text in texts
    ]
    hashes = spans.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 9))
@settings(deadline=None, database=None)
def test_sliding_window_hashes_and_minima(values, window_size):
    windows = [
        tuple(values[start : start + window_size])
        for start in range(len(values) - window_size + 1)
    ]
    hashes = arrays.ngram_hashes(arrays.mix64(np.array(values)), window_size).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    assert arrays.sliding_minima(np.array(values), window_size).tolist() == [
        min(window) for window in windows
    ]


def test_chunking_does_not_split_or_drop_texts():
    texts = ["a" * (CHUNK_BYTES // 2), "", "b" * (3 * CHUNK_BYTES), "c", "d"]
    chunks = list(Texts.of(pa.array(texts)).chunks())
    assert [start for start, _ in chunks] == [0, 2, 3]
    assert [
        text.decode() for _, chunk in chunks for text in chunk.column().to_pylist()
    ] == texts


def test_lookup_joins_are_null_safe_and_overwrite_conflicting_columns(spark):
    df = create_local_df(
        spark,
        [(1, "a", 0, 7), (2, None, 0, 7), (3, "b", 0, 7)],
        "id int, key string, n int, _fact int",
    )
    lookup_df = create_local_df(spark, [("a", 10), (None, 20)], "key string, n int")
    expected = {(1, "a", 10, 7): 1, (2, None, 20, 7): 1, (3, "b", None, 7): 1}
    assert collect_row_counts(attach(df, lookup_df, ["key"], n_facts=2)) == expected
    assert (
        collect_row_counts(salted_join(df, lookup_df, ["key"], col("id"))) == expected
    )
