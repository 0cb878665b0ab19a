from __future__ import annotations

import random
from collections import Counter, defaultdict
from dataclasses import replace
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duecast.llm import arrays, queries, tables
from duecast.llm.fm_index import FMIndex
from duecast.llm.ownership import ANCHOR_LIST_SCHEMA, Exchange, unpack_anchor_lists
from duecast.llm.substrings import FMIndexSearch, remove_repeated_words
from duecast.llm.suffix_array import (
    SuffixArraySearch,
    remove_repeated_bytes,
    sort_suffixes,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    add_conflicting_columns,
)

SYMBOL_LISTS = st.lists(st.integers(1, 3), max_size=300)


def check_bytes(docs, rows, search):
    result_rows = remove_repeated_bytes(docs, search).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), tuple(row.kept_bytes))
        for row in result_rows
    )
    assert actual == Counter(brute_force.repeats(rows, brute_force.utf8, search.window))
    assert all(
        row.n_bytes
        == len(brute_force.utf8(row.text))
        == row.n_removed + len(row.kept_bytes)
        for row in result_rows
    )
    return result_rows


def check_words(docs, rows, search):
    result_rows = remove_repeated_words(docs, search).collect()
    expected = brute_force.repeats(rows, brute_force.words, search.window)
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), row.kept_text) for row in result_rows
    )
    assert actual == Counter(
        (doc_id, spans, " ".join(kept_words)) for doc_id, spans, kept_words in expected
    )
    for row in result_rows:
        assert (
            row.n_words
            == len(brute_force.words(row.text))
            == row.n_removed + len(brute_force.words(row.kept_text))
        )
    return result_rows


@given(SYMBOL_LISTS, st.integers(1, 4), st.none() | st.integers(1, 70))
@settings(deadline=None, database=None)
def test_suffixes_are_sorted_up_to_given_depth(symbols, n_repeats, depth):
    symbols = [symbol * 1000 for symbol in symbols] * n_repeats
    suffix_array = sort_suffixes(np.array(symbols, int), depth).tolist()
    assert sorted(suffix_array) == list(range(len(symbols)))
    prefixes = [symbols[start:][:depth] for start in suffix_array]
    assert prefixes == sorted(prefixes)


def test_suffixes_are_sorted_when_batches_reuse_refined_pointers():
    rng = random.Random(1)
    text = b"".join(
        rng.choices([bytes(rng.choices(b"ab", k=90)) for _ in range(5)], k=800)
    )
    prefixes = [
        text[start : start + 200]
        for start in sort_suffixes(np.frombuffer(text, np.uint8), 200)
    ]
    assert prefixes == sorted(text[start : start + 200] for start in range(len(text)))


@given(
    SYMBOL_LISTS,
    st.lists(st.lists(st.integers(1, 5), max_size=30), min_size=1, max_size=4),
    st.integers(1, 8),
)
@settings(deadline=None, database=None)
def test_matching_statistics_return_longest_matches(text, streams, max_length):
    index = FMIndex(np.array(text, int), np.arange(len(text)), max_length)
    offsets = arrays.lengths_to_offsets([len(stream) for stream in streams])
    lengths, tags = index.matching_statistics(np.array(sum(streams, []), int), offsets)
    patterns = [
        bytes(stream[start : start + max_length])
        for stream in streams
        for start in range(len(stream))
    ]
    for pattern, length, tag in zip(patterns, lengths, tags, strict=True):
        assert length == max(
            n for n in range(len(pattern) + 1) if pattern[:n] in bytes(text)
        )
        assert length < max_length or tag == bytes(text).find(pattern)


@pytest.mark.parametrize(
    "check, search",
    [(check_bytes, SuffixArraySearch()), (check_words, FMIndexSearch())],
)
def test_deduplication_handles_edge_case_rows_and_window_boundaries(
    spark, check, search
):
    words = generate_text(200, 5).split()
    rows = [
        (1, " ".join(words[:100])),
        (2, " ".join(words[100:])),
        (3, "start " + " ".join(words[10:59]) + " stop"),
        (4, "start " + " ".join(words[10:60]) + " stop"),
        (5, " ".join(words[70:130])),
        (6, " ".join(words[:130])),
        (7, f"{generate_text(60, 6)} {generate_text(60, 6)}"),
        (8, "0123456789" * 5),
        (9, "<" + ("0123456789" * 5)[:49] + ">"),
        (10, "<" + "0123456789" * 5 + ">"),
        *make_edge_case_rows(),
    ]
    result_rows = check(
        add_conflicting_columns(
            documents(spark, rows), "spans version start n_removed _fact"
        ),
        rows,
        search,
    )
    assert {(row.version, row.start, row["_fact"]) for row in result_rows} == {
        ("mine",) * 3
    }


@pytest.mark.parametrize(
    "check, search",
    [
        (
            check_bytes,
            SuffixArraySearch(
                window=21,
                anchor=6,
                passage_windows=40,
                shard_bytes=30_000,
                cell_bytes=9000,
            ),
        ),
        (
            check_words,
            FMIndexSearch(
                window=7,
                anchor=2,
                passage_windows=9,
                shard_bytes=30_000,
                cell_bytes=9000,
            ),
        ),
    ],
)
@pytest.mark.parametrize("fan_out", [3, 4096])
def test_deduplicates_frequent_passages_across_shards_and_split_cells(
    spark, check, search, fan_out
):
    rng = random.Random(7)
    common_text = generate_text(60, 8)
    rows = [
        (
            1000 - n,
            f"{generate_text(5, n % 9)} {replace_random_words(common_text, n % 4, n % 30)} {generate_text(8, n)}",
        )
        for n in range(150)
    ]
    rows += [(n, " ".join(rng.choices(["aa", "ab", "b"], k=40))) for n in range(60)]
    check(documents(spark, rows), rows, replace(search, fan_out=fan_out))


@pytest.mark.parametrize("fan_out, n_hops", [(23, 1), (5, 2), (3, 3)])
def test_anchor_owners_are_independent_of_hop_count(spark, fan_out, n_hops):
    exchange = Exchange.among(23, fan_out)
    rng = np.random.default_rng(3)
    assert exchange.n_hops == n_hops
    key_pool = exchange.keys(arrays.mix64(np.arange(900)))
    anchor_lists = []
    first_ids_by_key = defaultdict(dict)
    for shard in range(23):
        # The first anchor is in every shard but the last, which is empty.
        keys = np.append(key_pool[0], rng.choice(key_pool, 60))[: 61 * (shard < 22)]
        doc_ids = np.sort(rng.integers(-20, 20, len(keys)))
        anchor_lists.append(exchange.lists(shard, keys, doc_ids))
        for key, doc_id in zip(keys, doc_ids):
            first_ids_by_key[key].setdefault(shard, doc_id)

    responses = exchange.answers(
        spark.createDataFrame(pa.concat_tables(anchor_lists), ANCHOR_LIST_SCHEMA)
    ).toArrow()
    keys, owners, offsets = unpack_anchor_lists(responses)
    actual = zip(
        np.repeat(responses["sender"].to_numpy(), np.diff(offsets)), keys, owners
    )
    shared_anchors = {
        key: first_ids
        for key, first_ids in first_ids_by_key.items()
        if len(first_ids) > 1
    }
    assert sorted(actual) == sorted(
        (shard_id, key, min(first_ids.values()))
        for key, first_ids in shared_anchors.items()
        for shard_id in first_ids
    )


@pytest.mark.parametrize("n_shards", [1, 100, 4097, 12_000_000, 50_000_000])
def test_anchor_list_count_is_bounded_by_fan_out_for_any_shard_count(n_shards):
    exchange = Exchange.among(n_shards, 4096)
    n_anchors = 100_000
    keys = exchange.keys(arrays.mix64(np.arange(n_anchors)))
    anchor_lists = exchange.lists(n_shards - 1, keys, np.arange(n_anchors))
    assert (
        anchor_lists.num_rows <= 4096 and n_shards <= exchange.n_nodes < 1.1 * n_shards
    )
    assert sorted(zip(*unpack_anchor_lists(anchor_lists)[:2])) == list(
        zip(*np.unique(keys, return_index=True))
    )


@pytest.mark.parametrize("max_ids", [0, tables.MAX_BROADCAST_IDS])
def test_sparse_join_matches_spans_to_rows_with_and_without_broadcast(
    spark, monkeypatch, max_ids
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_IDS", max_ids)
    rows = [(1, "a"), (2, "b"), (2, "b"), (2, "c"), (None, "b"), (3, None)]
    spans_df = tables.stored(
        spark.createDataFrame(
            [(2, "b", [7])], "doc_id long, text string, spans array<int>"
        )
    )
    docs = add_conflicting_columns(documents(spark, rows), "spans _fact")
    joined_df = tables.sparse_join(docs, spans_df, ["doc_id", "text"])
    assert joined_df.columns == docs.columns
    actual = Counter(
        (row.doc_id, row.text, row.spans and row.spans[0])
        for row in joined_df.collect()
    )
    assert actual == Counter((*row, 7 if row == (2, "b") else None) for row in rows)


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, "short"), (3, None)]])
def test_handles_empty_table_and_texts_shorter_than_window(spark, rows):
    check_bytes(documents(spark, rows), rows, SuffixArraySearch())
    check_words(documents(spark, rows), rows, FMIndexSearch())


def test_repeated_bytes_matches_brute_force_on_sample_corpus(spark, small_dir):
    expected = Counter()
    for doc_id, spans, kept_bytes in brute_force.repeats(
        read_stored_rows(small_dir), brute_force.utf8, 50
    ):
        n_removed = sum(end - start for start, end in spans)
        expected[
            doc_id,
            n_removed + len(kept_bytes),
            n_removed,
            len(spans),
            sha256(bytes(kept_bytes)).hexdigest(),
        ] += 1
    assert collect_row_counts(queries.repeated_bytes(spark, small_dir)) == expected
