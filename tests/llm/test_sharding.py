from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations
from zlib import crc32

import numpy as np
from pyspark.sql.functions import length

from duecast.llm import queries
from duecast.llm.propagation import refine
from duecast.llm.sharding import (
    ShardingConfig,
    assign_shards,
    link_identical_texts,
    write_shards,
)
from duecast.operators.frames import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    read_stored_rows,
    add_conflicting_columns,
)


def make_links_df(spark, pairs):
    return create_local_df(spark, pairs, "doc_id long, other_id long").coalesce(2)


def count_rows_per_shard(rows, n_shards) -> list[int]:
    """Return the row count of each shard, asserting that its slots are contiguous from zero."""
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard) and sum(
        map(len, slots_by_shard)
    ) == len(rows)
    return [len(slots) for slots in slots_by_shard]


def test_balanced_shards_have_small_edge_cut(spark):
    rng = random.Random(1)
    pairs = [(n, n - n % 8 + rng.randrange(8)) for n in range(400) for _ in range(3)]
    docs = documents(spark, [(n, "") for n in range(400)])
    links_with_invalid_ids = make_links_df(spark, [*pairs, (1, 9999), (None, 2)])
    rows = assign_shards(
        docs, links_with_invalid_ids, plan=ShardingConfig(n_shards=4)
    ).collect()
    shard_by_id = {row.doc_id: row.shard for row in rows}
    assert count_rows_per_shard(rows, 4) == [100] * 4
    # Random assignment would cut two thirds of these links.
    assert sum(shard_by_id[a] != shard_by_id[b] for a, b in pairs) < 0.03 * len(pairs)


def test_groups_that_fill_shards_exactly_are_not_split(spark):
    docs = documents(spark, [(n, f"text {n % 64}") for n in range(3200)])
    rows = assign_shards(docs, link_identical_texts(docs)).collect()
    assert (
        count_rows_per_shard(rows, 16) == [200] * 16
        and len({(row.text, row.shard) for row in rows}) == 64
    )


def test_finds_minimum_bisection_of_ring_of_cliques(spark):
    pairs = [
        pair
        for start in range(0, 16, 4)
        for pair in combinations(range(start, start + 4), 2)
    ]
    pairs += [(start, (start + 4) % 16) for start in range(0, 16, 4)]
    sharded_df = assign_shards(
        documents(spark, [(n, "") for n in range(16)]),
        make_links_df(spark, pairs),
        plan=ShardingConfig(2),
    )
    shard_by_id = dict(sharded_df.select("doc_id", "shard").collect())
    assert sum(shard_by_id.values()) == 8 and sum(
        shard_by_id[a] != shard_by_id[b] for a, b in pairs
    ) == brute_force.compute_min_bisection_cut(16, pairs)


def test_refine_swaps_misassigned_nodes_between_full_shards(spark, tmp_path):
    assignments_df = create_local_df(
        spark,
        [(n, 1, int(1 <= n <= 4)) for n in range(8)],
        "node long, weight long, shard int",
    )
    clique_edges = [
        (a, b) for a in range(8) for b in range(8) if a != b and a // 4 == b // 4
    ]
    refined_df = refine(
        assignments_df,
        create_local_df(spark, clique_edges, "node long, other long"),
        np.zeros(2, int),
        0,
        str(tmp_path),
    )
    assert dict(refined_df.select("node", "shard").collect()) == {
        n: int(n < 4) for n in range(8)
    }


def test_oversized_group_is_split_and_shard_sizes_stay_balanced(spark):
    docs = documents(
        spark,
        [
            (n, f"{n} " * (n % 9) + f"#{n}" if n % 3 else "the same text again")
            for n in range(900)
        ],
    )
    config = ShardingConfig(n_shards=8)
    sharded_df = assign_shards(docs, link_identical_texts(docs), length("text"), config)
    rows = sharded_df.collect()
    count_rows_per_shard(rows, 8)
    shard_sizes = [
        sum(len(row.text) for row in rows if row.shard == shard) for shard in range(8)
    ]
    assert max(shard_sizes) - min(shard_sizes) <= 2 * 36
    assert max(
        Counter(row.shard for row in rows if row.doc_id % 3 == 0).values()
    ) * 19 > 0.95 * max(shard_sizes)
    resharded_df = assign_shards(
        docs.repartition(5), link_identical_texts(docs), length("text"), config
    )
    assert collect_row_counts(resharded_df) == collect_row_counts(sharded_df)


def test_edge_case_rows_are_sharded_and_written(spark, tmp_path):
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_rows()), "shard slot weight key part"
    )
    sharded_df = assign_shards(
        docs, link_identical_texts(docs), length("text"), ShardingConfig(n_shards=3)
    )
    rows = sharded_df.collect()
    count_rows_per_shard(rows, 3)
    assert Counter((row.doc_id, row.text, row.weight) for row in rows) == Counter(
        (*row, "mine") for row in make_edge_case_rows()
    )
    assert len({row.shard for row in rows if row.doc_id == 905}) == 1
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=2)
    assert collect_row_counts(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns)
    ) == collect_row_counts(sharded_df)


def test_sharding_of_duplicate_and_null_ids_is_independent_of_partitioning(spark):
    input_rows = [(7, f"text {n % 500}") for n in range(2000)] + [
        (None, f"text {n}") for n in range(800)
    ]
    input_rows += [(n, "twice") for n in range(100, 300)] * 2
    docs = add_conflicting_columns(documents(spark, input_rows), "row_no _row_no shard")
    links_df = make_links_df(spark, [(100, 101)])
    config = ShardingConfig(n_shards=4)
    sharded_df, resharded_df = (
        assign_shards(df, links_df, plan=config) for df in (docs, docs.repartition(7))
    )
    rows = sharded_df.collect()
    assert count_rows_per_shard(rows, 4) == [800] * 4 and collect_row_counts(
        resharded_df
    ) == collect_row_counts(sharded_df)
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(input_rows)
    assert {(row.row_no, row["_row_no"]) for row in rows} == {("mine", "mine")}
    assert max(Counter(row.shard for row in rows if row.doc_id == 7).values()) == 800
    assert len({row.shard for row in rows if row.doc_id in (100, 101)}) == 1
    duplicates = {
        (row.doc_id, row.shard, row.slot) for row in rows if row.text == "twice"
    }
    assert (
        sum(
            (doc_id, shard, slot + 1) in duplicates
            for doc_id, shard, slot in duplicates
        )
        < 5
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(
            documents(spark, []),
            make_links_df(spark, []),
            plan=ShardingConfig(n_shards=1),
        ).collect()
        == []
    )


def test_balanced_shards_colocates_duplicates_in_sample_corpus(spark, medium_dir):
    rows = queries.balanced_shards(spark, medium_dir).collect()
    text_by_id = dict(read_stored_rows(medium_dir))
    assert set(count_rows_per_shard(rows, 16)) == {62, 63}
    shards_by_content = defaultdict(set)
    for row in rows:
        content = text_by_id[row.doc_id].encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(content) + 1,
            crc32(content),
            "rows",
            None,
        )
        shards_by_content[content].add(row.shard)
    assert len(shards_by_content) < len(rows) and all(
        len(shards) == 1 for shards in shards_by_content.values()
    )
