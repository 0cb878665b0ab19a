from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from duecast.functions.draws import random_fraction
from duecast.llm import queries
from duecast.llm.mixing import (
    MixConfig,
    mix_sources,
    compute_copy_counts,
    compute_source_targets,
)
from duecast.operators.frames import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_row_counts,
    make_edge_case_rows,
    read_stored_rows,
    add_conflicting_columns,
)


def make_source_docs_df(spark, rows):
    return create_local_df(
        spark, rows, "doc_id long, text string, source string"
    ).coalesce(3)


@pytest.mark.parametrize(
    "recipe, expected",
    [
        # In code point order the weights are B 3, a 1, z 2, é 3, null 1. Capping z and B pushes é over its cap too.
        (MixConfig(), {"B": 200, "a": 450, "z": 0, "é": 1000, None: 450}),
        (
            MixConfig({"a": 1, None: 3}, budget=0.5),
            {"B": 0, "a": 175, "z": 0, "é": 0, None: 525},
        ),
        (MixConfig(budget=9), {"B": 200, "a": 1000, "z": 0, "é": 1000, None: 600}),
    ],
)
def test_targets_allocate_budget_within_caps(spark, recipe, expected):
    sizes = [("a", 200), ("a", 300), ("B", 100), ("z", 0), ("é", 500), (None, 300)]
    targets = compute_source_targets(
        create_local_df(spark, sizes, "source string, size long"), recipe
    )
    assert {row.source: row.target for row in targets.collect()} == pytest.approx(
        expected
    )


def test_mix_meets_targets_regardless_of_partitioning(spark):
    docs = make_source_docs_df(
        spark,
        [(n, "w " * (1 + n % 5), "hot" if n % 3 else "cold") for n in range(6000)],
    )
    config = MixConfig({"hot": 1, "cold": 1}, budget=0.9)
    row_counts = collect_row_counts(mix_sources(docs, config))
    assert row_counts == collect_row_counts(mix_sources(docs.repartition(5), config))
    for source, expected_copies in (("hot", {1}), ("cold", {1, 2})):
        source_counts = {row: n for row, n in row_counts.items() if row[2] == source}
        assert set(source_counts.values()) == expected_copies
        assert sum(
            len(row[1].split()) * n for row, n in source_counts.items()
        ) == pytest.approx(8100, rel=0.03)


def test_source_with_null_ids_meets_target(spark):
    docs = make_source_docs_df(spark, [(None, f"text {n}", "web") for n in range(4000)])
    copy_histogram = Counter(collect_row_counts(mix_sources(docs)).values())
    assert (
        set(copy_histogram) == {1, 2}
        and copy_histogram.total() == 4000
        and copy_histogram[2] == pytest.approx(2000, rel=0.06)
    )


def test_edge_case_mix_matches_planned_copy_counts(spark):
    rows = [
        (doc_id, text, [None, "", "web"][n % 3])
        for n, (doc_id, text) in enumerate(make_edge_case_rows())
    ]
    docs = add_conflicting_columns(
        make_source_docs_df(spark, rows), "size rate _rate copies"
    )
    planned_rows = compute_copy_counts(docs).collect()
    mixed_df = mix_sources(docs)
    expected_sizes = Counter(
        (doc_id, len(brute_force.words(text))) for doc_id, text, _ in rows
    )
    assert Counter((row.doc_id, row.size) for row in planned_rows) == expected_sizes
    assert mixed_df.columns == docs.columns
    expected_copies = Counter(
        (row.doc_id, "mine") for row in planned_rows for _ in range(row.copies)
    )
    assert collect_row_counts(mixed_df.select("doc_id", "_rate")) == expected_copies


def test_targets_and_copy_counts_match_exact_arithmetic(spark):
    rng = random.Random(6)
    sources = [None, "", "é", *"ABCabcdefg"]
    rows = [
        (n, "w " * rng.randrange(40), rng.choices(sources, range(1, 14))[0])
        for n in range(600)
    ]
    rows += [
        (doc_id, text, "odd")
        for doc_id, text in make_edge_case_rows()
        if doc_id is not None and len(text or "") < 9000
    ]
    docs = make_source_docs_df(spark, rows)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(brute_force.words(text))
    targets = brute_force.compute_mix_targets(sizes)
    random_values = dict(
        docs.select(
            "doc_id", random_fraction("doc_id", "mix", MixConfig().seed)
        ).collect()
    )
    assert (
        0
        < sum(targets[source] == 2 * size for source, size in sizes.items())
        < len(sizes)
    )
    for row in compute_copy_counts(docs).collect():
        base_copies, fraction = divmod(targets[row.source] / sizes[row.source], 1)
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert row.copies == base_copies + (random_values[row.doc_id] < fraction)


def test_empty_input_returns_empty_output(spark):
    assert mix_sources(make_source_docs_df(spark, [])).count() == 0


def test_sample_corpus_mix_meets_targets(spark, large_dir):
    mix_df = queries.source_mix(spark, large_dir)
    sizes = {
        doc_id: len(brute_force.words(text))
        for doc_id, text in read_stored_rows(large_dir)
    }
    assert {
        row.doc_id: row.size
        for row in mix_df.where("taken IN (0, size, 2 * size)").collect()
    } == sizes
    source_totals = (
        mix_df.groupBy("source_size", "target")
        .agg(F.sum("taken").alias("taken"))
        .collect()
    )
    assert sum(row.target for row in source_totals) == pytest.approx(
        1.5 * sum(sizes.values())
    )
    assert all(
        row.taken == pytest.approx(row.target, rel=0.15) for row in source_totals
    )
