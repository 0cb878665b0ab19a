from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from duecast.llm import near_copies, queries, screening
from duecast.llm.components import connected_components
from duecast.llm.exact_copies import drop_exact_duplicates, find_exact_duplicate_groups
from duecast.llm.near_copies import drop_near_duplicates, find_near_duplicate_groups
from duecast.llm.sketches import Resemblance, hamming_distance, compute_odd_sketches
from duecast.llm.text import Texts
from duecast.operators.frames import create_local_df
from duecast.specifications import build_specification_sql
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

FOUR_WORD_SHINGLES = Resemblance(shingle_words=4)


@pytest.mark.parametrize(
    "query",
    [queries.exact_duplicates, queries.repeated_words, queries.spelling_variants],
)
def test_query_matches_specification_sql(spark, small_dir, query):
    conn = duckdb.connect()
    conn.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
    assert collect_row_counts(query(spark, small_dir)) == Counter(
        conn.sql(build_specification_sql(query.__name__)).fetchall()
    )


@pytest.mark.parametrize("fan_in, n_partitions", [(2, 7), (3, 10), (8, 1)])
def test_exact_duplicate_groups_are_independent_of_fan_in_and_partitioning(
    spark, fan_in, n_partitions
):
    rows = [
        (n, "hot" if n % 3 else generate_text(3, n % 20)) for n in range(200, 0, -1)
    ]
    rows += [
        (300, " hot"),
        (301, "\thot"),
        (302, "Hot"),
        (303, "a b"),
        (304, "a b"),
        (None, "lone"),
        *make_edge_case_rows(),
    ]
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in rows]
    expected = Counter()
    for (doc_id, _), text in zip(rows, texts):
        min_id = min(
            (
                i
                for (i, _), other in zip(rows, texts)
                if other == text and i is not None
            ),
            default=None,
        )
        is_kept = doc_id is not None and doc_id == min_id
        expected[
            doc_id,
            min_id,
            texts.count(text),
            is_kept,
            sha256(text.encode()).hexdigest(),
        ] += 1
    docs = add_conflicting_columns(
        documents(spark, rows).repartition(n_partitions), "run digest keep_id"
    )
    assert collect_row_counts(find_exact_duplicate_groups(docs, fan_in)) == expected


def test_drop_exact_duplicates_uses_no_python_udfs(spark):
    docs = add_conflicting_columns(
        documents(spark, [(2, "a  b"), (1, "a\nb"), (3, "c"), (2, "d")]), "kept _stays"
    )
    deduped_df = drop_exact_duplicates(docs)
    assert collect_row_counts(deduped_df) == {
        (1, "a\nb", "mine", "mine"): 1,
        (3, "c", "mine", "mine"): 1,
        (2, "d", "mine", "mine"): 1,
    }
    assert not re.search(
        "Python|Arrow|Pandas",
        deduped_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((199, n) for n in range(100, 160))]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(50)]
    edges_df = create_local_df(
        spark, [*edges, (7, 7), (None, 5), edges[0]], "doc_id long, other_id long"
    )
    expected = {
        node: min_id
        for node, min_id in brute_force.components(edges).items()
        if node != min_id
    }
    assert collect_row_counts(connected_components(edges_df)) == Counter(
        expected.items()
    )


def test_odd_sketches_estimate_high_jaccard_similarity():
    texts = [
        text
        for n in range(200)
        for text in (
            generate_text(300, n),
            replace_random_words(generate_text(300, n), n % 12, n),
        )
    ]
    shingles, offsets = FOUR_WORD_SHINGLES.shingle_sets(Texts.of(pa.array(texts)))
    sketches = compute_odd_sketches(FOUR_WORD_SHINGLES.samples(shingles, offsets[:-1]))
    distances = hamming_distance(sketches[::2], sketches[1::2])
    shingle_sets = [brute_force.shingles(text, 4) for text in texts]
    jaccard = np.array(
        [len(a & b) / len(a | b) for a, b in zip(shingle_sets[::2], shingle_sets[1::2])]
    )
    errors = FOUR_WORD_SHINGLES.estimate(distances) - jaccard
    assert (
        abs(errors.mean()) < 0.005
        and errors.std() < 0.03
        and errors[jaccard > 0.94].std() < 0.015
    )
    assert (
        distances[jaccard >= 0.8].max()
        <= FOUR_WORD_SHINGLES.max_differing_bits()
        < hamming_distance(sketches[0], sketches[2])
    )


def test_near_duplicates_on_edge_cases_and_at_threshold(spark):
    words = [f"w{n}" for n in range(200)]
    rows = [(1, " ".join(words[:13])), (2, " ".join(words[:11]))]
    rows += [(3, " ".join(words[20:123])), (4, " ".join(words[20:102]))]
    rows += [(20 - n, " ".join(words[130 + 3 * n : 170 + 3 * n])) for n in range(8)]
    rows += [(30, "É b"), (31, "é b"), (32, "é B"), *make_edge_case_rows()]
    groups_df = find_near_duplicate_groups(
        add_conflicting_columns(documents(spark, rows), "version key kept sketch"),
        FOUR_WORD_SHINGLES,
    )
    assert collect_row_counts(groups_df) == Counter(
        brute_force.group_near_duplicates(rows, 4)
    )
    assert {
        (2, 8, 1, False),
        (4, 79, 4, True),
        (20, 37, 13, False),
        (31, 1, 31, True),
    } <= set(collect_row_counts(groups_df))


def test_large_near_duplicate_cluster_with_small_tiles(spark):
    texts = [generate_text(120, 4)]
    rng = random.Random(5)
    for n in range(250):
        texts.append(replace_random_words(rng.choice(texts[:12]), rng.randint(1, 4), n))
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = brute_force.group_near_duplicates(rows, 4)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 150
    assert collect_row_counts(
        find_near_duplicate_groups(
            documents(spark, rows), FOUR_WORD_SHINGLES, tile_rows=24
        )
    ) == Counter(expected)


@pytest.fixture
def work(monkeypatch) -> Counter:
    """Count screened pairs, tile input rows ("seats") and candidate output rows ("proposals")."""
    metrics = Counter()

    def propose_spy(assignments, screen, config):
        tiles = screening.build_tiles(assignments, config)
        candidates = screening.propose(assignments, screen, config)
        n_probes = size("probes")
        n_members = size("members")
        n_pairs, n_input_rows = (
            tiles.agg(F.sum(n_probes * n_members), F.sum(n_probes + n_members))
            .fillna(0)
            .first()
        )
        metrics.update(pairs=n_pairs, seats=n_input_rows, proposals=candidates.count())
        return candidates

    monkeypatch.setattr(near_copies, "propose", propose_spy)
    return metrics


def test_shared_boilerplate_pairs_are_pruned_without_missing_matches(spark, work):
    def make_page(page_id: int, n_words: int) -> str:
        return " ".join(
            [generate_text(103, 6), *(f"p{page_id}w{n}" for n in range(n_words))]
        )

    # All pages share 100 shingles, so the page with 2 extra shingles matches exactly those with up to 23 extra.
    rows = [(n, make_page(n, 40 - n % 25)) for n in range(1500)]
    rows += [
        (2000, make_page(2000, 2)),
        (2001, make_page(0, 39)),
        (2002, make_page(1, 38)),
        (2002, make_page(2002, 23)),
    ]
    actual = collect_row_counts(
        find_near_duplicate_groups(documents(spark, rows), FOUR_WORD_SHINGLES)
    )
    assert actual == Counter(brute_force.group_near_duplicates(rows, 4))
    assert {(16, 124, 16, True), (17, 123, 1, False), (2001, 139, 0, False)} <= set(
        actual
    )
    assert work["pairs"] < 200 * len(rows)


def test_near_duplicate_screening_scales_linearly(spark, work):
    text, run_metrics = generate_text(120, 4), []
    for n_copies in (1000, 4000):
        work.clear()
        rows = [(n, replace_random_words(text, 1 + n % 4, n)) for n in range(n_copies)]
        actual = collect_row_counts(
            find_near_duplicate_groups(documents(spark, rows), FOUR_WORD_SHINGLES)
        )
        assert actual == Counter(brute_force.group_near_duplicates(rows, 4))
        run_metrics.append(work.copy())
    assert all(
        run_metrics[1][metric] < 5 * run_metrics[0][metric]
        for metric in ("pairs", "seats", "proposals")
    )


def test_near_duplicates_of_varying_length_match_brute_force(spark):
    words = generate_text(90, 7).split()
    rng = random.Random(8)

    def drop_random_words(n_dropped: int) -> str:
        return " ".join(
            words[idx]
            for idx in sorted(rng.sample(range(len(words)), len(words) - n_dropped))
        )

    rows = [
        (
            n,
            replace_random_words(
                drop_random_words(rng.randint(1, 3)), rng.randint(0, 2), n
            ),
        )
        for n in range(500)
    ]
    expected = brute_force.group_near_duplicates(rows, 4)
    assert 50 < sum(is_kept for *_, is_kept in expected) < 400
    assert collect_row_counts(
        find_near_duplicate_groups(
            documents(spark, rows), FOUR_WORD_SHINGLES, tile_rows=8
        )
    ) == Counter(expected)


def test_sample_corpus_near_duplicates_match_brute_force(spark, medium_dir):
    expected = brute_force.group_near_duplicates(read_stored_rows(medium_dir), 4)
    assert collect_row_counts(queries.near_duplicates(spark, medium_dir)) == Counter(
        expected
    )


def test_empty_input_returns_empty_output(spark):
    assert find_exact_duplicate_groups(documents(spark, [])).count() == 0
    assert drop_near_duplicates(documents(spark, [])).count() == 0
