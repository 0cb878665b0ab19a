from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from duecast.llm.queries import read_table
from duecast.operators.frames import create_local_df
from duecast.sources.storage import materialize
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_rows,
    read_stored_rows,
    add_conflicting_columns,
)


def collect_stage_outputs(spark, docs, data_dir) -> list[list]:
    """Run the pipeline and return the input rows followed by the output rows of each stage."""
    columns, results = docs.columns, [docs.collect()]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir), name)
        results.append(docs.collect())
    return results


def test_each_stage_processes_previous_stage_output(spark, medium_dir):
    results = collect_stage_outputs(spark, read_table(spark, medium_dir), medium_dir)
    _, filtered, deduped, decontaminated, mixed, sharded = (
        Counter(row.doc_id for row in rows) for rows in results
    )
    texts = dict(read_stored_rows(medium_dir))
    quality_labels = read_stored_rows(medium_dir, "doc_id", "quality", table="labels")
    assert sum(
        (doc_id in filtered) == bool(label) for doc_id, label in quality_labels
    ) >= 0.98 * len(quality_labels)

    groups = brute_force.group_near_duplicates(
        [(doc_id, texts[doc_id]) for doc_id in filtered], 5
    )
    assert (
        set(deduped)
        == {doc_id for doc_id, *_, is_kept in groups if is_kept}
        != set(filtered)
    )

    items = [
        text for (text,) in read_stored_rows(medium_dir, "text", table="benchmark")
    ]
    contaminated_ids = {
        doc_id for doc_id in deduped if any(item in texts[doc_id] for item in items)
    }
    assert contaminated_ids and set(decontaminated) == set(deduped) - contaminated_ids

    n_clean_words, n_mixed_words = (
        sum(len(texts[doc_id].split()) * n for doc_id, n in id_counts.items())
        for id_counts in (decontaminated, mixed)
    )
    assert set(mixed) <= set(decontaminated) and n_mixed_words == pytest.approx(
        1.5 * n_clean_words, rel=0.05
    )

    assert sharded == mixed
    shard_sizes = [
        sum(len(row.text.encode()) + 1 for row in results[-1] if row.shard == shard)
        for shard in range(16)
    ]
    assert max(shard_sizes) < 1.5 * min(shard_sizes)


def test_all_stages_handle_edge_case_rows(spark, small_dir):
    rows = [
        (doc_id, text, [None, "web"][n % 2])
        for n, (doc_id, text) in enumerate(make_edge_case_rows())
    ]
    docs = create_local_df(
        spark, rows, "doc_id long, text string, source string"
    ).coalesce(2)
    results = collect_stage_outputs(
        spark, add_conflicting_columns(docs, "score kept item_id rate shard"), small_dir
    )
    assert [len(rows) for rows in results[:4]] == [16, 16, 10, 10]
    assert len({(row.shard, row.slot) for row in results[-1]}) == len(results[-2]) > 0
    assert {(row.score, row.kept, row.item_id, row.rate) for row in results[-1]} == {
        ("mine",) * 4
    }


def test_empty_corpus_produces_empty_shards(spark, small_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        read_table(spark, small_dir, table).limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    corpus_pipeline.main(
        ["--data", str(tmp_path), "--output", str(tmp_path / "shards")]
    )
    assert [file.name for file in (tmp_path / "shards").glob("[!.]*")] == ["_SUCCESS"]
    shards = corpus_pipeline.shard(
        spark, read_table(spark, str(tmp_path)), str(tmp_path)
    )
    assert shards.count() == 0 and shards.columns[-2:] == ["shard", "slot"]
