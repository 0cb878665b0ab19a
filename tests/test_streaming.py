"""Tests that streaming results match the batch specification regardless of arrival order or crashes."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from duecast.operators.frames import create_local_df
from duecast.scoring.decisions import PRODUCTION_VERSION
from duecast.scoring.saved import load_saved_model
from duecast.session import temporary_defaults
from duecast.sources.tables import Tables
from duecast.streaming import jobs
from duecast.streaming.runner import STATE_STORE_CONFIG, StreamJob
from duecast.streaming.upserts import UpsertTable
from tests.comparing import assert_same_table


def run_with_crash_and_restart(
    spark,
    source_dir: str,
    table_name: str,
    work_dir: Path,
    build_job,
    resend: bool = False,
):
    """Stream the table's shuffled rows as three files, with one crash and restart, and return the job's result.

    The second micro-batch fails after it is written but before it is committed.
    With `resend`, the third file also contains duplicates of the first file's rows.
    """
    records = pq.read_table(f"{source_dir}/{table_name}.parquet")
    landing_dir = work_dir / f"{table_name}.parquet"
    first_indices, second_indices, third_indices = np.array_split(
        np.random.default_rng(5).permutation(records.num_rows), 3
    )
    landing_dir.mkdir()
    pq.write_table(records.take(first_indices), landing_dir / "first.parquet")
    pq.write_table(records.take(second_indices), landing_dir / "second.parquet")
    job: StreamJob = build_job(
        Tables(spark, str(work_dir)).stream(table_name, files_per_batch=1)
    )

    def write_batch_then_crash(batch_df, batch_id: int) -> None:
        job.deliver(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("simulated crash")

    with pytest.raises(StreamingQueryException, match="simulated crash"):
        replace(job, deliver=write_batch_then_crash).catch_up()
    pq.write_table(
        records.take([*third_indices, *first_indices] if resend else third_indices),
        landing_dir / "third.parquet",
    )
    return job.catch_up()


def test_quotes_are_processed_exactly_once(spark, odd, tmp_path):
    model = load_saved_model(
        Tables(spark, odd.folder)["model_bundles"], PRODUCTION_VERSION
    )

    def build_job(quotes_df):
        return jobs.build_quote_decisions_job(quotes_df, model, str(tmp_path))

    decisions_df = run_with_crash_and_restart(
        spark, odd.folder, "quote_requests", tmp_path, build_job, resend=True
    )
    assert_same_table(decisions_df, odd["quote_scoring"])
    written_counts = [
        spark.read.parquet(f"{tmp_path}/{name}/changes/*").count()
        for name in ("decisions", "rejected_quotes")
    ]
    assert written_counts == [
        decisions_df.count(),
        odd["quote_validation"].num_rows - decisions_df.count(),
    ]
    assert all(
        spark.conf.get(config_key, None) is None for config_key in STATE_STORE_CONFIG
    )


def test_older_score_never_overwrites_newer_score(spark, odd, tmp_path):
    def build_job(score_log_df):
        return jobs.latest_scores(score_log_df, str(tmp_path))

    scores_df = run_with_crash_and_restart(
        spark, odd.folder, "model_scores", tmp_path, build_job, resend=True
    )
    assert_same_table(scores_df, odd["latest_scores"])


def test_stream_static_join_does_not_shuffle_bucketed_main_sellers(
    spark, odd, tmp_path, capsys
):
    catalog = Tables(spark, odd.folder)
    with temporary_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        query = jobs.seller_totals(
            catalog.stream("shop_orders"), catalog["order_items"], str(tmp_path)
        ).start()
        try:
            query.processAllAvailable()
            query.explain()
        finally:
            query.stop()
    plan = capsys.readouterr().out
    assert (
        "Bucketed: true" in plan
        and plan.count("Exchange hashpartitioning(order_id") == 1
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_sliding_windows_include_late_arriving_records(spark, odd, tmp_path):
    def build_job(orders_df):
        return jobs.sliding_late_rate(orders_df, str(tmp_path))

    windows_df = run_with_crash_and_restart(
        spark, odd.folder, "shop_orders", tmp_path, build_job
    )
    assert_same_table(windows_df, odd["sliding_late_rate"])


def test_read_merges_only_latest_snapshot_and_later_committed_batches(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key int, value string", ("key",), snapshot_every=2
    )
    assert table.read().collect() == []
    batches = [[(1, "z"), (2, "z")], [(2, None), (3, "y")], [(3, "x")]]
    for batch_id in (0, 1, 1, 2):
        table.upsert(create_local_df(spark, batches[batch_id], table.schema), batch_id)
    spark.sql("SELECT 1 AS key, 'half-written' AS value, 3L AS batch_id").write.parquet(
        f"{tmp_path}/changes/000000003"
    )

    assert sorted(table.read().collect()) == [(1, "z"), (2, None), (3, "x")]
    assert {tuple(path.split("/")[-3:-1]) for path in table.read().inputFiles()} == {
        ("snapshots", "000000001"),
        ("changes", "000000002"),
    }


def test_snapshot_compaction_is_tiered_and_expires_only_current_run_dirs(
    spark, tmp_path
):
    def open_table() -> UpsertTable:
        return UpsertTable(
            spark, str(tmp_path), "key int, value int", ("key",), snapshot_every=2
        )

    table = open_table()
    for batch_id in range(6):
        changes_df = create_local_df(
            spark, [(batch_id, batch_id), (-1, batch_id)], table.schema
        )
        (table if batch_id else open_table()).upsert(changes_df, batch_id)
    assert sorted(open_table().read().collect()) == [
        (-1, 5),
        *((i, i) for i in range(6)),
    ]
    assert spark.read.parquet(f"{tmp_path}/snapshots/000000005").count() == 3
    remaining_dirs = {
        (batch_dir.parent.name, int(batch_dir.name))
        for batch_dir in tmp_path.glob("*/*")
    }
    assert remaining_dirs == {
        ("changes", 0),
        ("changes", 4),
        ("changes", 5),
        ("snapshots", 3),
        ("snapshots", 5),
    }
