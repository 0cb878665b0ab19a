"""Tests for incremental loads of the master table, which must match a full rebuild."""

from __future__ import annotations

import re

import pytest
from duecast.operators.sieves import BloomFilter
from duecast.orders.views import build_order_table
from duecast.sources.tables import Tables


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(-50_000, 50_000)
    member_keys_df = keys_df.where("id % 10 = 0")
    bloom_filter = BloomFilter.of(
        member_keys_df.selectExpr("CAST(id AS int) AS id").union(member_keys_df), "id"
    )
    matched_ids = bloom_filter.sift(keys_df).toArrow()["id"].to_pylist()
    assert (
        set(matched_ids) >= set(range(-50_000, 50_000, 10))
        and len(matched_ids) < 10_100
    )
    assert BloomFilter.of(member_keys_df.limit(0), "id").sift(keys_df).isEmpty()


def test_incremental_load_applies_bloom_filter_to_static_tables_before_shuffle(
    spark, small_dir, capsys
):
    catalog = Tables(spark, small_dir)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        build_order_table(
            catalog, only=catalog["shop_orders"].where("order_id % 10 = 0")
        ).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Expect two semi joins for order items and one each for payments, reviews and customers.
    assert (
        len(
            re.findall(
                "BroadcastHashJoin .*_word_no.*LeftSemi", capsys.readouterr().out
            )
        )
        == 5
    )
