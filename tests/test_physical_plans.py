"""Physical plan checks for performance problems that would not show up on small tables."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pytest

from duecast.cli import available_queries

QUERIES = available_queries()


@pytest.fixture
def plan_of(spark, small_dir, capsys) -> Iterator:
    """Yield a function that returns a query's physical plan with automatic broadcast joins disabled."""

    def explain(query_name: str) -> str:
        QUERIES[query_name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "name", ["unified_base", "product_features", "payment_features", "threshold_choice"]
)
def test_large_table_queries_avoid_non_scalable_operators(plan_of, name):
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan_of(name))


@pytest.mark.parametrize("name", ["seller_history", "gain_lift_curve"])
def test_running_windows_are_partitioned_by_slice_or_block(plan_of, name):
    window_specs = re.findall(
        r"windowspecdefinition\(([^()]*)specifiedwindowframe\(RowFrame, \S+ currentrow",
        plan_of(name),
    )
    assert window_specs and all(
        "_slice" in spec or "_block" in spec for spec in window_specs
    )


def test_labelling_parses_each_date_once_without_shuffle(plan_of):
    plan = plan_of("closed_orders")
    assert plan.count("RLIKE") == 3 and "Exchange" not in plan
    assert "EqualTo(order_status,delivered)" in plan and "order_approved_at" not in plan


def test_report_prunes_unused_columns(plan_of):
    assert not re.search(
        "freight_value|product_id|customer_city|zip_code",
        plan_of("stress_period_states"),
    )


def test_report_pushes_down_date_filters(plan_of):
    pushed_filters = re.findall(
        r"shop_orders\.parquet\]\nPushedFilters: (.*)", plan_of("stress_period_states")
    )
    assert pushed_filters and all(
        "GreaterThanOrEqual(order_purchase_timestamp,2018-02-01" in filters
        for filters in pushed_filters
    )
    assert all(
        "LessThanOrEqual(order_purchase_timestamp,2018-03-31" in filters
        for filters in pushed_filters
    )
