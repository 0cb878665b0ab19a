"""Order-level views of the operational tables.

Line items, payments and reviews are aggregated to one row per order before they are joined to the orders. All
aggregations use map-side combining, so a large order's line items are never collected in a single task.
There are no join hints: customers, products and sellers grow with the business, so Spark broadcasts them only
while their measured size allows it and otherwise handles skewed join keys adaptively.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    inline,
    max_by,
    sha2,
    struct,
)

from duecast.config import (
    APPROVAL_TS_COL,
    DELIVERED_TS_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASE_TS_COL,
    SHIPPED_TS_COL,
)
from duecast.functions.dates import parse_timestamp
from duecast.functions.expressions import round_half_even, alias_columns, nan_as_null
from duecast.operators.sieves import BloomFilter
from duecast.sources.tables import Tables

DATE_COLUMNS = (
    PURCHASE_TS_COL,
    APPROVAL_TS_COL,
    SHIPPED_TS_COL,
    DELIVERED_TS_COL,
    ESTIMATED_DELIVERY_COL,
)
CUSTOMER_COLUMNS = ("customer_zip_code_prefix", "customer_city", "customer_state")
SELLER_COLUMNS = ("seller_zip_code_prefix", "seller_state")
BASE_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    *DATE_COLUMNS,
    *CUSTOMER_COLUMNS,
    *SELLER_COLUMNS,
    "review_score",
)

_DIMENSION_COLUMNS = ("length_cm", "height_cm", "width_cm")


def _value_at_max_amount(
    value: Column | str, amount_col: str, position_col: str
) -> Column:
    """Aggregate to ``value`` from the row with the highest amount (nulls last), breaking ties by lowest position."""
    return max_by(
        value, struct(nan_as_null(amount_col), -col(position_col).cast("bigint"))
    )


def _sum_money(amount_col: str) -> Column:
    return round_half_even(F.sum(nan_as_null(amount_col)), 2)


def parse_dates(orders: DataFrame) -> DataFrame:
    """Parse string-typed date columns into timestamps. Malformed values become null."""
    string_cols = [
        name
        for name, dtype in orders.dtypes
        if name in DATE_COLUMNS and dtype == "string"
    ]
    parsed_df = orders.withColumns(
        {name: parse_timestamp(col(name)) for name in string_cols}
    )
    # Catalyst would duplicate the parsing in every predicate on these dates. A generator blocks that pushdown.
    if filter_cols := [
        name
        for name in string_cols
        if name in (PURCHASE_TS_COL, DELIVERED_TS_COL, ESTIMATED_DELIVERY_COL)
    ]:
        other_cols = [name for name in orders.columns if name not in filter_cols]
        parsed_df = parsed_df.select(*other_cols, inline(array(struct(*filter_cols))))
    return parsed_df.select(*orders.columns)


def filter_by_purchase_date(
    orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter raw orders to an inclusive purchase date range.

    Valid date strings sort chronologically, so the filter can be pushed down to the scan.
    """
    return orders.where(
        col(PURCHASE_TS_COL).between(
            f"{start_date:%Y-%m-%d} 00:00:00", f"{end_date:%Y-%m-%d} 23:59:59"
        )
    )


def main_sellers(items: DataFrame) -> DataFrame:
    """Return each order's ``main_seller_id``: the seller of its highest-priced line item."""
    return items.groupBy("order_id").agg(
        _value_at_max_amount("seller_id", "price", "order_item_id").alias(
            "main_seller_id"
        )
    )


def aggregate_items(
    items: DataFrame, products: DataFrame, category_names: DataFrame | None = None
) -> DataFrame:
    """Aggregate line items per order: counts, amounts, weight, dimensions and the highest-priced item's seller.

    If ``category_names`` is given, that item's English category name is added as ``main_category``.
    """
    main_item_cols = [col("seller_id").alias("main_seller_id")]
    if category_names is not None:
        products = products.join(category_names, "product_category_name", "left")
        main_item_cols.append(
            col("product_category_name_english").alias("main_category")
        )
    weight = nan_as_null("product_weight_g")
    dimensions = {dim: nan_as_null(f"product_{dim}") for dim in _DIMENSION_COLUMNS}
    measures = {
        "total_price": _sum_money("price"),
        "total_freight": _sum_money("freight_value"),
        "total_weight_g": F.sum(weight),
        "avg_weight_g": avg(weight),
        **{f"avg_{dim}": avg(size) for dim, size in dimensions.items()},
        **{f"max_{dim}": F.max(size) for dim, size in dimensions.items()},
    }
    totals_df = (
        items.join(products, "product_id", "left")
        .groupBy("order_id")
        .agg(
            count("*").alias("total_items"),
            *alias_columns(measures),
            _value_at_max_amount(
                struct(*main_item_cols), "price", "order_item_id"
            ).alias("main_line"),
        )
    )
    # Computed separately: in the aggregation above, two distinct counts would triple the wide rows and shuffle them twice.
    distinct_counts_df = items.groupBy("order_id").agg(
        count_distinct("product_id").alias("unique_products"),
        count_distinct("seller_id").alias("unique_sellers"),
    )
    joined_df = totals_df.join(distinct_counts_df, "order_id", "left")
    return joined_df.select(
        "order_id",
        "total_items",
        "unique_products",
        "unique_sellers",
        *measures,
        "main_line.*",
    )


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Deduplicate payments and aggregate them per order: amount, installments, number of methods and main method."""
    return (
        payments.distinct()
        .groupBy("order_id")
        .agg(
            _sum_money("payment_value").alias("total_payment"),
            F.max("payment_installments").cast("bigint").alias("max_installments"),
            count_distinct("payment_type").alias("payment_methods"),
            _value_at_max_amount(
                "payment_type", "payment_value", "payment_sequential"
            ).alias("main_payment_type"),
        )
    )


def aggregate_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews and return each order's mean score. Comments are hashed with SHA-256 before the shuffle."""
    return (
        reviews.where("review_score IS NOT NULL")
        .withColumns(
            {
                name: sha2(name, 256)
                for name, dtype in reviews.dtypes
                if dtype == "string"
            }
        )
        .distinct()
        .groupBy("order_id")
        .agg(avg("review_score").alias("review_score"))
    )


def with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's location columns."""
    return orders.join(
        customers.select("customer_id", *CUSTOMER_COLUMNS), "customer_id", "left"
    )


def with_seller(orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Add the seller's location columns, joining on ``main_seller_id``."""
    seller_locations = sellers.select(
        col("seller_id").alias("main_seller_id"), *SELLER_COLUMNS
    )
    return orders.join(seller_locations, "main_seller_id", "left")


def with_route(
    orders: DataFrame, tables: Tables, items: DataFrame | None = None
) -> DataFrame:
    """Add the customer and main seller locations. ``items`` may be prefiltered to these orders' line items."""
    seller_locations = with_seller(
        main_sellers(tables["order_items"] if items is None else items),
        tables["sellers"],
    )
    return with_customer(orders, tables["shop_customers"]).join(
        seller_locations, "order_id", "left"
    )


def unified_base(tables: Tables) -> DataFrame:
    """Return orders of every status with parsed dates, customer and seller locations, and review score."""
    orders = with_route(parse_dates(tables["shop_orders"]), tables)
    return orders.join(
        aggregate_reviews(tables["order_reviews"]), "order_id", "left"
    ).select(*BASE_COLUMNS)


def build_order_table(
    tables: Tables, with_reviews: bool = True, only: DataFrame | None = None
) -> DataFrame:
    """Build the equivalent of the database extract from the raw tables: the unified base plus item and payment totals.

    Models must not use the review score, so modelling jobs skip reading reviews. If given, ``only`` replaces
    ``shop_orders``, and just its orders' line items, payments and reviews are aggregated. Bloom filters drop most
    unrelated rows from those tables and from the customers before the shuffle.
    """
    customers = tables["shop_customers"]
    if only is not None:
        order_filter = BloomFilter.of(only, "order_id")
        customers = BloomFilter.of(only, "customer_id").sift(customers)

    def read_detail_table(name: str) -> DataFrame:
        if only is None:
            return tables[name]
        return order_filter.sift(tables[name]).join(
            only.select("order_id"), "order_id", "left_semi"
        )

    items = aggregate_items(
        read_detail_table("order_items"), tables["products"], tables["category_names"]
    )
    payments = aggregate_payments(read_detail_table("order_payments"))
    orders = with_customer(
        parse_dates(tables["shop_orders"] if only is None else only), customers
    )
    orders = orders.join(items, "order_id", "left").join(payments, "order_id", "left")
    if with_reviews:
        orders = orders.join(
            aggregate_reviews(read_detail_table("order_reviews")), "order_id", "left"
        )
    base_cols = [
        name for name in BASE_COLUMNS if with_reviews or name != "review_score"
    ]
    # Join sellers last, so that all joins on order_id share one partitioning.
    return with_seller(orders, tables["sellers"]).select(
        *base_cols, *items.columns[1:], *payments.columns[1:]
    )
