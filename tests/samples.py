"""Test data builders. All rows are synthetic, and invalid values are intentional."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import SparkSession

from duecast.config import LABEL_COL, SPLITS
from duecast.models.data import ModelData
from duecast.operators.frames import create_local_df
from duecast.sources.schemas import SCHEMAS
from duecast.sources.storage import reliable_checkpoint

TOY_FEATURES = (
    "total_price",
    "risk_score",
    "freight_ratio",
    "is_boleto",
    "bin_hora",
    "payment_methods",
)

_EDGE_CASE_ROWS_SQL = """
INSERT INTO shop_orders (
    order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
    order_delivered_customer_date, order_estimated_delivery_date
) VALUES
    -- The edges of the splits, and deliveries just before, at and after the promise.
    (-1, -1, 'delivered', '2018-01-31 00:00:00', NULL, '2018-02-09 23:00:00', '2018-02-10 00:00:00'),
    (-2, -2, 'delivered', '2018-01-31 00:00:01', 'n/a', '2018-02-10 00:00:00', '2018-02-10 00:00:00'),
    (-3, -3, 'delivered', '2018-02-01 00:00:00', '', '2018-02-10 00:00:01', '2018-02-10 00:00:00'),
    (-4, NULL, 'delivered', '2016-09-14 23:59:59', NULL, '2016-09-14 23:59:59', '2016-09-01 00:00:00'),
    (-5, -99, 'delivered', '2018-08-01 00:00:00', NULL, '2018-08-30 00:00:00', '2018-08-29 00:00:00'),
    -- One seller: two purchases in an hour that daylight saving skips, and one at the moment of a delivery.
    (-6, -1, 'delivered', '2017-10-15 00:30:00', '2017-10-14 00:00:00', '2017-11-15 08:00:00', '2019-01-01 00:00:00'),
    (-7, -1, 'delivered', '2017-10-15 00:30:00', '2017-10-15 03:30:00', '2017-11-15 08:00:00', '2017-10-16 00:00:00'),
    (-8, -2, 'delivered', '2017-11-15 08:00:00', '2018-11-15 08:00:00', '2017-11-25 08:00:00', '2017-11-25 00:00:00'),
    -- Orders that never close.
    (-9, -1, 'delivered', '2018-02-30 10:00:00', NULL, '2018-03-09 10:00:00', '2018-03-10 00:00:00'),
    (-10, -1, 'delivered', '2018-02-03 10:00:00', NULL, '2018-03-09 24:00:00', '2018-03-10 00:00:00'),
    (-11, -1, 'delivered', '2018-02-03 10:00:00', NULL, '2018-03-09 10:00:00', '2018-03-10'),
    (-12, -1, 'delivered', '2018-02-03T10:00:00', NULL, '2018-03-09 10:00:00', '2018-03-10 00:00:00'),
    (-13, -1, 'delivered', '2018-02-03 10:00:00' || chr(10), NULL, '2018-03-09 10:00:00', '2018-03-10 00:00:00'),
    (-14, -1, 'Delivered', '2018-02-03 10:00:00', NULL, '2018-03-09 10:00:00', '2018-03-10 00:00:00'),
    (-15, -1, NULL, '2018-02-03 10:00:00', NULL, '2018-02-03 09:59:59', '2018-03-10 00:00:00');
INSERT INTO shop_customers (customer_id, customer_zip_code_prefix, customer_city, customer_state) VALUES
    (-1, '00042', 'olho d''água', 'AM'), (-2, NULL, '', 'a''m \\ é'), (-3, '', NULL, NULL);
INSERT INTO sellers (seller_id, seller_state) VALUES (-1, 'SP'), (-2, NULL);
INSERT INTO products (
    product_id, product_category_name, product_weight_g, product_length_cm, product_height_cm, product_width_cm
) VALUES (-1, 'untranslated', 'NaN', 61, NULL, 'NaN'), (-2, NULL, 0, 0, 60, 5), (-3, NULL, -7, -2, 3, 4);
INSERT INTO order_items (order_id, order_item_id, product_id, seller_id, price, freight_value) VALUES
    (-1, 1, -1, -2, 'NaN', 'NaN'), (-1, 2, -2, -1, 10, 2), (-1, 3, NULL, NULL, 10, NULL),
    (-2, 1, -3, NULL, 20, 10), (-2, 2, -99, -1, NULL, NULL), (-3, 1, -2, -99, 0, 3), (-4, 7, -1, -2, 5, NULL),
    (-6, 1, -2, -1, 1, 1), (-7, 1, -2, -1, NULL, 1), (-8, 1, -2, -1, 1, 1), (-99, 1, -2, -1, 1, 1);
INSERT INTO order_payments (order_id, payment_sequential, payment_type, payment_installments, payment_value) VALUES
    (-1, 1, 'voucher', 0, 'NaN'), (-1, 2, 'boleto', 7, 6), (-1, 2, 'boleto', 7, 6), (-1, 3, 'Boleto', 1, 6),
    (-2, 1, NULL, NULL, NULL), (-3, 1, 'pix', 6, -5), (-3, 2, 'pix', 6, -5), (-3, 3, '', 1, -6),
    (-99, 1, 'boleto', 1, 1);
INSERT INTO order_reviews (review_id, order_id, review_score, review_comment_message) VALUES
    (-1, -1, 1, ''), (-1, -1, 1, ''), (-1, -1, 1, NULL), (-1, -1, 5, NULL), (-2, -2, NULL, 'no score');
INSERT INTO model_scores (order_id, model_name, scored_at, score) VALUES
    (-3, 'forest', '2018-02-01', 0.29), (-3, 'forest', '2018-02-01', 0.57), (-3, 'forest', '2018-02-02', 'NaN'),
    (-3, 'logreg', '2018-02-01', 0.9), (-3, 'logreg', '2018-02-02', 0.4), (-3, 'logreg', '2018-02-03', 100),
    (-3, 'soft_vote', '2018-02-01', 1), (-1, 'Forest', '2018-02-01', 0), (-2, 'forest', '2018-02-01', 0.5);
INSERT INTO trial_log (study_id, trial_number, model_family, trial_state, trial_value, duration)
    SELECT
        -1, 2 * n, 'boosted', 'RUNNING',
        [0.5, 'NaN'::DOUBLE, NULL, 0.5, 0.25][1 + n % 5], ['a b ', 'ab', NULL][1 + n % 3]
    FROM range(60) AS trials (n);
INSERT INTO quote_requests BY NAME
    SELECT
        TIMESTAMP '2018-01-01' AS submitted_at, 'SP' AS seller_state, 45 AS estimated_delivery_days, 20 AS total_items,
        5 AS unique_sellers, 50 AS total_weight_g, 500000 AS volume_cm3, 'boleto' AS main_payment_type,
        4 AS max_installments, 3 AS payment_methods, 100 AS total_price, 15 AS total_payment, 4 AS purchase_weekday,
        16 AS purchase_hour, 12 AS purchase_month, varied.*
    FROM (VALUES
        (-1, 'AM', 'computers_accessories', NULL, 500.0), (-1, 'AM', 'computers_accessories', NULL, 500.0),
        (-2, 'SP', 'home_confort', 60, 20.0), (-3, 'BA', NULL, 150, 50.0), (-4, 'sp', 'toys', 'NaN'::DOUBLE, NULL)
    ) AS varied (quote_id, customer_state, main_category, max_dim_cm, total_freight);
"""


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    """Write a copy of the source tables with boundary-value and malformed rows added, and return its path."""
    return write_modified_tables(source_dir, output_dir, _EDGE_CASE_ROWS_SQL)


def write_modified_tables(source_dir: str, output_dir: Path, sql: str) -> str:
    """Write a copy of the source tables with the given SQL statements applied, and return its path."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE TABLE {table} AS SELECT * FROM '{source_dir}/{table}.parquet'"
        )
    connection.execute(sql)
    for table in SCHEMAS:
        connection.execute(f"COPY {table} TO '{output_dir}/{table}.parquet'")
    return str(output_dir)


def make_toy_data(spark: SparkSession, n_orders: int = 900) -> ModelData:
    """Build model-ready splits in which the late-delivery label depends on three features.

    Of the remaining features, one contains nulls, one is noise and one is constant.
    """
    rng = np.random.default_rng(7)
    price, risk, freight = rng.normal(size=(3, n_orders))
    is_boleto = rng.integers(0, 2, n_orders)
    hour_bin = rng.integers(0, 4, n_orders)
    is_late = rng.random(n_orders) < 1 / (
        1 + np.exp(2.5 - 1.5 * price + risk - is_boleto)
    )
    splits = rng.choice(SPLITS, n_orders, p=[0.5, 0.3, 0.1, 0.1]).tolist()
    rows = [
        (
            i,
            split,
            int(is_late[i]),
            split == "train",
            price[i],
            risk[i],
            freight[i] if i % 9 else None,
        )
        + (float(is_boleto[i]), float(hour_bin[i]), 1.0)
        for i, split in enumerate(splits)
    ]
    feature_schema = ", ".join(f"{name} double" for name in TOY_FEATURES)
    schema = f"order_id bigint, split string, {LABEL_COL} int, in_balanced_train boolean, {feature_schema}"
    return ModelData.of(
        reliable_checkpoint(create_local_df(spark, rows, schema).coalesce(2)),
        TOY_FEATURES,
    )
