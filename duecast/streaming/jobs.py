"""The four streaming jobs. Each takes a streaming DataFrame from any source and a folder for its output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    date_sub,
    explode,
    first,
    sequence,
)

from duecast.config import PURCHASE_TS_COL
from duecast.evaluation.scores import get_latest_scores
from duecast.features.formulas import is_experienced
from duecast.models.bundle import Bundle
from duecast.operators.frames import union_by_name
from duecast.orders.outcomes import (
    label_closed_orders,
    late_pct,
    outcome_counts,
    outcome_totals,
)
from duecast.orders.views import main_sellers
from duecast.scoring import decisions, form
from duecast.scoring.saved import SavedModel
from duecast.sources.schemas import SCHEMAS
from duecast.sources.storage import materialize_bucketed
from duecast.streaming.runner import StreamJob
from duecast.streaming.upserts import UpsertTable

WINDOW_DAYS = 28

DECISIONS_SCHEMA = "quote_id bigint, probability double, is_alert boolean, score double, tier string, advice string, buffer_days int"
REJECTIONS_SCHEMA = "quote_id bigint, failed_fields string"
SELLER_TOTALS_SCHEMA = (
    "main_seller_id bigint, n_orders bigint, n_late bigint, late_rate double, seller_is_experienced int, "
    "last_purchase timestamp_ntz"
)
WINDOWS_SCHEMA = "window_start date, n_orders bigint, n_late bigint, late_pct double"


def build_quote_decisions_job(
    quotes_df: DataFrame, model: SavedModel | Bundle, output_dir: str
) -> StreamJob:
    """Build a job that writes one decision or rejection per quote, in the micro-batch where it first arrives."""
    decisions_table = UpsertTable(
        quotes_df.sparkSession,
        f"{output_dir}/decisions",
        DECISIONS_SCHEMA,
        ("quote_id",),
    )
    rejections_table = UpsertTable(
        quotes_df.sparkSession,
        f"{output_dir}/rejected_quotes",
        REJECTIONS_SCHEMA,
        ("quote_id",),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            decisions_table.upsert(
                decisions.build_decisions(
                    batch_df.where("failed_fields IS NULL"), model.threshold
                ),
                batch_id,
            )
            rejections_table.upsert(
                batch_df.where("failed_fields IS NOT NULL"), batch_id
            )
        finally:
            batch_df.unpersist()

    # Validate and score before deduplicating, so the state store holds a quote's id and outcome, not all its fields.
    outcomes_df = union_by_name(
        [decisions.assess(quotes_df, model), form.get_rejected_quotes(quotes_df)]
    )
    return StreamJob(
        _deduplicate_stream(outcomes_df, "quote_id"), write_batch, decisions_table
    )


def latest_scores(scores_df: DataFrame, output_dir: str) -> StreamJob:
    """Maintain the latest score per order and model. The upsert keeps the newer score, so the stream is stateless."""
    key_cols = ("order_id", "model_name")
    precedence_cols = ("scored_at", "score")
    table = UpsertTable(
        scores_df.sparkSession,
        f"{output_dir}/latest_scores",
        SCHEMAS["model_scores"],
        key_cols,
        precedence_cols,
    )
    return StreamJob(
        scores_df,
        lambda batch_df, batch_id: table.upsert(get_latest_scores(batch_df), batch_id),
        table,
    )


def seller_totals(
    orders_df: DataFrame, items_df: DataFrame, output_dir: str
) -> StreamJob:
    """Maintain running totals per seller. The static ``items_df`` is reduced to main sellers and shuffled only once."""
    sellers_df = materialize_bucketed(
        main_sellers(items_df).where("main_seller_id IS NOT NULL"),
        "order_id",
        "main-sellers",
    )
    totals_df = (
        label_closed_orders(orders_df)
        .join(sellers_df, "order_id")
        .groupBy("main_seller_id")
        .agg(*outcome_counts(), F.max(PURCHASE_TS_COL).alias("last_purchase"))
        .withColumn("late_rate", col("n_late") / col("n_orders"))
        .withColumn("seller_is_experienced", is_experienced(col("n_orders")))
    )
    table = UpsertTable(
        orders_df.sparkSession,
        f"{output_dir}/seller_totals",
        SELLER_TOTALS_SCHEMA,
        ("main_seller_id",),
    )
    return StreamJob(totals_df, table.upsert, table)


def sliding_late_rate(
    orders_df: DataFrame, output_dir: str, window_days: int = WINDOW_DAYS
) -> StreamJob:
    """Maintain the late rate for every sliding window of ``window_days`` purchase days.

    Orders are pre-aggregated by day, so only the few daily totals are exploded into the windows that contain them.
    """
    if window_days < 1:
        raise ValueError("A window lasts at least one day")
    table = UpsertTable(
        orders_df.sparkSession,
        f"{output_dir}/late_rate_windows",
        WINDOWS_SCHEMA,
        ("window_start",),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        exploded_df = batch_df.withColumn(
            "window_start", explode(sequence(date_sub("day", window_days - 1), "day"))
        )
        table.upsert(
            exploded_df.groupBy("window_start")
            .agg(*outcome_totals())
            .select("*", late_pct()),
            batch_id,
        )

    daily_df = (
        label_closed_orders(orders_df)
        .groupBy(col(PURCHASE_TS_COL).cast("date").alias("day"))
        .agg(*outcome_counts())
    )
    return StreamJob(daily_df, write_batch, table, output_mode="complete")


def _deduplicate_stream(df: DataFrame, key_col: str) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears. Rows sharing a key must be identical.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task; an aggregation combines them map-side.
    In a stream, ``current_timestamp`` is the batch timestamp, which stays the same when the batch is replayed.
    """
    timestamped_df = df.withColumn("batch_time", current_timestamp())
    first_values = (first(name).alias(name) for name in df.columns if name != key_col)
    aggregated_df = timestamped_df.groupBy(key_col).agg(
        *first_values, (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return aggregated_df.where("is_new").drop("is_new")
