"""Entry points that build folds and resampled versions of the full train split from a data directory."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.config import CALENDAR, LABEL_COL
from duecast.features.master import get_train_rows
from duecast.models.data import TRAINING_COLUMNS, TrainingSet
from duecast.orders.outcomes import label_closed_orders, is_late
from duecast.orders.views import filter_by_purchase_date
from duecast.preparation.fitted import FeaturePreprocessor
from duecast.preparation.roles import ROLES
from duecast.preparation.splits import (
    ClassCounts,
    assemble_features,
    undersampling_condition,
)
from duecast.sources.storage import (
    materialize,
    resolve_output_folder,
    reliable_checkpoint,
    write_table,
)
from duecast.sources.tables import Tables


def undersample_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the training orders retained by undersampling: all late orders and three on-time orders for each."""
    train_df = _load_train_labels(spark, data_dir)
    return train_df.withColumn("is_kept", undersampling_condition(train_df))


def _load_train_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    closed_orders_df = label_closed_orders(
        filter_by_purchase_date(Tables(spark, data_dir)["shop_orders"], *CALENDAR.train)
    )
    return reliable_checkpoint(
        closed_orders_df.where(CALENDAR.within("train")).select("order_id", LABEL_COL)
    )


def _build_full_training_set(
    spark: SparkSession, data_dir: str, late_only: bool = False
) -> TrainingSet:
    """Build a training set with all candidate features. The preprocessor is always fitted on the full train split."""
    train_df = materialize(get_train_rows(Tables(spark, data_dir)), "train")
    preprocessor = FeaturePreprocessor.fit(train_df)
    prepared_df = preprocessor.transform(
        train_df.where(is_late()) if late_only else train_df, "order_id", LABEL_COL
    )
    return TrainingSet.of_orders(
        assemble_features(prepared_df, preprocessor.candidates, "order_id", LABEL_COL),
        preprocessor.candidates,
    )


def _write_resampled(resampled_df: DataFrame, output_dir: str | None) -> DataFrame:
    return write_table(
        resampled_df,
        f"{resolve_output_folder(resampled_df.sparkSession, output_dir)}/resampled_train",
    )
