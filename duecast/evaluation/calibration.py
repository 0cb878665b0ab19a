"""Isotonic calibration: map model scores to the late rates observed on the validation split."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from duecast.evaluation.metrics import counts_by_score
from duecast.functions.expressions import clip
from duecast.operators.concurrency import map_concurrently
from duecast.operators.frames import paginate, union_by_name
from duecast.sources.storage import new_scratch_path, write_table

CALIBRATED_SCORE_COL = "calibrated_score"
MODELS_PER_PASS = 16


def calibrate(scored_df: DataFrame, page_size: int = MODELS_PER_PASS) -> DataFrame:
    """Add ``calibrated_score`` to the materialized scores of all splits; null for models without validation rows.

    Fits one isotonic regression per model on validation, interpolating linearly between observed scores and clamping
    outside their range. Tied scores are aggregated first. Adjacent violators are then pooled within score ranges, so
    only the few remaining steps leave the executors. To support any number of models, they are processed in pages of
    ``page_size``, and each page's output is written before the next is fitted.
    """
    n_orders = col("late") + col("on_time")
    model_name = col("model_name")
    points_df = counts_by_score(scored_df.where("split = 'val'"), ["model_name"])
    points_df = points_df.withColumns(
        {"label": col("late") / n_orders, "weight": n_orders}
    )
    model_names_df = points_df.select(model_name).distinct()

    def calibrate_model(name: str) -> DataFrame:
        regression = IsotonicRegression(
            featuresCol="score", weightCol="weight", predictionCol=CALIBRATED_SCORE_COL
        )
        predictions_df = regression.fit(points_df.where(model_name == name)).transform(
            scored_df.where(model_name == name)
        )
        return predictions_df.withColumn(
            CALIBRATED_SCORE_COL, clip(col(CALIBRATED_SCORE_COL), 0.0, 1.0)
        )

    uncalibrated_df = scored_df.join(model_names_df, "model_name", "left_anti").select(
        *scored_df.columns
    )
    spark = scored_df.sparkSession
    path = new_scratch_path(scored_df.sparkSession, "calibrated")
    schema = write_table(
        uncalibrated_df.withColumn(CALIBRATED_SCORE_COL, lit(None).cast("double")), path
    ).schema
    for page in paginate(model_names_df, "model_name", page_size):
        calibrated_dfs = map_concurrently(
            spark, calibrate_model, [row.model_name for row in page]
        )
        union_by_name(calibrated_dfs).write.parquet(path, mode="append")
    return spark.read.schema(schema).parquet(path)
