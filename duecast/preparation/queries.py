"""Entry points that fit each preprocessing step from a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get, percentile_approx, when

from duecast.config import CALENDAR, LABEL_COL
from duecast.features.master import (
    select_modelling_inputs,
    build_modelling_master,
    get_train_rows,
)
from duecast.operators.concurrency import run_concurrently
from duecast.operators.frames import unpivot_numeric, create_local_df
from duecast.orders.outcomes import filter_to_splits
from duecast.preparation.categories import CategoryEncoding
from duecast.preparation.fitted import FeaturePreprocessor
from duecast.preparation.numbers import fit_imputation_and_clipping, fit_scaling
from duecast.preparation.roles import ROLES
from duecast.preparation.splits import (
    ClassCounts,
    assemble_features,
    filter_candidate_features,
)
from duecast.sources.storage import materialize
from duecast.sources.tables import Tables

SKETCHED_PERCENTS = (1, *range(10, 100, 10), 99)
SKETCH_ACCURACY = 4000


def imputation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's imputation value: the train median if numeric or ordinal, the train mode if categorical."""
    numeric_features = ROLES.numeric + ROLES.ordinal
    train_df = _materialize_train(
        spark, data_dir, *numeric_features, *ROLES.categorical
    )
    transforms, encoding = run_concurrently(
        spark,
        lambda: fit_imputation_and_clipping(train_df, numeric_features),
        lambda: CategoryEncoding.fit(train_df, ROLES.categorical),
    )
    rows = [
        (
            name,
            "numeric" if name in ROLES.numeric else "ordinal",
            transform.n_missing,
            transform.fill,
            None,
        )
        for name, transform in transforms.items()
    ] + [
        (name, "categorical", encoding.n_missing[name], None, mode)
        for name, mode in encoding.modes.items()
    ]
    schema = "feature string, feature_role string, n_missing bigint, fill_number double, fill_text string"
    return create_local_df(spark, rows, schema)


def clip_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1st and 99th train percentiles that long-tailed features are clipped to."""
    transforms = fit_imputation_and_clipping(
        _materialize_train(spark, data_dir, *ROLES.clipped),
        ROLES.clipped,
        ROLES.clipped,
    )
    rows = [
        (name, transform.low, transform.high) for name, transform in transforms.items()
    ]
    return create_local_df(
        spark, rows, "feature string, low_limit double, high_limit double"
    )


def scaling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train mean and standard deviation used to scale each numeric feature after imputation and clipping."""
    train_df = _materialize_train(spark, data_dir, *ROLES.numeric)
    transforms = fit_scaling(
        train_df, fit_imputation_and_clipping(train_df, ROLES.numeric, ROLES.clipped)
    )
    rows = [
        (name, transform.center, transform.spread)
        for name, transform in transforms.items()
    ]
    return create_local_df(spark, rows, "feature string, center double, spread double")


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weight of evidence of every state, category and payment type in train. Positive means higher risk."""
    return _fit_category_encoding(spark, data_dir).weights


def categorical_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the information value of each of the four categorical features for predicting late delivery."""
    return _fit_category_encoding(spark, data_dir).information_values()


def feature_matrix(
    spark: SparkSession, data_dir: str, features: Sequence[str] | None = None
) -> DataFrame:
    """Return each order's preprocessed feature vector (all candidates by default), label and train-only class weight."""
    master_df = build_modelling_master(Tables(spark, data_dir)).stored().rows
    train_df = master_df.where(CALENDAR.within("train"))
    preprocessed_df = FeaturePreprocessor.fit(train_df).transform(
        filter_to_splits(master_df), "order_id", "split", LABEL_COL
    )
    feature_cols = filter_candidate_features(
        preprocessed_df, preprocessed_df.columns if features is None else features
    )
    class_weight = when(
        col("split") == "train", ClassCounts.of(train_df).balancing_weight()
    )
    return assemble_features(
        preprocessed_df, feature_cols, "order_id", "split", LABEL_COL
    ).withColumn("class_weight", class_weight)


def approximate_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the clip limits and deciles of every numeric feature in one pass, using mergeable sketches.

    Each estimate is an actual train value with a relative rank error of at most ``1 / SKETCH_ACCURACY``.
    """
    train_df = get_train_rows(Tables(spark, data_dir))
    features = ROLES.numeric_candidates(train_df)
    estimates = percentile_approx(
        "value", [pct / 100 for pct in SKETCHED_PERCENTS], SKETCH_ACCURACY
    )
    by_feature = unpivot_numeric(train_df, features).groupBy("column_no")
    quantiles_df = by_feature.agg(
        count("value").alias("n_values"), estimates.alias("estimates")
    )
    grid_rows = [
        (column_no, name, pct_no, pct)
        for column_no, name in enumerate(features)
        for pct_no, pct in enumerate(SKETCHED_PERCENTS)
    ]
    grid_df = create_local_df(
        spark, grid_rows, "column_no int, feature string, pct_no int, pct int"
    )
    joined_df = grid_df.join(quantiles_df, "column_no", "left").fillna(0, ["n_values"])
    return joined_df.select(
        "feature", "pct", "n_values", get("estimates", "pct_no").alias("estimate")
    )


def _materialize_train(spark: SparkSession, data_dir: str, *features: str) -> DataFrame:
    return materialize(
        get_train_rows(Tables(spark, data_dir)).select(LABEL_COL, *features), "train"
    )


def _fit_category_encoding(spark: SparkSession, data_dir: str) -> CategoryEncoding:
    # The categorical features are raw input columns, so no derived features need to be computed.
    closed_df = select_modelling_inputs(Tables(spark, data_dir))
    return CategoryEncoding.fit(
        closed_df.where(CALENDAR.within("train")), ROLES.categorical
    )
