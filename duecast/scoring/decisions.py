"""Operator-facing quote decisions: risk score, risk factors and recommended action."""

from __future__ import annotations

from operator import ge, gt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, least, lit, when

from duecast.features.rules import DEFAULT_FEATURE_CONFIG, FeatureConfig
from duecast.functions.expressions import band, round_half_even, alias_columns
from duecast.models.bundle import Bundle
from duecast.operators.concurrency import run_concurrently
from duecast.scoring import form
from duecast.scoring.saved import SavedModel
from duecast.sources.storage import write_table

PRODUCTION_VERSION = "3.0.0"

# Minimum score, on a 0-10 scale, for each risk tier and its advice.
RISK_TIERS = ((6.5, "high"), (3.5, "medium"))
ADVICE_THRESHOLDS = ((6.5, "act_now"), (3.5, "monitor"))
# Impact thresholds above which a risk factor is graded high or medium.
IMPACT_GRADES = ((0.65, "high"), (0.35, "medium"))


def buffer_days() -> Column:
    """Return the days to add to the promised delivery date, based on destination risk and logistic complexity."""
    days = 1.5 * col("region_risk_score") + 0.8 * col("logistic_complexity")
    return floor(days).cast("int").alias("buffer_days")


def assess(
    quotes_df: DataFrame, model: SavedModel | Bundle, *passthrough_cols: str
) -> DataFrame:
    """Compute ``probability`` and ``buffer_days`` for each valid quote from its form features. Supports streaming."""
    required_cols = model.preparation.candidates if isinstance(model, Bundle) else ()
    return _score_quotes(
        form.build_serving_features(
            form.filter_valid_quotes(quotes_df), (*required_cols, *passthrough_cols)
        ),
        model,
        *passthrough_cols,
    )


def assess_with_training_features(
    quotes_df: DataFrame, bundle: Bundle, config: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Score quotes like ``assess``, using the champion model's training formulas instead of the form's."""
    return _score_quotes(
        form.build_training_features(
            form.filter_valid_quotes(quotes_df), bundle.baselines, config
        ),
        bundle,
    )


def _score_quotes(
    features_df: DataFrame, model: SavedModel | Bundle, *passthrough_cols: str
) -> DataFrame:
    return model.score(
        features_df.select("*", buffer_days()),
        "quote_id",
        "buffer_days",
        *passthrough_cols,
    ).drop("is_alert")


def decision_columns(threshold: float) -> list[Column]:
    """Return ``probability`` and the columns derived from it: alert flag, 0-10 score, risk tier and advice."""
    score = round_half_even(10 * col("probability"), 2)
    return [
        col("probability"),
        (col("probability") >= threshold).alias("is_alert"),
        score.alias("score"),
        band(score, ge, RISK_TIERS, otherwise="low").alias("tier"),
        band(score, ge, ADVICE_THRESHOLDS, otherwise="normal_flow").alias("advice"),
    ]


def build_decisions(
    scored_df: DataFrame, threshold: float, *passthrough_cols: str
) -> DataFrame:
    """Return the ``decision_columns`` and buffer days for each scored quote."""
    return scored_df.select(
        "quote_id", *decision_columns(threshold), "buffer_days", *passthrough_cols
    )


def publish_decisions(
    quotes_df: DataFrame, scored_df: DataFrame, threshold: float, output_dir: str
) -> DataFrame:
    """Write deduplicated decisions and rejected quotes to separate tables, and return the written decisions."""
    decisions_df, _ = run_concurrently(
        quotes_df.sparkSession,
        lambda: write_table(
            build_decisions(scored_df.distinct(), threshold), f"{output_dir}/decisions"
        ),
        lambda: write_table(
            form.get_rejected_quotes(quotes_df).distinct(),
            f"{output_dir}/rejected_quotes",
        ),
    )
    return decisions_df


def compute_risk_factors(features_df: DataFrame) -> DataFrame:
    """Compute eight rule-based risk factors per row of form features, each with a graded ``impact`` from 0 to 1."""
    impacts = {
        "region": col("region_risk_score") / 3,
        "complexity": col("logistic_complexity") / 3,
        "risky_day": col("high_risk_day"),
        "payment": when(col("is_boleto") == 1, 0.9).otherwise(0.1),
        "short_promise": col("is_short_promise"),
        "complex_route": col("complex_route"),
        "freight": least("freight_ratio", lit(1.0)),
        "multi_seller": when(col("tiene_varios_vendedores") == 1, 0.8).otherwise(0.1),
    }
    return (
        features_df.select("quote_id", *alias_columns(impacts))
        .unpivot("quote_id", list(impacts), "factor", "impact")
        .withColumn("grade", band(col("impact"), gt, IMPACT_GRADES, otherwise="low"))
    )
