"""Queries that train and validate single models from a data directory, on the selected features unless noted."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.config import DELIVERED_TS_COL, LABEL_COL
from duecast.evaluation.champion import ChampionConfig
from duecast.features.master import build_modelling_master
from duecast.models.bundle import Bundle, compare_reloaded_scores
from duecast.models.contest import ModelComparison
from duecast.models.fitted import Lineup
from duecast.models.learners import (
    SPARSE_LOGISTIC,
    STANDARD_LEARNERS,
    GradientBoostingLearner,
    Learner,
    LogisticLearner,
)
from duecast.operators.frames import create_local_df
from duecast.plans.groundwork import TrainingContext
from duecast.scoring.decisions import assess_with_training_features, publish_decisions
from duecast.sources.csv_files import write_report
from duecast.sources.storage import materialize, resolve_output_folder
from duecast.sources.tables import Tables

MAX_ROUNDS = 1000
BASELINE_VERSION = "1.0.0"


def logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each order's late probability with the regularised logistic regression baseline."""
    return _fit_and_score(spark, data_dir, STANDARD_LEARNERS["logreg"])


def forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each order's late probability with the random forest."""
    return _fit_and_score(spark, data_dir, STANDARD_LEARNERS["forest"])


def shallow_boosting_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each order's late probability with boosted trees of depth 3."""
    return _fit_and_score(spark, data_dir, STANDARD_LEARNERS["boost_shallow"])


def leaf_boosting_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each order's late probability with boosted trees of up to 16 leaves and a larger minimum leaf size."""
    return _fit_and_score(spark, data_dir, STANDARD_LEARNERS["boost_leaf"])


def champion_importance_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``importance.csv``: the sparse logistic model's features ranked by absolute coefficient, with drift."""
    context = TrainingContext.lay(spark, data_dir)
    model = SPARSE_LOGISTIC.fit(context.data.whole_train())
    coefficients_df = create_local_df(
        spark,
        [
            (name, value, model.inner.intercept)
            for name, value in zip(model.features, model.inner.coefficients)
        ],
        "feature string, coefficient double, intercept double",
    )
    report_df = coefficients_df.join(
        context.importance_report(model), "feature"
    ).orderBy("rank_no")
    return write_report(
        report_df, f"{resolve_output_folder(spark, output_dir)}/importance.csv"
    )


def model_reload_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the logistic baseline to ``bundle``, reload it and compare its scores with the original model's."""
    context = TrainingContext.lay(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/bundle"
    bundle = _build_baseline_bundle(context)
    bundle.save(spark, path)
    original_scores_df = bundle.lineup.score(context.data.rows)
    return compare_reloaded_scores(
        Bundle.load(spark, path), context.master.rows, original_scores_df
    )


def fresh_model_quote_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish decisions for valid quotes using a newly trained baseline and the training feature pipeline."""
    bundle = _build_baseline_bundle(TrainingContext.lay(spark, data_dir))
    quotes_df = Tables(spark, data_dir)["quote_requests"]
    assessed_df = assess_with_training_features(quotes_df, bundle)
    return publish_decisions(
        quotes_df,
        assessed_df,
        bundle.threshold,
        resolve_output_folder(spark, output_dir),
    )


def _fit_and_score(spark: SparkSession, data_dir: str, learner: Learner) -> DataFrame:
    data = TrainingContext.lay(spark, data_dir).data
    scored_df = learner.fit(data.balanced_train()).score(data.rows, "probability")
    return scored_df.select("order_id", "split", LABEL_COL, "probability")


def _build_baseline_bundle(context: TrainingContext) -> Bundle:
    learner = STANDARD_LEARNERS["logreg"]
    models = Lineup({"logreg": learner.fit(context.data.balanced_train())})
    comparison = ModelComparison.judge(
        models, context.data, ChampionConfig(candidates=("logreg",))
    )
    return context.bundle(comparison, BASELINE_VERSION, {"logreg": asdict(learner)})
