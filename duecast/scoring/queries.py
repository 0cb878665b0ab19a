"""Entry points that validate quotes and apply saved models from a data directory.

Resubmitted quotes are exact duplicates, so ``distinct`` deduplicates them map-side however often they are repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duecast.config import CALENDAR, DELIVERED_TS_COL, ESTIMATED_DELIVERY_COL
from duecast.features.master import (
    OPTIONAL_COLUMNS,
    build_modelling_master,
    build_open_order_features,
)
from duecast.orders.outcomes import filter_to_splits
from duecast.scoring import decisions, form, replay
from duecast.scoring.live_check import Cohort
from duecast.scoring.saved import (
    get_required_features,
    load_saved_model,
    paginate_saved_models,
    write_scores,
)
from duecast.sources.csv_files import write_reports
from duecast.sources.storage import resolve_output_folder, write_table
from duecast.sources.tables import Tables

EXPLAINED_VERSION = "2.0.0"


def quote_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each quote against the form's ranges and allowed values, and list the fields that fail."""
    return form.validate_quotes(Tables(spark, data_dir)["quote_requests"]).distinct()


def quote_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model features of each valid quote, using assumed values for approval and seller history."""
    return form.build_form_features(
        form.filter_valid_quotes(Tables(spark, data_dir)["quote_requests"])
        .drop("submitted_at")
        .distinct()
    )


def quote_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight graded risk factors for each valid quote."""
    return decisions.compute_risk_factors(quote_features(spark, data_dir))


def quote_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: str = decisions.PRODUCTION_VERSION,
) -> DataFrame:
    """Score each valid quote with the production model. Writes ``decisions`` and ``rejected_quotes``."""
    tables = Tables(spark, data_dir)
    model = load_saved_model(tables["model_bundles"], version)
    quotes_df = tables["quote_requests"]
    scored_df = decisions.assess(quotes_df, model)
    return decisions.publish_decisions(
        quotes_df, scored_df, model.threshold, resolve_output_folder(spark, output_dir)
    )


def open_order_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: str = decisions.PRODUCTION_VERSION,
) -> DataFrame:
    """Return the production model's decision for each open order. Overwrites ``open_order_alerts``."""
    tables = Tables(spark, data_dir)
    model = load_saved_model(tables["model_bundles"], version)
    output_cols = (
        "order_id",
        "main_seller_id",
        "seller_total_orders_hist",
        "seller_late_rate_hist",
        "risk_score",
    )
    scored_df = model.score(
        build_open_order_features(tables, model.features), *output_cols
    )
    path = f"{resolve_output_folder(spark, output_dir)}/open_order_alerts"
    return write_table(
        scored_df.select(*output_cols, *decisions.decision_columns(model.threshold)),
        path,
    )


def presale_advice_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: str = decisions.PRODUCTION_VERSION,
) -> DataFrame:
    """Replay held-out orders through the pre-sale form and check whether the advised delivery dates would have been met.

    Writes ``replayed_orders``, ``advice_by_tier.csv`` and ``auc_by_split.csv``.
    """
    tables = Tables(spark, data_dir)
    resolved_dir = resolve_output_folder(spark, output_dir)
    model = load_saved_model(tables["model_bundles"], version)
    holdout_df = filter_to_splits(
        build_modelling_master(
            tables, {ESTIMATED_DELIVERY_COL, DELIVERED_TS_COL, *model.features}
        ).rows
    ).where("split != 'train'")
    replayed_df = write_table(
        replay.replay_as_quotes(holdout_df, model), f"{resolved_dir}/replayed_orders"
    )
    write_reports(
        resolved_dir,
        advice_by_tier=replay.advice_by_tier(replayed_df),
        auc_by_split=replay.auc_by_split(replayed_df),
    )
    return replayed_df


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every closed order with every saved model. Writes ``saved_model_scores``."""
    tables = Tables(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/saved_model_scores"
    return write_scores(
        paginate_saved_models(tables["model_bundles"]),
        _build_saved_model_master(tables),
        path,
        "order_id",
    )


def uncensored_live_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's AUC on the live split, excluding orders whose labels are still censored."""
    tables = Tables(spark, data_dir)
    return Cohort.of(_build_saved_model_master(tables)).check_saved(
        paginate_saved_models(tables["model_bundles"])
    )


def _build_saved_model_master(tables: Tables) -> DataFrame:
    return build_modelling_master(
        tables,
        also={
            ESTIMATED_DELIVERY_COL,
            *get_required_features(tables["model_bundles"], OPTIONAL_COLUMNS),
        },
    ).rows
