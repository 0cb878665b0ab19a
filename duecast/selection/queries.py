"""Feature statistics and feature selection queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duecast.config import CALENDAR, LABEL_COL, PURCHASE_TS_COL
from duecast.features.master import MasterTable, build_modelling_master
from duecast.functions.dates import moment, year_month
from duecast.plans.groundwork import prepare_and_select
from duecast.preparation.roles import ROLES
from duecast.selection.bins import FeatureBins
from duecast.selection.correlation import Correlations
from duecast.selection.rules import SELECTION_RULES
from duecast.selection.statistical import (
    filter_base_period,
    compute_missing_rates,
    build_psi_report,
    run_statistical_selection,
    compute_validation_psi,
)
from duecast.sources.csv_files import write_report
from duecast.sources.storage import materialize, resolve_output_folder, write_json
from duecast.sources.tables import Tables


def missing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate feature's null rate in the training period, flagging those above 10%."""
    base_df = _build_master_until("train", spark, data_dir).rows
    return compute_missing_rates(base_df, ROLES.candidates(base_df))


def feature_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate feature's PSI between the training and validation periods."""
    master_df = _build_master_until("val", spark, data_dir).stored().rows
    val_df = master_df.where(CALENDAR.within("val"))
    return build_psi_report(
        spark,
        compute_validation_psi(
            _fit_decile_bins(master_df), val_df, ROLES.candidates(master_df)
        ),
    )


def monthly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric feature's PSI against the training period for every later month, with an alert flag."""
    master_df = build_modelling_master(Tables(spark, data_dir)).stored().rows
    comparison_df = master_df.where(
        col(PURCHASE_TS_COL) >= moment(CALENDAR.val[0].replace(day=1))
    )
    drift_df = _fit_decile_bins(master_df).stability_by(
        comparison_df.withColumn("year_month", year_month(PURCHASE_TS_COL)),
        "year_month",
    )
    return drift_df.withColumn("is_alert", col("psi") > SELECTION_RULES.max_psi)


def numeric_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric feature's information value for late delivery, computed over decile bins."""
    iv_df = _fit_decile_bins(
        _build_master_until("train", spark, data_dir).stored().rows
    ).information_values()
    return iv_df.withColumn("is_dropped", col("iv") < SELECTION_RULES.min_iv)


def flag_iv_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each binary flag's IV and validation PSI, using separate bins for 0 and 1, which deciles would merge."""
    master_df = _build_master_until("val", spark, data_dir).rows
    flags_df = materialize(
        master_df.select(PURCHASE_TS_COL, LABEL_COL, *ROLES.binary), "flags"
    )
    bins = FeatureBins(filter_base_period(flags_df), {}).with_flags(ROLES.binary)
    drift_df = bins.stability(flags_df.where(CALENDAR.within("val")))
    return bins.information_values().join(drift_df.select("feature", "psi"), "feature")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute pairwise correlations among the numeric features and the label."""
    base_df = _build_master_until("train", spark, data_dir).stored().rows
    return Correlations.fit(base_df, ROLES.numeric_candidates(base_df)).pairs(spark)


def statistical_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which candidates pass the missing-rate, PSI and correlation filters, and write them to ``features.json``."""
    selection = run_statistical_selection(
        _build_master_until("val", spark, data_dir).stored().rows
    )
    write_json(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/features.json",
        selection.kept,
    )
    return selection.report(spark)


def _build_master_until(
    last_split: str, spark: SparkSession, data_dir: str
) -> MasterTable:
    return build_modelling_master(
        Tables(spark, data_dir), until=CALENDAR.until_end_of(last_split)
    )


def _fit_decile_bins(master_df: DataFrame) -> FeatureBins:
    return FeatureBins.fit(
        filter_base_period(master_df), ROLES.numeric_candidates(master_df)
    )
