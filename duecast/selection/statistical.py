"""Filter-based feature selection: drops features that are often missing, unstable or redundant."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from duecast.config import CALENDAR, SplitCalendar
from duecast.operators.concurrency import run_concurrently
from duecast.operators.frames import create_local_df
from duecast.preparation.roles import ROLES, ColumnRoles
from duecast.selection.bins import FeatureBins
from duecast.selection.correlation import Correlations
from duecast.selection.rules import SELECTION_RULES, SelectionRules

PSI_REPORT_SCHEMA = "feature string, psi double, band string, is_dropped boolean"


def filter_base_period(
    master_df: DataFrame, calendar: SplitCalendar = CALENDAR
) -> DataFrame:
    """Return the raw rows used to evaluate features: all orders purchased up to the end of the training period."""
    return master_df.where(calendar.until_end_of("train"))


def compute_missing_rates(
    base_df: DataFrame, features: Sequence[str], rules: SelectionRules = SELECTION_RULES
) -> DataFrame:
    """Compute each feature's null count and null rate in a single scan."""
    counts_df = base_df.agg(
        count("*").alias("n_rows"), *(count(name).alias(name) for name in features)
    )
    n_missing = col("n_rows") - col("n_values")
    missing_share = try_divide(n_missing, "n_rows")
    return counts_df.unpivot("n_rows", list(features), "feature", "n_values").select(
        "feature",
        n_missing.alias("n_missing"),
        missing_share.alias("missing_share"),
        coalesce(missing_share > rules.max_missing_share, lit(False)).alias(
            "is_dropped"
        ),
    )


def compute_validation_psi(
    bins: FeatureBins, val_df: DataFrame, features: Sequence[str]
) -> dict[str, float]:
    """Compute each feature's PSI between the base period and ``val_df``. String features have no bins and get 0."""
    return dict.fromkeys(features, 0.0) | {
        row.feature: row.psi for row in bins.stability(val_df).collect()
    }


def build_psi_report(
    spark: SparkSession,
    psi: Mapping[str, float],
    rules: SelectionRules = SELECTION_RULES,
) -> DataFrame:
    """Return PSI values in descending order, labelled with the conventional stability bands."""
    ranked_df = create_local_df(
        spark,
        sorted(psi.items(), key=lambda item: (-item[1], item[0])),
        "feature string, psi double",
    )
    psi_col = col("psi")
    band = (
        when(psi_col < 0.10, "stable")
        .when(psi_col > 0.25, "unstable")
        .otherwise("watch")
    )
    return ranked_df.withColumns({"band": band, "is_dropped": psi_col > rules.max_psi})


@dataclass(frozen=True)
class StatisticalSelection:
    """The first step that dropped each candidate (None if selected), plus the statistics that later steps reuse."""

    dropped_by: Mapping[str, str | None]
    psi: Mapping[str, float]
    bins: FeatureBins

    @property
    def kept(self) -> list[str]:
        """The selected features, in the master table's column order."""
        return [name for name, step in self.dropped_by.items() if step is None]

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the selection result with one row per candidate feature."""
        rows = [(name, step, step is None) for name, step in self.dropped_by.items()]
        return create_local_df(
            spark, rows, "feature string, dropped_by string, is_kept boolean"
        )


def run_statistical_selection(
    master_df: DataFrame,
    rules: SelectionRules = SELECTION_RULES,
    calendar: SplitCalendar = CALENDAR,
    roles: ColumnRoles = ROLES,
) -> StatisticalSelection:
    """Apply the missing-rate, PSI and correlation filters to the materialized master table.

    The three statistics are independent, so they are computed concurrently.
    """
    base_df = filter_base_period(master_df, calendar)
    val_df = master_df.where(calendar.within("val"))
    candidates = roles.candidates(master_df)
    numeric_features = roles.numeric_candidates(master_df)

    def measure_drift() -> tuple[FeatureBins, dict[str, float]]:
        fitted_bins = FeatureBins.fit(base_df, numeric_features).with_flags(
            roles.binary if rules.flags_apart else ()
        )
        return fitted_bins, compute_validation_psi(fitted_bins, val_df, candidates)

    (bins, psi), high_missing_rows, correlations = run_concurrently(
        master_df.sparkSession,
        measure_drift,
        lambda: compute_missing_rates(base_df, candidates, rules)
        .where("is_dropped")
        .collect(),
        lambda: Correlations.fit(base_df, numeric_features),
    )
    dropped_by = {name: "psi" for name in candidates if psi[name] > rules.max_psi}
    dropped_by |= {row.feature: "missing" for row in high_missing_rows}
    redundant = correlations.redundant(
        [name for name in numeric_features if name not in dropped_by],
        rules.max_correlation,
    )
    dropped_by |= dict.fromkeys(redundant, "correlation")
    return StatisticalSelection(
        {name: dropped_by.get(name) for name in candidates}, psi, bins
    )
