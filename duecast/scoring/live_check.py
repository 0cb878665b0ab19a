"""Model evaluation on the most recent orders with uncensored labels."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from duecast.config import CALENDAR, LABEL_COL, SplitCalendar
from duecast.functions.expressions import round_half_even, percent
from duecast.models.bundle import Bundle
from duecast.models.measuring import compute_aucs_by
from duecast.operators.frames import create_local_df, union_by_name
from duecast.orders.outcomes import is_late, is_uncensored
from duecast.scoring.saved import SavedModel, score_with_models
from duecast.sources.storage import reliable_checkpoint

# Probabilities that differ only by floating-point error count as tied.
TIE_DECIMALS = 9


@dataclass(frozen=True)
class Cohort:
    """Master ``rows`` in the live split with a promised delivery date before the data export, and their counts."""

    rows: DataFrame
    n_live: int
    n_cohort: int
    n_late: int

    @classmethod
    def of(cls, master_df: DataFrame, calendar: SplitCalendar = CALENDAR) -> Cohort:
        """Build the cohort, checkpointing the live split once for reuse across models."""
        live_df = reliable_checkpoint(master_df.where(calendar.within("live")))
        in_cohort = is_uncensored(calendar)
        counts = live_df.agg(
            count("*"), count_if(in_cohort), count_if(in_cohort & is_late())
        ).first()
        return cls(live_df.where(in_cohort), *counts)

    def check_saved(self, model_pages: Iterable[Sequence[SavedModel]]) -> DataFrame:
        """Return each saved model's AUC on the cohort, along with the cohort size."""
        reports = [
            self._report(
                [model.version for model in models],
                score_with_models(models, self.rows, LABEL_COL),
            )
            for models in model_pages
        ]
        return union_by_name(
            reports or [self._report([], score_with_models([], self.rows, LABEL_COL))]
        )

    def check_champion(self, bundle: Bundle) -> DataFrame:
        """Return the same report as ``check_saved`` for a published champion model."""
        scored_df = bundle.score(self.rows, LABEL_COL).withColumn(
            "bundle_version", lit(bundle.version)
        )
        return self._report([bundle.version], scored_df)

    def _report(self, versions: Sequence[str], scored_df: DataFrame) -> DataFrame:
        auc_by_version = compute_aucs_by(
            scored_df.withColumn(
                "score", round_half_even(col("probability"), TIE_DECIMALS)
            ),
            "bundle_version",
        )
        rows = [
            (
                version,
                self.n_live,
                self.n_cohort,
                self.n_late,
                auc_by_version.get(version),
            )
            for version in versions
        ]
        schema = "bundle_version string, n_live bigint, n_cohort bigint, n_late bigint, auc double"
        return create_local_df(scored_df.sparkSession, rows, schema).select(
            "bundle_version",
            "n_live",
            "n_cohort",
            percent(col("n_cohort"), col("n_live")).alias("cohort_pct"),
            percent(col("n_late"), col("n_cohort")).alias("late_pct"),
            "auc",
        )
