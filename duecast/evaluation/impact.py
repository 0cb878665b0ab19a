"""Financial impact of a model's alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from duecast.config import DEFAULT_COST_MODEL, CostModel
from duecast.evaluation.metrics import confusion_metrics
from duecast.functions.expressions import alias_columns, percent

OPERATING_THRESHOLD = 0.56


def compute_business_impact(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    threshold: float = OPERATING_THRESHOLD,
    cost_model: CostModel = DEFAULT_COST_MODEL,
) -> DataFrame:
    """Compute savings from avoided claims net of intervention costs, with monthly and annual projections.

    Every alert incurs an intervention cost, so savings can be negative for a model with many false positives.
    """
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    gross_saving = float(cost_model.saving_per_catch) * tp
    cost = float(cost_model.intervention_cost) * (tp + fp)
    # Scale the observed net saving per late order by the expected number of late orders per month.
    late_per_month = float(cost_model.monthly_orders * cost_model.monthly_late_share)
    monthly_saving = when(
        tp > 0, (gross_saving - cost) * late_per_month / (tp + fn)
    ).otherwise(0.0)
    metric_exprs = {
        "claims_avoided": float(cost_model.avoidable_share) * tp,
        "gross_saving": gross_saving,
        "intervention_cost": cost,
        "net_saving": gross_saving - cost,
        "missed_cost": float(cost_model.claim_cost) * fn,
        "detection_pct": percent(tp, tp + fn, otherwise=0.0),
        "alert_precision_pct": percent(tp, tp + fp, otherwise=0.0),
        "monthly_saving": monthly_saving,
        "annual_saving": 12 * monthly_saving,
    }
    return confusion_metrics(counts_df, group_cols, threshold).select(
        *group_cols, tp, fp, fn, *alias_columns(metric_exprs)
    )
