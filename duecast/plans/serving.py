"""Serve a published champion model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from duecast.models.bundle import Bundle
from duecast.plans.data_stages import MASTER, stored_master
from duecast.plans.model_stages import stored_bundle
from duecast.plans.workspace import Workspace
from duecast.scoring.live_check import Cohort
from duecast.sources.storage import read_json, write_json
from duecast.streaming.jobs import build_quote_decisions_job

LIVE_CHECK, SERVICE = "live_check", "service"


def serve(workspace: Workspace, stage: str, quotes: DataFrame) -> DataFrame:
    """Load the champion of a training, tuning or release stage, re-evaluate it, and score a stream of quotes.

    Returns all decisions so far, with the champion's threshold and its AUC on the uncensored cohort. Later calls
    process only newly arrived quotes, even if the champion has changed.
    """
    bundle = stored_bundle(workspace, stage)
    live_metrics = _run_live_check(workspace, stage, bundle)
    metric_cols = {
        "threshold": lit(bundle.threshold),
        "n_cohort": lit(live_metrics["n_cohort"]).cast("bigint"),
        "cohort_auc": lit(live_metrics["auc"]).cast("double"),
    }
    return (
        build_quote_decisions_job(quotes, bundle, f"{workspace.folder}/{SERVICE}")
        .catch_up()
        .withColumns(metric_cols)
    )


def _run_live_check(workspace: Workspace, stage: str, bundle: Bundle) -> dict:
    def write_report(stage_dir: str) -> None:
        report_df = Cohort.of(stored_master(workspace).rows).check_champion(bundle)
        write_json(
            workspace.spark, f"{stage_dir}/cohort.json", report_df.first().asDict()
        )

    workspace.run(LIVE_CHECK, write_report, [MASTER, stage])
    return read_json(workspace.spark, workspace.output(LIVE_CHECK, "cohort.json"))
