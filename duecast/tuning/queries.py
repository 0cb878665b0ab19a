"""Hyperparameter searches and reports on past searches, run against a data directory.

Searches default to the shortest possible run. Pass ``n_trials=PRODUCTION_TRIALS`` for a release. When rerun with the
same ``output_dir``, a search skips the trials it has already completed.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from duecast.operators.concurrency import map_concurrently
from duecast.operators.frames import union_by_name
from duecast.plans.groundwork import TrainingContext
from duecast.sources.csv_files import write_report
from duecast.sources.storage import resolve_output_folder
from duecast.sources.tables import Tables
from duecast.tuning import lessons


def trial_setting_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which hyperparameter ranges outperformed their study's mean, to guide the next search space."""
    return lessons.compute_hyperparameter_effects(Tables(spark, data_dir)["trial_log"])


def trial_budget_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the regret and time saved had past studies run fewer trials, to guide the next trial budget."""
    return lessons.compute_budget_curve(Tables(spark, data_dir)["trial_log"])
