"""Tests for the pipeline stages from raw tables to a published champion model, using small learners for speed."""

from __future__ import annotations

import json
import shutil
from dataclasses import replace

import pytest

from duecast import cli
from duecast.models.learners import (
    GradientBoostingLearner,
    RandomForestLearner,
    LogisticLearner,
)

FOREST = RandomForestLearner(n_trees=10, max_depth=4)
BOOSTING = GradientBoostingLearner(n_trees=3, max_leaves=8)
LOGISTIC = LogisticLearner(max_iterations=10)


def test_cli_runs_query_by_name(spark, odd, tmp_path, capsys):
    cli.main(
        ["query", "split_summary", "--data", odd.folder, "--output", str(tmp_path)]
    )
    assert spark.read.parquet(f"{tmp_path}/split_summary.parquet").count() == 4
    assert "backtest" in capsys.readouterr().out


def test_stage_reports_unfinished_upstream_stage(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Stage splits has not finished"):
        cli.main(["train", "--workspace", str(tmp_path)])
