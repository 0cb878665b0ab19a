"""Tests for serving a newly trained champion model: publishing, reloading, verification and streaming quotes."""

from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from duecast.plans.serving import serve
from duecast.scoring import form
from duecast.sources.tables import Tables


@pytest.fixture(scope="module")
def arriving(odd, tmp_path_factory) -> Path:
    """Return the path to a copy of the `odd` dataset containing only the first half of the quote requests."""
    data_dir = tmp_path_factory.mktemp("arriving")
    shutil.copytree(
        odd.folder,
        data_dir,
        ignore=shutil.ignore_patterns("quote_requests.*"),
        dirs_exist_ok=True,
    )
    (data_dir / "quote_requests.parquet").mkdir()
    quotes = pq.read_table(f"{odd.folder}/quote_requests.parquet")
    pq.write_table(
        quotes[: len(quotes) // 2],
        data_dir / "quote_requests.parquet" / "first.parquet",
    )
    return data_dir


def test_serving_features_resolve_to_derived_value_raw_field_or_null(spark, odd):
    quote_df = Tables(spark, odd.folder)["quote_requests"].where("quote_id = -2")
    row = form.build_serving_features(
        quote_df, ["logistic_complexity", "total_items", "main_category", "bin_hora"]
    ).first()
    assert (
        row.logistic_complexity,
        row.total_items,
        row.main_category,
        row.bin_hora,
    ) == (2, 20, "home_confort", None)
