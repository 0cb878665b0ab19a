"""Incremental refresh of a persisted master table from loads of newly delivered orders.

Seller history is ordered by purchase time, so a late-arriving order can change the history of existing rows. Only
rows purchased at or after the load's earliest purchase can be affected, and only those are shuffled; older rows are
aggregated to one total per seller. The three baselines also change with every load, but applying them is only a
projection while writing the next version.
"""

from __future__ import annotations

from dataclasses import asdict
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from duecast.config import PURCHASE_TS_COL
from duecast.features.history import with_purchase_history
from duecast.features.master import Baselines, MasterTable, derived_feature_exprs
from duecast.features.rules import DEFAULT_FEATURE_CONFIG, FeatureConfig
from duecast.functions.dates import moment
from duecast.functions.expressions import flag
from duecast.operators.concurrency import run_concurrently
from duecast.operators.frames import union_by_name
from duecast.orders.outcomes import label_closed_orders, outcome_counts
from duecast.orders.views import build_order_table
from duecast.sources.storage import (
    ManagedFolder,
    exists,
    read_json,
    scratch_folder,
    write_json,
    write_table,
)
from duecast.sources.tables import Tables

# Stored alongside the master columns: the load that inserted the row, its seller late rate right after that load, and
# the number of later loads that updated its seller history.
PROVENANCE_COLUMNS = ("load_no", "first_late_rate_hist", "n_corrections")
# Number of versions to retain among those written by one run, so that readers of the previous version do not fail.
RETAINED_VERSIONS = 2
# Every load rewrites the full table, so use a codec with a high compression ratio.
COMPRESSION = "zstd"


class MasterStore:
    """Versioned storage for the master table, with a JSON state file that records the current version and its loads.

    A version is fully written before the state file is atomically replaced, so an interrupted load is either fully
    committed or not applied. Refreshes are idempotent: committed loads are skipped. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: FeatureConfig = DEFAULT_FEATURE_CONFIG,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.rules = rules
        self._own_versions: list[ManagedFolder] = []

    def loads(self) -> list[int]:
        """Return the numbers of the loads applied so far, in order."""
        return self._state()["loads"] if exists(self.spark, self._state_path) else []

    def rows(self) -> DataFrame:
        """Return the current master rows with ``PROVENANCE_COLUMNS`` appended."""
        return self._current().drop("past_late")

    def master(self) -> MasterTable:
        """Return the current master table, equivalent to running ``build_master`` on all orders loaded so far."""
        return MasterTable(
            self.rows().drop(*PROVENANCE_COLUMNS),
            Baselines(**self._state()["baselines"]),
        )

    def refresh(self, load_no: int, orders: DataFrame, tables: Tables) -> None:
        """Insert the closed orders from a batch of ``shop_orders`` rows and update the existing rows they affect.

        The other source tables are read from ``tables``. Incoming orders that are already stored are ignored.
        """
        if load_no in (applied_loads := self.loads()):
            return
        with scratch_folder(self.spark, "load") as scratch_dir:
            new_orders = label_closed_orders(
                build_order_table(tables, only=orders.distinct())
            )
            if applied_loads:
                new_orders = new_orders.join(
                    self._current().select("order_id"), "order_id", "left_anti"
                )
            new_orders = write_table(
                new_orders, f"{scratch_dir}/arriving", compression=COMPRESSION
            )
            state = (
                self._state()
                if applied_loads and new_orders.isEmpty()
                else self._write_version(new_orders, load_no)
            )
        write_json(
            self.spark, self._state_path, state | {"loads": [*applied_loads, load_no]}
        )
        while len(self._own_versions) > RETAINED_VERSIONS:
            self._own_versions.pop(0).remove()

    def _write_version(self, new_orders: DataFrame, load_no: int) -> dict[str, Any]:
        existing_rows = new_orders.limit(0)
        if self.loads():
            previous_counts = col("seller_total_orders_hist").alias(
                "known_orders"
            ), col("past_late").alias("known_late")
            existing_rows = self._current().select(
                *new_orders.columns, *PROVENANCE_COLUMNS, *previous_counts
            )
        null_column_types = {
            "first_late_rate_hist": "double",
            "known_orders": "bigint",
            "known_late": "bigint",
        }
        new_rows = new_orders.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in null_column_types.items()}
        )
        all_orders = union_by_name(
            [
                existing_rows,
                new_rows.withColumns(
                    {"load_no": lit(load_no), "n_corrections": lit(0)}
                ),
            ]
        )
        baselines, orders_with_history = run_concurrently(
            self.spark,
            lambda: Baselines.fit(all_orders, self.rules),
            lambda: _with_seller_history(all_orders, new_orders),
        )

        feature_exprs = derived_feature_exprs(baselines, self.rules)
        provenance_exprs = {
            "first_late_rate_hist": coalesce(
                "first_late_rate_hist", "seller_late_rate_hist"
            ),
            "n_corrections": col("n_corrections")
            + flag(col("past_orders") != col("known_orders")),
        }
        master_df = orders_with_history.withColumns(feature_exprs).withColumns(
            provenance_exprs
        )
        relative_path = f"versions/load-{load_no}-{uuid4().hex[:12]}"
        version_folder = ManagedFolder(self.spark, f"{self.folder}/{relative_path}")
        columns = (
            *new_orders.columns,
            *feature_exprs,
            *PROVENANCE_COLUMNS,
            "past_late",
        )
        write_table(
            master_df.select(*columns),
            f"{version_folder.path}/rows",
            compression=COMPRESSION,
        )
        self._own_versions.append(version_folder)
        return {"rows": f"{relative_path}/rows", "baselines": asdict(baselines)}

    @property
    def _state_path(self) -> str:
        return f"{self.folder}/current.json"

    def _state(self) -> dict[str, Any]:
        return read_json(self.spark, self._state_path)

    def _current(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{self._state()['rows']}")


def _with_seller_history(all_orders: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Add ``past_orders`` and ``past_late``, recomputing them only from the earliest purchase in ``new_orders`` onwards."""
    cutoff_ts = new_orders.agg(F.min(PURCHASE_TS_COL)).first()[0]
    is_unaffected = col(PURCHASE_TS_COL) < moment(cutoff_ts) if cutoff_ts else lit(True)
    previous_counts = {
        "past_orders": col("known_orders"),
        "past_late": col("known_late"),
    }
    unaffected_rows = all_orders.where(is_unaffected).withColumns(previous_counts)
    seller_totals = unaffected_rows.groupBy("main_seller_id").agg(*outcome_counts())
    recomputed_rows = with_purchase_history(all_orders.where(~is_unaffected))
    cumulative_counts = {
        "past_orders": col("past_orders") + zeroifnull("n_orders"),
        "past_late": col("past_late") + zeroifnull("n_late"),
    }
    return unaffected_rows.union(
        recomputed_rows.join(seller_totals, "main_seller_id", "left")
        .withColumns(cumulative_counts)
        .select(unaffected_rows.columns)
    )
