"""End-to-end jobs that read a data directory. Each runs the stages it needs in the workspace ``output_dir``.

Stages already completed in the workspace for the same tables and settings are reused. Without ``output_dir``,
a job runs all of its stages in scratch storage. Tuning defaults to the shortest possible search; pass
``n_trials=PRODUCTION_TRIALS`` for a release.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from duecast.config import DELIVERED_TS_COL, LABEL_COL
from duecast.features.incremental import PROVENANCE_COLUMNS, MasterStore
from duecast.functions.dates import moment
from duecast.functions.expressions import flag
from duecast.models.contest import COMPARISON_COLUMNS
from duecast.models.learners import STANDARD_LEARNERS, Learner
from duecast.operators.concurrency import run_concurrently
from duecast.orders.views import parse_dates
from duecast.plans.serving import serve
from duecast.selection.rules import SELECTION_RULES, SelectionRules
from duecast.sources.storage import resolve_output_folder
from duecast.sources.tables import Tables

# Delivery timestamps at which the second, third and fourth incremental loads of a replayed refresh start.
LOAD_STARTS = (datetime(2018, 6, 1), datetime(2018, 7, 1), datetime(2018, 8, 1))
# Master table columns that a later load can update, preceded by the two columns they mainly depend on.
_REFRESHED_COLUMNS = (
    "main_seller_id",
    LABEL_COL,
    "approval_ratio",
    "approval_bin",
    "approval_delay_flag",
    "seller_late_rate_hist",
    "seller_total_orders_hist",
    "seller_is_experienced",
    "risk_score",
)


def incremental_master_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_starts: Sequence[datetime] = LOAD_STARTS,
) -> DataFrame:
    """Load orders incrementally into ``refreshed_master`` by delivery time, skipping loads already applied.

    Returns each order's load number, the corrections later loads made to its seller history, and its final values.
    """
    tables = Tables(spark, data_dir)
    store = MasterStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/refreshed_master"
    )
    order_load_no = sum(
        (flag(col(DELIVERED_TS_COL) >= moment(start)) for start in load_starts), lit(0)
    )
    for load_no in range(len(load_starts) + 1):
        store.refresh(
            load_no,
            parse_dates(tables["shop_orders"]).where(order_load_no == load_no),
            tables,
        )
    return store.rows().select("order_id", *PROVENANCE_COLUMNS, *_REFRESHED_COLUMNS)
