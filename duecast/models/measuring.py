"""Exact AUC of fitted models, collected to the driver for jobs whose control flow depends on it."""

from __future__ import annotations

from collections.abc import Hashable, Mapping
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from duecast.config import LABEL_COL
from duecast.evaluation.concordance import auc_by_group
from duecast.operators.frames import union_by_name

Key = TypeVar("Key", bound=Hashable)


def compute_aucs(scored_dfs: Mapping[Key, DataFrame]) -> dict[Key, float | None]:
    """Compute each DataFrame's AUC from its label and ``score`` in one aggregation; None if a class is missing."""
    if not scored_dfs:
        return {}
    combined_df = union_by_name(
        df.select(LABEL_COL, "score", lit(i).alias("case_no"))
        for i, df in enumerate(scored_dfs.values())
    )
    aucs = compute_aucs_by(combined_df, "case_no")
    return {key: aucs.get(i) for i, key in enumerate(scored_dfs)}


def compute_aucs_by(
    scored_df: DataFrame, group_col: str
) -> dict[Hashable, float | None]:
    """Compute the AUC for each value of a low-cardinality column, such as a fold or boosting round."""
    return dict(auc_by_group(scored_df, [group_col]).select(group_col, "auc").collect())


def gap(auc_train: float | None, auc_val: float | None) -> float | None:
    """Return training AUC minus validation AUC, or None if either is undefined."""
    return None if auc_train is None or auc_val is None else auc_train - auc_val


def argmax_key(values: Mapping[Key, float | None]) -> Key | None:
    """Return the key with the highest value (the first on a tie), or None if no value is defined."""
    return max(
        (key for key, value in values.items() if value is not None),
        key=values.get,
        default=None,
    )
