"""Legacy linear and tree models stored in the ``model_bundles`` table. They take raw features without preprocessing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    inline_outer,
    lit,
    struct,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from duecast.functions.expressions import double_array, sigmoid
from duecast.models.trees import Node, TreeEnsemble, is_number
from duecast.operators.frames import paginate, create_local_df, union_by_name
from duecast.sources.storage import write_table

MODELS_PER_PASS = 32


class LinearTerm(NamedTuple):
    """One feature of a linear model, with its weight and the scaling parameters used in training."""

    feature: str
    center: float
    spread: float
    weight: float


@dataclass(frozen=True)
class SavedModel:
    """A validated model, linear if it has no ``trees``. A probability of at least ``threshold`` triggers an alert."""

    version: str
    threshold: float
    intercept: float
    terms: tuple[LinearTerm, ...] = ()
    trees: TreeEnsemble | None = None

    @classmethod
    def from_row(cls, row: Row) -> SavedModel:
        """Parse a model row. Raises ValueError if it is malformed, as it would otherwise silently give wrong scores."""
        common_args = row.bundle_version, row.threshold, row.intercept
        try:
            if not (is_number(row.threshold) and is_number(row.intercept)):
                raise ValueError("its threshold or intercept is missing")
            if row.model_kind == "linear":
                return cls(*common_args, terms=_parse_terms(row.terms))
            if row.model_kind == "trees":
                return cls(*common_args, trees=_parse_trees(row.nodes, row.intercept))
            raise ValueError(f"its kind {row.model_kind!r} is unknown")
        except ValueError as exc:
            raise ValueError(
                f"Saved model {row.bundle_version} is malformed: {exc}"
            ) from None

    @property
    def features(self) -> tuple[str, ...]:
        """Names of the model's input columns."""
        return (
            self.trees.features
            if self.trees
            else tuple(term.feature for term in self.terms)
        )

    def margin(self, df: DataFrame) -> Column:
        """Return the log-odds column. Null or missing features are ignored by linear models and read as 0 by trees."""
        if self.trees is not None:
            return self.trees.margin(self.tree_inputs(df))
        numeric_cols = _numeric_columns(df)
        contributions = [
            zeroifnull(weight * (col(feature) - center) / scale)
            for feature, center, scale, weight in self.terms
            if feature in numeric_cols
        ]
        return sum(contributions, lit(self.intercept))

    def probability(self, df: DataFrame) -> Column:
        """Return a column with the predicted probability of late delivery."""
        return sigmoid(self.margin(df))

    def score(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``passthrough_cols`` with each row's ``probability`` and ``is_alert``."""
        scored_df = df.select(
            *passthrough_cols, self.probability(df).alias("probability")
        )
        return scored_df.withColumn("is_alert", col("probability") >= self.threshold)

    def tree_inputs(self, df: DataFrame) -> Column:
        """Build the input feature array for the tree ensemble."""
        numeric_cols = _numeric_columns(df)
        return double_array(
            zeroifnull(name) if name in numeric_cols else lit(0)
            for name in self.trees.features
        )


def paginate_saved_models(
    bundles_df: DataFrame, page_size: int = MODELS_PER_PASS
) -> Iterator[list[SavedModel]]:
    """Iterate over all saved models in version order, in pages sized for a single scoring pass over the orders."""
    return (
        [SavedModel.from_row(row) for row in page]
        for page in paginate(bundles_df, "bundle_version", page_size)
    )


def load_saved_model(bundles_df: DataFrame, version: str) -> SavedModel:
    """Load the model with the given version. Raises LookupError if it does not exist."""
    if (row := bundles_df.where(col("bundle_version") == version).first()) is None:
        raise LookupError(f"There is no saved model {version}")
    return SavedModel.from_row(row)


def get_required_features(
    bundles_df: DataFrame, candidate_cols: Sequence[str]
) -> list[str]:
    """Return the ``candidate_cols`` that are used by at least one saved model."""
    feature_names_df = bundles_df.select(
        explode(concat("terms.feature", "nodes.feature")).alias("name")
    )
    return [
        row.name
        for row in feature_names_df.where(col("name").isin(*candidate_cols))
        .distinct()
        .collect()
    ]


def write_scores(
    model_pages: Iterable[Sequence[SavedModel]],
    df: DataFrame,
    path: str,
    *passthrough_cols: str,
) -> DataFrame:
    """Write the ``score_with_models`` output for any number of models to one table, scanning ``df`` once per page."""
    model_pages = iter(model_pages)
    schema = write_table(
        score_with_models(next(model_pages, []), df, *passthrough_cols), path
    ).schema
    for models in model_pages:
        score_with_models(models, df, *passthrough_cols).write.parquet(
            path, mode="append"
        )
    return df.sparkSession.read.schema(schema).parquet(path)


def score_with_models(
    models: Sequence[SavedModel], df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Compute ``probability`` and ``is_alert`` per ``bundle_version`` and input row in a single scan."""
    if not models:
        schema = "bundle_version string, probability double, is_alert boolean"
        empty_df = union_by_name(
            [df.limit(0), create_local_df(df.sparkSession, [], schema)]
        )
        return empty_df.select(
            "bundle_version", *passthrough_cols, "probability", "is_alert"
        )
    predictions = [
        struct(
            lit(model.version).alias("bundle_version"),
            lit(model.threshold).alias("threshold"),
            model.probability(df).alias("probability"),
        )
        for model in models
    ]
    return (
        df.select(*passthrough_cols, array(*predictions).alias("verdicts"))
        .select(*passthrough_cols, inline_outer("verdicts"))
        .select(
            "bundle_version",
            *passthrough_cols,
            "probability",
            (col("probability") >= col("threshold")).alias("is_alert"),
        )
    )


def _numeric_columns(df: DataFrame) -> set[str]:
    return {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }


def _parse_terms(rows: Sequence[Row | None]) -> tuple[LinearTerm, ...]:
    for row in rows:
        if (
            row is None
            or not all(map(is_number, (row.center, row.spread, row.weight)))
            or row.spread == 0
        ):
            raise ValueError(f"the term {row} lacks a number or has no spread")
    # Sort the terms so that floating-point rounding in their sum does not depend on the input order.
    return tuple(
        sorted(LinearTerm(**row.asDict()) for row in rows if row.feature is not None)
    )


def _parse_trees(rows: Sequence[Row | None], intercept: float) -> TreeEnsemble:
    if None in rows:
        raise ValueError("a node is null")
    nodes = [Node(**row.asDict()) for row in rows]
    return TreeEnsemble.from_nodes(
        nodes, sorted({node.feature for node in nodes} - {None}), intercept
    )
