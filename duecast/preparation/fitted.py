"""The preprocessing pipeline as a single fitted object that can be saved and applied to new orders."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from duecast.operators.concurrency import run_concurrently
from duecast.operators.frames import require_columns
from duecast.preparation.categories import CategoryEncoding
from duecast.preparation.numbers import (
    NumberTransform,
    fit_imputation_and_clipping,
    fit_scaling,
)
from duecast.preparation.roles import ROLES, ColumnRoles
from duecast.sources.storage import read_json, write_json, write_table


@dataclass(frozen=True)
class FeaturePreprocessor:
    """Imputes, clips, encodes and scales the ``candidates`` using statistics from the train split only."""

    candidates: tuple[str, ...]
    numbers: Mapping[str, NumberTransform]
    categories: CategoryEncoding

    @classmethod
    def fit(
        cls, train_df: DataFrame, roles: ColumnRoles = ROLES
    ) -> FeaturePreprocessor:
        """Fit on materialised master table rows. The number of passes does not depend on the number of features."""

        def fit_numeric_transforms() -> dict[str, NumberTransform]:
            transforms = fit_imputation_and_clipping(
                train_df, roles.numeric + roles.ordinal, roles.clipped
            )
            return transforms | fit_scaling(
                train_df, {name: transforms[name] for name in roles.numeric}
            )

        numeric_transforms, encoding = run_concurrently(
            train_df.sparkSession,
            fit_numeric_transforms,
            lambda: CategoryEncoding.fit(train_df, roles.categorical),
        )
        identity_transforms = dict.fromkeys(
            roles.numeric_candidates(train_df), NumberTransform()
        )
        binary_transforms = dict.fromkeys(roles.binary, NumberTransform(fill=0.0))
        return cls(
            tuple(roles.candidates(train_df)),
            identity_transforms | binary_transforms | numeric_transforms,
            encoding,
        )

    def transform(self, master_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``passthrough_cols`` followed by every candidate feature as a preprocessed double."""
        require_columns(master_df, self.candidates)
        numeric_cols = {
            name: self.numbers[name].apply(name)
            for name in self.candidates
            if name in self.numbers
        }
        return (
            self.categories.transform(master_df)
            .withColumns(numeric_cols)
            .select(*passthrough_cols, *self.candidates)
        )

    def save(self, path: str) -> None:
        """Write the fitted parameters as JSON and the category weights as Parquet."""
        write_table(self.categories.weights, f"{path}/category_weights")
        params = {
            "candidates": self.candidates,
            "numbers": {
                name: asdict(transform) for name, transform in self.numbers.items()
            },
            "category_modes": self.categories.modes,
            "category_nulls": self.categories.n_missing,
        }
        write_json(
            self.categories.weights.sparkSession, f"{path}/transforms.json", params
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeaturePreprocessor:
        """Load a preprocessor written by ``save``."""
        params = read_json(spark, f"{path}/transforms.json")
        weights_df = spark.read.parquet(f"{path}/category_weights")
        return cls(
            tuple(params["candidates"]),
            {
                name: NumberTransform(**fields)
                for name, fields in params["numbers"].items()
            },
            CategoryEncoding(
                params["category_modes"], params["category_nulls"], weights_df
            ),
        )
