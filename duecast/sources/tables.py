"""Catalog of the input tables in a data folder."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from duecast.sources.schemas import SCHEMAS
from duecast.sources.storage import get_table_fingerprint

BYTES_PER_BATCH = 2**39


@dataclass(frozen=True)
class Tables:
    """Reads ``NAME.parquet`` (a file or a folder) under ``folder`` by table name, e.g. ``tables["sellers"]``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def footprints(self, names: Iterable[str]) -> dict[str, list[int]]:
        """Return a fingerprint per table path, which changes when the table is overwritten or appended to."""
        return {
            self.path(name): get_table_fingerprint(self.spark, self.path(name))
            for name in names
        }

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that processes each file once. A large backlog is split into micro-batches."""
        rate_limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": BYTES_PER_BATCH}
        )
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(**rate_limit)
        # The file source rejects a path to a single file, but accepts a glob that matches only that file.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")
