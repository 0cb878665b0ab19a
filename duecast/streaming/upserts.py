"""Merge-on-read upserts on plain Parquet, for streams that update existing rows."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from duecast.operators.frames import create_local_df
from duecast.sources.storage import ManagedFolder, exists, glob_paths, write_json

BATCH_ID_COLUMN = "batch_id"
_COMPLETE = "_COMPLETE"


@dataclass(frozen=True)
class UpsertTable:
    """A table with one current row per ``key``: the highest by ``precedence``, by default the one from the latest batch.

    Each batch writes only its changed rows to its own folder, so writes are idempotent and their cost does not grow
    with the table. Every ``snapshot_every`` folders are compacted into a snapshot, and the same number of snapshots
    into a larger one. Both write amplification and the number of folders merged on read therefore grow only
    logarithmically with the number of batches.

    Compacted folders are retained for active readers until the next compaction, then deleted if this instance created
    them. Folders from earlier runs are left to the storage's own retention policy.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...]
    precedence: tuple[str, ...] = (BATCH_ID_COLUMN,)
    snapshot_every: int = 64
    _created: list[ManagedFolder] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if self.snapshot_every < 2:
            raise ValueError("A snapshot merges at least two folders")

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, which must have at most one row per key."""
        self._write(
            changes_df.select(
                *self._columns, lit(batch_id).cast("bigint").alias(BATCH_ID_COLUMN)
            ),
            "changes",
            batch_id,
        )
        if (batch_id + 1) % self.snapshot_every == 0 and batch_id not in self._complete(
            "snapshots"
        ):
            self._expire()
            to_compact = [
                folder
                for last_id, folder in self._live().items()
                if last_id > batch_id - self._span(batch_id)
            ]
            self._write(self._merged(to_compact), "snapshots", batch_id)

    def read(self) -> DataFrame:
        """Return the current rows, ignoring uncommitted folders from in-progress or failed writes."""
        return self._merged(list(self._live().values())).select(*self._columns)

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _span(self, batch_id: int) -> int:
        """Return the number of batches covered by the snapshot that ends at ``batch_id``, inclusive."""
        span = self.snapshot_every
        while (batch_id + 1) % (span * self.snapshot_every) == 0:
            span *= self.snapshot_every
        return span

    def _live(self) -> dict[int, str]:
        """Return the committed folders not superseded by a snapshot, keyed by their last batch ID."""
        snapshot_ids = set(self._complete("snapshots"))
        live_folders = {}
        covered_from = float("inf")
        for last_id in sorted(
            snapshot_ids.union(self._complete("changes")), reverse=True
        ):
            if last_id < covered_from:
                live_folders[last_id] = self._folder(
                    "snapshots" if last_id in snapshot_ids else "changes", last_id
                )
                covered_from = (
                    last_id
                    + 1
                    - (self._span(last_id) if last_id in snapshot_ids else 1)
                )
        return live_folders

    def _expire(self) -> None:
        live_paths = set(self._live().values())
        for folder in [
            folder for folder in self._created if folder.path not in live_paths
        ]:
            folder.remove()
            self._created.remove(folder)

    def _merged(self, folders: list[str]) -> DataFrame:
        schema = f"{self.schema}, {BATCH_ID_COLUMN} bigint"
        df = (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else create_local_df(self.spark, [], schema)
        )
        if len(folders) <= 1:
            return df
        values = struct(*(name for name in df.columns if name not in self.key))
        deduplicated_df = df.groupBy(*self.key).agg(
            max_by(values, struct(*self.precedence)).alias("winner")
        )
        return deduplicated_df.select(*self.key, "winner.*")

    def _write(self, df: DataFrame, subdir: str, batch_id: int) -> None:
        folder = self._folder(subdir, batch_id)
        if not exists(self.spark, folder):
            self._created.append(ManagedFolder(self.spark, folder))
        df.write.parquet(folder, mode="overwrite")
        write_json(self.spark, f"{folder}/{_COMPLETE}", batch_id)

    def _complete(self, subdir: str) -> list[int]:
        return [
            int(path.split("/")[-2])
            for path in glob_paths(self.spark, f"{self.path}/{subdir}/*/{_COMPLETE}")
        ]

    def _folder(self, subdir: str, batch_id: int) -> str:
        return f"{self.path}/{subdir}/{batch_id:09d}"
