"""Shared storage helpers for intermediate tables that survive executor loss, and for small JSON files."""

from __future__ import annotations

import json
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.RLock()
_scratch_roots: dict[str, str] = {}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. On a cluster it is an error, since other
    machines could not see such a folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            folder = spark.conf.get(CHECKPOINT_SETTING, None)
            if not folder and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
                )
            sc.setCheckpointDir(folder or _create_temp_folder(spark))
        return sc.getCheckpointDir()


def _create_temp_folder(spark: SparkSession) -> str:
    folder = f"file://{tempfile.mkdtemp(prefix='duecast-')}"
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage, inside a folder that this application creates and deletes on exit."""
    with _setup_lock:
        checkpoint_dir = get_checkpoint_folder(spark)
        if checkpoint_dir not in _scratch_roots:
            root = f"{checkpoint_dir}/scratch-{uuid4().hex}"
            fs, hadoop_path = _resolve_path(spark, root)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _scratch_roots[checkpoint_dir] = root
    return f"{_scratch_roots[checkpoint_dir]}/{label}-{uuid4().hex[:12]}"


class ManagedFolder:
    """A folder that is created by this run and is therefore safe for it to delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path, (self._filesystem, self._location) = path, _resolve_path(spark, path)
        if self._filesystem.exists(self._location):
            raise FileExistsError(path)
        self._filesystem.mkdirs(self._location)

    def remove(self) -> None:
        self._filesystem.delete(self._location, True)


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new folder on shared storage and delete it when the block exits."""
    folder = ManagedFolder(spark, new_scratch_path(spark, label))
    try:
        yield folder.path
    finally:
        folder.remove()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a scratch path if none is given."""
    return output_dir or new_scratch_path(spark, "output")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame as a reliable checkpoint, preserving its partitions and their row order."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def write_table(
    df: DataFrame, path: str, *partition_by: str, compression: str | None = None
) -> DataFrame:
    """Write a Parquet table, overwriting any existing one, and read it back."""
    df.write.parquet(
        path,
        mode="overwrite",
        partitionBy=list(partition_by) or None,
        compression=compression,
    )
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as scratch Parquet, so later scans can prune columns and joins get accurate size stats."""
    return write_table(df, new_scratch_path(df.sparkSession, label))


def materialize_bucketed(df: DataFrame, join_key: str, label: str) -> DataFrame:
    """Like ``materialize``, but bucketed and sorted by ``join_key``, so joins on it shuffle only the other side."""
    spark = df.sparkSession
    table_name = f"duecast_{uuid4().hex}"
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        df.repartition(n_buckets, join_key)
        .write.bucketBy(n_buckets, join_key)
        .sortBy(join_key)
    )
    writer.saveAsTable(
        table_name, format="parquet", path=new_scratch_path(spark, label)
    )
    try:
        return spark.table(table_name)
    finally:
        # The returned plan already holds the file location and bucket spec, so the catalog entry can be dropped.
        spark.sql(f"DROP TABLE {table_name}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def get_table_fingerprint(spark: SparkSession, path: str) -> list[int]:
    """Return a table's file count, size in bytes and modification time, as a cheap way to detect an overwrite."""
    fs, hadoop_path = _resolve_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return [
        summary.getFileCount(),
        summary.getLength(),
        fs.getFileStatus(hadoop_path).getModificationTime(),
    ]


def write_json(spark: SparkSession, path: str, data: Any) -> None:
    """Write ``data`` as a single JSON file. Any existing file stays intact until a rename replaces it."""
    content = json.dumps(data, indent=2).encode()
    parent, _, filename = path.rpartition("/")
    fs, temp_path = _resolve_path_without_checksums(
        spark, f"{parent or '.'}/.{filename}.{uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    _rename_with_overwrite(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by ``write_json``."""
    fs, hadoop_path = _resolve_path_without_checksums(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _rename_with_overwrite(
    spark: SparkSession, source_path: JavaObject, path: str
) -> None:
    fs, target_path = _resolve_path_without_checksums(spark, path)
    if not _is_local(fs):
        rename_option = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_option, 1)
        options[0] = rename_option.OVERWRITE
        file_context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
        file_context_cls.getFileContext(fs.getUri(), fs.getConf()).rename(
            source_path, target_path, options
        )
    elif not fs.rename(source_path, target_path):
        raise OSError(f"Could not replace {path}")


def _resolve_path_without_checksums(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Like ``_resolve_path``, but skip local checksum files, which cannot be renamed atomically with their data file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getRawFileSystem() if _is_local(fs) else fs, hadoop_path


def _is_local(fs: JavaObject) -> bool:
    return fs.getUri().getScheme() == "file"


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path``, so that any storage Spark can read is supported."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
