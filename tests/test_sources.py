"""Tests for CSV exports, the database extract and shared storage."""

from __future__ import annotations

import shutil
from datetime import datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from duecast.operators.concurrency import map_concurrently
from duecast.operators.frames import create_local_df
from duecast.session import temporary_defaults
from duecast.sources.csv_files import read_csv, read_large_csv, write_csv
from duecast.sources.raw_files import profile_columns, load_raw_files
from duecast.sources.schemas import MARKETPLACE_SCHEMAS
from duecast.sources.storage import (
    CHECKPOINT_SETTING,
    get_checkpoint_folder,
    read_json,
    new_scratch_path,
    write_json,
)
from duecast.sources.tables import Tables
from tests.comparing import assert_same_table

# Synthetic strings that a misconfigured CSV dialect would corrupt.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " padded ",
    "00123",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\rhere",
    "crlf\r\nhere",
    "\ttab",
    "# comment",
    "NULL",
    "ação 📦",
    "nul\0char",
    "long " * 6000,
]


@pytest.fixture(scope="module")
def exports(spark, odd, tmp_path_factory) -> str:
    export_dir = tmp_path_factory.mktemp("exports")
    catalog = Tables(spark, odd.folder)
    map_concurrently(
        spark,
        lambda name: write_csv(catalog[name], f"{export_dir}/{name}.csv"),
        MARKETPLACE_SCHEMAS,
    )
    return str(export_dir)


@pytest.mark.parametrize("multi_line", [True, False])
def test_csv_round_trip_preserves_values(spark, tmp_path, multi_line):
    texts = [
        text
        for text in EDGE_CASE_STRINGS
        if multi_line or not set(text or "") & set("\r\n")
    ]
    rows = [
        (i, text, i / 7, datetime(2017, 10, 15, 0, 30, 0, i))
        for i, text in enumerate(texts)
    ]
    rows += [(-1, "nan", float("nan"), None), (-2, "none", None, None)]
    df = create_local_df(
        spark, rows, "id bigint, text string, number double, moment timestamp_ntz"
    )
    write_csv(df, f"{tmp_path}/rows.csv")
    assert_same_table(read_large_csv(spark, f"{tmp_path}/rows.csv", df.schema), df)
    assert_same_table(
        read_csv(spark, f"{tmp_path}/rows.csv", df.schema, multi_line), df
    )


def test_multiline_csv_file_leaves_other_files_splittable(spark, tmp_path):
    (tmp_path / "with break.csv").write_text('id,text\n-1,"two\nlines"\n')
    (tmp_path / "plain.csv").write_text(
        "id,text\n" + "".join(f"{i},text\n" for i in range(2000))
    )
    with temporary_defaults(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = read_large_csv(spark, str(tmp_path), "id int, text string")
        assert sorted(df.collect()) == [
            (-1, "two\nlines"),
            *((i, "text") for i in range(2000)),
        ]
        assert df.selectExpr("spark_partition_id()").distinct().count() > 4


def test_write_json_overwrites_on_non_local_file_system(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.documents.link./all", tmp_path.as_uri()
    )
    for version in (1, 2):
        write_json(spark, "viewfs://documents/all/summary.json", {"version": version})
    assert read_json(spark, "viewfs://documents/all/summary.json") == {"version": 2}


def test_load_overwrites_each_table_with_its_export(spark, odd, exports, tmp_path):
    target_catalog = Tables(spark, str(tmp_path))
    source_catalog = Tables(spark, odd.folder)
    source_catalog["sellers"].write.parquet(target_catalog.path("sellers"))
    profile_df = load_raw_files(spark, exports, str(tmp_path))
    for name in MARKETPLACE_SCHEMAS:
        assert_same_table(target_catalog[name], source_catalog[name])
    row_counts = {row.table_name: row.n_rows for row in profile_df.collect()}
    assert row_counts == {
        name: source_catalog[name].count() for name in MARKETPLACE_SCHEMAS
    }


def test_load_writes_no_tables_when_export_is_malformed(spark, exports, tmp_path):
    shutil.copytree(exports, tmp_path / "exports")
    malformed_csv = "seller_id,seller_zip_code_prefix,seller_city,seller_state\nnot a number,01000,made-up town,SP\n"
    (tmp_path / "exports" / "sellers.csv" / "broken.csv").write_text(malformed_csv)
    with pytest.raises(Py4JJavaError, match="broken.csv"):
        load_raw_files(spark, f"{tmp_path}/exports", f"{tmp_path}/tables")
    assert not (tmp_path / "tables").exists()


def test_load_fails_on_missing_export(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="sellers.csv"):
        load_raw_files(spark, str(tmp_path), f"{tmp_path}/tables")
    assert not (tmp_path / "tables").exists()


@pytest.mark.parametrize(
    "content", ["id\n1\n", "id,price\n1,2\n", "id,amount\n1,two\n"]
)
def test_read_csv_fails_on_missing_column_or_malformed_value(spark, tmp_path, content):
    (tmp_path / "rows.csv").write_text(content)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_csv(spark, f"{tmp_path}/rows.csv", "id bigint, amount double").collect()


def test_profile_distinguishes_null_from_empty_string(spark):
    df = create_local_df(
        spark,
        [("é📦", 1), ("", 1), (None, None), ("é📦", 2)],
        "text string, number int",
    )
    assert sorted(profile_columns({"filled": df, "empty": df.limit(0)}).collect()) == [
        ("empty", "number", 0, 0, 0, None),
        ("empty", "text", 0, 0, 0, 0),
        ("filled", "number", 4, 1, 2, None),
        ("filled", "text", 4, 1, 2, 4),
    ]


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in new_scratch_path(spark, "test")


def test_checkpoint_dir_is_required_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(SimpleNamespace(sparkContext=mock_context, conf={}))
