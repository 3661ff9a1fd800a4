"""Tests for namespaces and in-place table updates."""

from __future__ import annotations

from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from lapwright.operators.rows import create_literal_df
from lapwright.schemas import BIGINT, RAW_LAPS, STRING, columns
from lapwright.session import (
    materialize,
    release,
    run_concurrently,
    get_shared_dir,
    work_scope,
)
from lapwright.sources.folder import conform_to_schema
from lapwright.sources.namespace import Namespace, WriteResult
from lapwright.sources.updates import BatchTable, MergeTable
from tests.builders import at
from tests.compare import sorted_tuples
from tests.faults import Stopped, stopping_at

COUNTS = columns(key=BIGINT, total=BIGINT)


def reopen_namespace(namespace):
    """Open the same location under a new name to simulate a new process without a metastore."""
    return Namespace(
        namespace.spark,
        f"{namespace.name}_again",
        namespace.location,
        namespace.table_format,
    )


def counts_table(namespace, partition_width=10):
    namespace.sessions_per_part = partition_width
    return MergeTable(namespace, "counts", COUNTS, key="key")


def add(table, spark, rows, change_id):
    batch_df = create_literal_df(spark, rows, COUNTS)
    table.merge(
        table.parts_of(batch_df),
        lambda existing_df: existing_df.unionByName(batch_df)
        .groupBy("key")
        .agg(F.sum("total").alias("total")),
        change_id,
    )


def test_scratch_namespace_is_created_in_shared_dir(spark, namespace):
    assert urlparse(namespace.location).path.startswith(
        urlparse(get_shared_dir(spark)).path
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_replace_overwrites_rows_and_schema(spark, tmp_path, table_format):
    namespace = Namespace(
        spark,
        f"spark_catalog.as_{table_format}",
        str(tmp_path / "it's here"),
        table_format,
    )
    namespace.replace("things", create_literal_df(spark, [(1, 2), (3, 4)], COUNTS))
    assert namespace.replace(
        "things", create_literal_df(spark, [["a"]], columns(name=STRING))
    ) == WriteResult("things", 1, 1)
    assert namespace.table("things").toArrow().to_pylist() == [{"name": "a"}]
    assert list((tmp_path / "it's here" / "things").glob(f"*.{table_format}"))


def test_reopening_namespace_preserves_tables(spark, namespace):
    namespace.replace("plain", spark.range(9))
    namespace.replace(
        "parted", create_literal_df(spark, [(1, 2), (3, 4)], COUNTS), ["total"]
    )
    for reopened in (Namespace(spark, namespace.name), reopen_namespace(namespace)):
        assert reopened.preview("plain").count() == 5
        assert sorted_tuples(reopened.table("parted")) == [(1, 2), (3, 4)]


def test_partially_written_table_raises_and_missing_table_is_empty(spark, namespace):
    with pytest.raises(Exception, match="disk full"):
        namespace.replace(
            "broken",
            spark.range(3).select(raise_error("disk full").cast("int").alias("key")),
        )
    with pytest.raises(AnalysisException):
        namespace.table_or_empty("broken", COUNTS)
    assert namespace.table_or_empty("never_written", COUNTS).isEmpty()


def test_batch_append_is_idempotent(spark, namespace):
    for batch_id, target_namespace in [
        (0, namespace),
        (1, namespace),
        (1, reopen_namespace(namespace)),
    ]:
        table = BatchTable(target_namespace, "log", COUNTS)
        table.append(create_literal_df(spark, [(batch_id, 1)], COUNTS), batch_id)
    assert sorted_tuples(table.read()) == [(0, 1), (1, 1)]


def test_merge_rewrites_only_affected_partitions(spark, namespace):
    table = counts_table(namespace)
    add(table, spark, [(key, 1) for key in [None, *range(60)]], 0)
    table_dir = Path(urlparse(namespace.path("counts")).path)
    files_before = set(table_dir.rglob("*.parquet"))
    add(table, spark, [(None, 1)], 1)
    assert len({path.parent for path in files_before}) == 6
    assert (
        len({path.parent for path in files_before ^ set(table_dir.rglob("*.parquet"))})
        == 1
    )
    assert sorted_tuples(table.read()) == [*((key, 1) for key in range(60)), (None, 2)]


@pytest.mark.parametrize(
    ("key", "keyless"), [("id", []), ("nullif(id, 20)", [(None,)])]
)
def test_finds_partitions_for_nullable_and_non_nullable_keys(
    spark, namespace, key, keyless
):
    df = spark.range(15, 25).selectExpr(f"{key} AS key")
    null_key_rows = []
    partitions = counts_table(namespace).parts_of(
        df,
        ["key"],
        lambda null_key_df: null_key_rows.extend(sorted_tuples(null_key_df)),
    )
    assert (sorted(partitions), null_key_rows) == (["range_1", "range_2"], keyless)


def test_merge_table_rejects_unpartitioned_table(spark, namespace):
    namespace.replace("counts", create_literal_df(spark, [(1, 2)], COUNTS))
    with pytest.raises(ValueError, match="not partitioned"):
        counts_table(namespace)


def test_partition_width_is_fixed_at_table_creation(spark, namespace):
    add(counts_table(namespace, 3), spark, [(7, 1)], 0)
    table = counts_table(reopen_namespace(namespace), 50)
    add(table, spark, [(7, 1)], 1)
    assert sorted_tuples(table.read()) == [(7, 2)]


def test_synchronize_rewrites_or_clears_only_changed_partitions(spark, namespace):
    table = counts_table(namespace)
    table.synchronize(create_literal_df(spark, [(1, 1), (11, 1), (21, 1)], COUNTS))
    files_before = set(table.read().inputFiles())
    table.synchronize(create_literal_df(spark, [(1, 1), (11, 2)], COUNTS))
    assert sorted_tuples(table.read()) == [(1, 1), (11, 2)]
    assert len(files_before & set(table.read().inputFiles())) == 1


def test_cleanup_deletes_only_unretained_temp_files(spark, namespace):
    def files_exist(df):
        return all(Path(urlparse(uri).path).exists() for uri in df.inputFiles())

    with work_scope():
        with work_scope() as retain:
            temp_df = materialize(spark.range(1))
            retained_df = retain(materialize(spark.range(2)))
        assert (files_exist(temp_df), files_exist(retained_df)) == (False, True)
    table = namespace.store("plain", spark.range(3))
    release(table)
    assert (files_exist(retained_df), files_exist(table)) == (False, True)


def test_partitioned_materialize_preserves_rows_and_restores_config(spark):
    conf_keys = [
        "spark.sql.maxConcurrentOutputFileWriters",
        "spark.sql.optimizer.plannedWrite.enabled",
    ]
    original_values = [spark.conf.get(key) for key in conf_keys]
    df = spark.range(30).withColumn("odd", when(col("id") > 0, col("id") % 2 == 1))
    with work_scope():
        for materialized_df in run_concurrently(
            spark, [partial(materialize, df, split_by="odd")] * 4
        ):
            assert sorted_tuples(materialized_df) == sorted_tuples(df)
    with pytest.raises(AnalysisException):
        materialize(df, split_by="absent")
    assert [spark.conf.get(key) for key in conf_keys] == original_values


def test_adopt_falls_back_to_copy_when_files_cannot_be_moved(spark, namespace):
    df = create_literal_df(
        spark, [(1, "a"), (2, "b")], columns(key=BIGINT, side=STRING)
    )
    partitioned_df = namespace.store("parted", df, ["side"])
    namespace.adopt("adopted", partitioned_df, "side", "a")
    assert (
        sorted_tuples(namespace.table("adopted")),
        sorted_tuples(partitioned_df),
    ) == ([(1,)], sorted_tuples(df))
    with work_scope():
        reopen_namespace(namespace).adopt(
            "adopted", materialize(df, split_by="side"), "side", "b"
        )
    assert sorted_tuples(reopen_namespace(namespace).table("adopted")) == [(2,)]


@pytest.mark.parametrize("moment", ["before", "midway", "after"])
def test_merge_retried_after_crash_is_applied_exactly_once(spark, namespace, moment):
    table = counts_table(namespace, 5)
    rows = [(key, 1) for key in range(20)]
    add(table, spark, rows, 0)
    with stopping_at("counts", moment), pytest.raises(Stopped):
        add(table, spark, rows, 1)
    table = counts_table(reopen_namespace(namespace))
    add(table, spark, rows, 1)
    assert sorted_tuples(table.read()) == [(key, 2) for key in range(20)]


def test_conforms_ingested_rows_to_raw_schema(spark):
    string_schema = columns(lap_number=STRING, started_at=STRING, tyre=STRING)
    ingested_df = create_literal_df(
        spark, [("7", "2024-08-14T12:00:30", "soft")], string_schema
    )
    (row,) = conform_to_schema(ingested_df, RAW_LAPS).toArrow().to_pylist()
    assert row == {
        **dict.fromkeys(RAW_LAPS.names),
        "lap_number": 7,
        "started_at": at(30),
    }
