from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from courselake.storage.audit import AUDIT_TABLE, append_audit
from courselake.storage.compaction import compact_tables
from courselake.storage.scratch import (
    materialize,
    release,
    get_checkpoint_dir,
    temporary,
)
from courselake.storage.warehouse import Warehouse
from tests.support import make_df, collect_sorted


def make_numbers_df(spark, *values):
    return make_df(spark, "n long", [(value,) for value in values])


def test_transaction_commits_atomically(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace("layer.a", make_numbers_df(spark, 1))
        transaction.replace("layer.b", transaction.read("layer.a"))
        assert warehouse.snapshot().names() == []
    assert collect_sorted(Warehouse(spark, warehouse.root).read("layer.b")) == [(1,)]


def test_failed_transaction_rolls_back(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace("layer.a", make_numbers_df(spark, 1))
    with pytest.raises(ZeroDivisionError), warehouse.transaction() as transaction:
        transaction.replace("layer.a", make_numbers_df(spark, 2))
        uncommitted_paths = transaction.paths("layer.a")
        raise ZeroDivisionError
    assert collect_sorted(warehouse.read("layer.a")) == [(1,)]
    assert warehouse.retired_paths() == uncommitted_paths


def test_second_concurrent_commit_is_rejected(warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction() as slow_transaction:
        slow_transaction.marks["writer"] = "slow"
        with warehouse.transaction() as quick_transaction:
            quick_transaction.marks["writer"] = "quick"
    assert warehouse.snapshot().marks == {"writer": "quick"}


def test_snapshot_reflects_latest_commit(warehouse):
    for i in range(20):
        with warehouse.transaction() as transaction:
            transaction.marks["number"] = i
        assert warehouse.snapshot().marks["number"] == i


def test_append_enforces_table_schema(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace("layer.a", make_numbers_df(spark, 1))
        transaction.ensure({"layer.a": StructType.fromDDL("other string")})
        transaction.add_columns("layer.a", StructType.fromDDL("note string"))
        transaction.append(
            "layer.a", make_df(spark, "note string, n int, extra int", [("x", 2, 0)])
        )
        with pytest.raises(ValueError, match="note"):
            transaction.append("layer.a", make_numbers_df(spark, 3))
        with pytest.raises(ValueError, match="Not a table name"):
            transaction.replace("../elsewhere", make_numbers_df(spark, 3))
    compact_tables(warehouse)
    assert collect_sorted(warehouse.read("layer.a")) == [(1, None), (2, "x")]
    assert len(warehouse.snapshot().paths("layer.a")) == 1


def test_compaction_merges_only_small_files_and_is_idempotent(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace("layer.a", spark.range(0, 5000, 1, 1).toDF("n"))
        (large_file,) = transaction.data_files("layer.a")
        for _ in range(4):
            transaction.append("layer.a", make_numbers_df(spark, 7).coalesce(1))
    rows = collect_sorted(warehouse.read("layer.a"))

    (result,) = compact_tables(warehouse, file_bytes=10_000)
    after_compaction = warehouse.snapshot()
    compact_tables(warehouse, file_bytes=10_000)

    assert (result.files_before, result.files_after) == (5, 2)
    assert (
        large_file in after_compaction.data_files("layer.a")
        and collect_sorted(warehouse.read("layer.a")) == rows
    )
    assert warehouse.snapshot().to_json() == after_compaction.to_json()


def test_catalog_exposes_each_commit_to_other_sessions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's a, b"), in_catalog=True)
    reader = spark.newSession()
    with warehouse.transaction() as transaction:
        transaction.ensure({"named.a": StructType.fromDDL("n long")})
    assert (
        reader.table("named.a").dtypes == [("n", "bigint")]
        and reader.table("named.a").isEmpty()
    )

    with warehouse.transaction() as transaction:
        transaction.append_where(
            "named.a", make_numbers_df(spark, 1, 2), F.col("n") == 1
        )
    assert collect_sorted(reader.sql("SELECT * FROM named.a")) == [(1,)]
    with warehouse.transaction() as transaction:
        transaction.add_columns("named.a", StructType.fromDDL("note string"))
        transaction.append("named.a", make_df(spark, "n long, note string", [(3, "x")]))
        assert collect_sorted(reader.sql("SELECT * FROM named.a")) == [(1,)]
    assert collect_sorted(reader.sql("SELECT * FROM named.a")) == [(1,), (3,)]


def test_audit_ids_are_unique_and_each_run_has_one_timestamp(spark, warehouse):
    schema = "table_name string, row_no long, reason string, rejected_data string"
    violations_df = make_df(
        spark, schema, [("t", row_no, "why", "{}") for row_no in range(10)]
    )
    run_timestamps = [datetime(2026, 1, 1), datetime(2026, 2, 1), datetime(2026, 3, 1)]
    for run_ts, df in zip(
        run_timestamps, [violations_df, violations_df.limit(0), violations_df]
    ):
        with warehouse.transaction() as transaction:
            append_audit(transaction, df, run_ts)
    run_ts_by_id = dict(collect_sorted(warehouse.read(AUDIT_TABLE), "id", "run_ts"))
    assert (
        list(run_ts_by_id.values())
        == [run_timestamps[0]] * 10 + [run_timestamps[2]] * 10
    )


def test_temporary_files_are_deleted_on_context_exit(spark):
    with temporary(make_numbers_df(spark, 1)) as df:
        data_file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert data_file.exists()
    assert not data_file.parent.exists()


def test_release_deletes_only_materialized_files(spark, tmp_path):
    make_numbers_df(spark, 1).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = materialize(source_df)
    paths = [
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in (source_df, materialized_df)
    ]
    release(source_df, materialized_df)
    assert [path.exists() for path in paths] == [True, False]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
