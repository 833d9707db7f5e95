"""Tests for schema-validated reads, the versioned table store and shared scratch storage."""

import re
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tallyhouse.errors import (
    TableNotFoundError,
    MissingSharedStorageError,
    PublishConflictError,
    SchemaMismatchError,
)
from tallyhouse.jobs.warehouse import run_etl
from tallyhouse.plans import stock
from tallyhouse.sources.schemas import CATEGORIES
from tallyhouse.sources.scratch import (
    new_scratch_path,
    materialize_and_clean_shuffles,
    get_checkpoint_dir,
    stored,
)
from tallyhouse.sources.store import PARTITION_COLUMN
from tallyhouse.sources.tables import read_table
from tests.support import get_physical_plan, collect_sorted_rows, table


def test_read_reports_every_missing_or_mistyped_column(spark, tmp_path):
    spark.range(1).selectExpr("int(id) AS category_id").write.parquet(
        str(tmp_path / "t")
    )
    with pytest.raises(
        SchemaMismatchError,
        match="category_id is int, not bigint; column name is missing",
    ):
        read_table(spark, str(tmp_path / "t"), CATEGORIES)


def test_read_distinguishes_missing_column_from_all_null_column(spark, tmp_path):
    table_dir = str(tmp_path / "with space")
    table(spark, "categories", [(1, "Hogar"), (2, None)]).repartition(2).write.parquet(
        table_dir
    )
    assert read_table(spark, table_dir, CATEGORIES).count() == 2

    spark.range(3, 4).toDF("category_id").write.parquet(table_dir, mode="append")
    with pytest.raises(SchemaMismatchError, match="column name is missing"):
        read_table(spark, table_dir, CATEGORIES)


@pytest.mark.parametrize(
    ("columns", "problem"),
    [
        ({"category_id": [3]}, "column name is missing"),
        ({"name": ["Hogar"]}, "column category_id is missing"),
        (
            {"category_id": pa.array([3], pa.int32()), "name": ["x"]},
            "column category_id is int",
        ),
        ({"category_id": [3], "name": [b"x"]}, "column name is binary"),
    ],
)
def test_schema_mismatch_in_one_file_fails_read_and_etl(
    spark, tmp_path, columns, problem
):
    table_dir = tmp_path / "categories.parquet"
    table(spark, "categories", [(n, "Hogar") for n in range(9)]).write.parquet(
        str(table_dir)
    )
    pq.write_table(pa.table(columns), table_dir / "z [odd].parquet")
    error_pattern = re.escape(f"odd\\].parquet: {problem}")
    with pytest.raises(SchemaMismatchError, match=error_pattern):
        read_table(spark, str(table_dir), CATEGORIES)
    with pytest.raises(SchemaMismatchError, match=error_pattern):
        run_etl(spark, str(tmp_path), str(tmp_path / "warehouse"))


@pytest.mark.parametrize("column", ["total", "purchased_at"])
def test_extreme_value_is_not_reported_as_missing_column(spark, tmp_path, column):
    df = table(
        spark, "purchases", [(-(2**63), None, None, Decimal("-9999999999.99"), None)]
    )
    df.write.parquet(str(tmp_path), mode="append")
    assert read_table(spark, str(tmp_path), df.schema).count() == 1
    df.drop(column).write.parquet(str(tmp_path), mode="append")
    with pytest.raises(SchemaMismatchError, match=f"column {column} is missing"):
        read_table(spark, str(tmp_path), df.schema)


def test_small_appends_are_compacted_within_partitions(spark, store, monkeypatch):
    monkeypatch.setattr("tallyhouse.sources.store.MOST_FOLDERS", 3)
    for number in range(11):
        df = spark.range(number, number + 1).selectExpr(
            "id", f"string(id % 2) AS {PARTITION_COLUMN}"
        )
        store.write_table("numbers", df, "APPEND")
    state = store.latest()
    assert len(state.tables["numbers"].parts) == 4
    assert state.row_count("numbers") == 11
    assert collect_sorted_rows(state.read("numbers", partitions=["1"])) == [
        (n,) for n in range(1, 11, 2)
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, shop_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    assert "LessThan(updated_at" in get_physical_plan(
        stock.stale_inventory(spark, shop_dir)
    )
    plan = get_physical_plan(stock.suggest_min_stock(spark, shop_dir))
    assert "GreaterThanOrEqual(sold_at" in plan
    assert "EqualTo(status,ACTIVO)" in plan
    assert "struct<sale_id:bigint,product_id:bigint,quantity:bigint>" in plan


def test_overwriting_table_from_itself_keeps_old_snapshot_readable(spark, store):
    assert store.write_table("numbers", spark.range(2)) == 2
    assert store.write_table("numbers", spark.range(2, 3), "APPEND") == 1
    old_df = store.read("numbers")
    assert (
        store.write_table("numbers", old_df.selectExpr("id * 10 AS id"), "REPLACE") == 3
    )

    assert collect_sorted_rows(store.read("numbers")) == [(0,), (10,), (20,)]
    assert collect_sorted_rows(old_df) == [(0,), (1,), (2,)]
    assert store.at(1).row_count("numbers") == 2


def test_latest_returns_newest_version_after_each_commit(store):
    for version in range(1, 40):
        with store.publish() as txn:
            txn.notes["last"] = version
        assert (store.latest().version, store.latest().notes) == (
            version,
            {"last": version},
        )


def test_store_rejects_invalid_reads_and_writes(spark, store):
    with pytest.raises(TableNotFoundError):
        store.read("numbers")
    store.write_table("numbers", spark.range(2))
    with pytest.raises(PublishConflictError):
        store.write_table("numbers", spark.range(2))
    for mismatched_df in (
        spark.range(1).selectExpr("int(id)"),
        spark.range(1).selectExpr("id", "1 AS x"),
    ):
        with pytest.raises(SchemaMismatchError):
            store.write_table("numbers", mismatched_df, "APPEND")
    assert store.latest().version == 1


def test_multi_table_publish_is_atomic(spark, store):
    failing_df = spark.range(5).selectExpr("1 div (id - 3) AS id")
    with pytest.raises(PySparkException), store.publish() as txn:
        txn.create("first", spark.range(5))
        assert "first" not in store.latest()
        txn.write(append={"second": spark.range(5), "third": failing_df})
    assert store.latest().tables == {}
    assert not list(Path(store.root).rglob("*.parquet"))


def test_later_concurrent_commit_raises_conflict(spark, store):
    with pytest.raises(PublishConflictError), store.publish() as stale_txn:
        stale_txn.create("numbers", spark.range(5))
        store.write_table("numbers", spark.range(1))
    assert collect_sorted_rows(store.read("numbers")) == [(0,)]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


def test_materialized_results_are_read_without_shuffle(spark):
    counts = spark.range(10).selectExpr("id % 2 AS odd").groupBy("odd").count()
    for materialized_df in (
        materialize_and_clean_shuffles(counts),
        stored(counts, "counts"),
    ):
        assert collect_sorted_rows(materialized_df) == [(0, 5), (1, 5)]
        assert "Exchange" not in get_physical_plan(materialized_df)


def make_unconfigured_session(master: str) -> SimpleNamespace:
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: None,
        chosen=checkpoint_dirs,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(MissingSharedStorageError):
        get_checkpoint_dir(make_unconfigured_session(master))


def test_local_mode_falls_back_to_temp_checkpoint_dir():
    session = make_unconfigured_session("local[4]")
    assert [get_checkpoint_dir(session)] == session.sparkContext.chosen
