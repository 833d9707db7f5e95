"""Tests for skewed-key slicing, running measures and surrogate keys."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, repeat

from tallyhouse.operators import skew
from tallyhouse.operators.keys import assign_keys, get_max_keys, allocate_keys
from tallyhouse.operators.ordered import (
    first_after,
    last_before,
    position,
    with_running_measures,
    sum_after,
    sum_before,
)
from tallyhouse.operators.skew import (
    SLICE,
    deduplicate_for_lookup,
    find_slicing,
    prepare_for_skew_join,
)
from tallyhouse.sources.schemas import LONG, TEXT, table_schema
from tallyhouse.sources.tables import create_small_df
from tests.support import get_physical_plan, collect_sorted_rows

SCHEMA = table_schema(key=TEXT, tag=TEXT, id=LONG, value=LONG)


def generate_skewed_rows(count: int) -> list[tuple]:
    """Generate rows with many tied tags; about a third use a hot key and a third a null key."""
    choose = random.Random(count).choice
    tags = [None, "", 'a"b', "a\\b", "ñ", "🙂", "z", "z", "z"]
    return [
        (
            choose(["hot", None, f"k{i % 40}"]),
            choose(tags),
            i,
            choose([None, None, -2, 0, 7]),
        )
        for i in range(count)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("count", [0, 1, 2, 600])
def test_running_measures_match_sequential_scan_per_group(
    spark, tiny_slices, keys, count
):
    rows = generate_skewed_rows(count)
    value = col("value")
    measures = {
        "a": position(),
        "b": position(from_end=True),
        "c": sum_before(value),
        "d": sum_after(value),
        "e": last_before(value),
        "f": first_after(value),
    }
    result = with_running_measures(
        create_small_df(spark, rows, SCHEMA), keys, ["tag", "id"], **measures
    )

    def get_group_key(row):
        return str(row[0]) if keys else ""

    expected = []
    sorted_rows = sorted(
        rows, key=lambda row: (get_group_key(row), row[1] is not None, row[1], row[2])
    )
    for _, group_rows in groupby(sorted_rows, get_group_key):
        group = list(group_rows)
        for index, row in enumerate(group):
            preceding = [other[3] for other in group[:index] if other[3] is not None]
            following = [
                other[3] for other in group[index + 1 :] if other[3] is not None
            ]
            nearest = (
                preceding[-1] if preceding else None,
                following[0] if following else None,
            )
            positions = (index + 1, len(group) - index)
            expected.append(
                (row[2], *positions, sum(preceding), sum(following), *nearest)
            )
    assert collect_sorted_rows(result, "id", *measures) == sorted(expected)


def test_slices_are_small_and_only_hot_keys_are_sliced(spark, tiny_slices):
    df = create_small_df(spark, generate_skewed_rows(6000), SCHEMA)
    slice_sizes = Counter(
        collect_sorted_rows(
            find_slicing(df, ["key"], ["tag", "id"]).label(df), "key", SLICE
        )
    )
    assert max(slice_sizes.values()) < 6000 / 16
    assert {key for key, slice_id in slice_sizes if slice_id is not None} == {
        "hot",
        None,
    }


def test_small_or_unskewed_tables_are_not_sliced(spark, settings):
    assert (
        find_slicing(
            create_small_df(spark, generate_skewed_rows(600), SCHEMA), ["key"], ["id"]
        )
        is None
    )
    settings({skew.MIN_SLICE_ROWS_SETTING: 4})
    assert find_slicing(spark.range(5000), ["id"], ["id"]) is None


def test_aqe_splits_skewed_join_only_when_aggregate_is_prepared(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id"
    )
    key_counts = df.groupBy("key").count()

    def uses_skew_join(aggregate_df) -> bool:
        joined = df.join(aggregate_df, "key")
        joined.collect()
        return "skew=true" in get_physical_plan(joined)

    assert uses_skew_join(prepare_for_skew_join(key_counts))
    assert not uses_skew_join(key_counts)


def test_lookup_is_broadcast_only_within_size_threshold(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(skew, "_BROADCAST_BYTES", 1000)
    df = spark.range(100).selectExpr("string(id) AS text")

    def is_broadcast(lookup_df) -> bool:
        return "Broadcast" in get_physical_plan(
            df.join(deduplicate_for_lookup(lookup_df), "text")
        )

    assert is_broadcast(df.limit(10))
    assert not is_broadcast(df)
    assert not is_broadcast(df.limit(1).select(repeat("text", 2000).alias("text")))


def test_assigned_keys_are_consecutive_regardless_of_partitioning(spark):
    for num_partitions in (1, 7):
        keyed_df = assign_keys(
            spark.range(0, 900, 3).repartition(num_partitions), "key", ["id"], 2**40
        )
        assert collect_sorted_rows(keyed_df) == [
            (3 * n, 2**40 + n + 1) for n in range(300)
        ]


@pytest.mark.parametrize(
    "ids", [[], [1, 100], [1, 100, 2**49], [-(2**63), 4, 2**63 - 1]]
)
def test_allocated_keys_are_consecutive_for_sparse_ids(spark, ids):
    df = create_small_df(spark, [(row_id,) for row_id in ids], table_schema(id=LONG))
    keyed_df, last_key = allocate_keys(df, "key", ["id"], above=100)
    assert collect_sorted_rows(keyed_df, "key", "id") == list(enumerate(ids, start=101))
    assert last_key == 100 + len(ids)


def test_assigned_keys_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    keyed_df = assign_keys(spark.range(500), "key", [desc("id")])
    assert keyed_df.rdd.getNumPartitions() == 8
    assert collect_sorted_rows(keyed_df) == [
        (row_id, 500 - row_id) for row_id in range(500)
    ]


def test_hot_key_is_sliced_evenly_for_thousands_of_partitions(
    spark, settings, tiny_slices
):
    settings({"spark.sql.shuffle.partitions": 8000})
    df = spark.range(960_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    slicing = find_slicing(df, ["key"], ["id"])
    hot_key_rows = slicing.label(df.filter(slicing.applies)).toArrow().sort_by("id")
    slice_ids = hot_key_rows[SLICE].to_numpy()
    assert set(hot_key_rows["key"].to_pylist()) == {-1}
    assert (np.diff(slice_ids) >= 0).all()
    assert len(set(slice_ids)) > 10_000 and np.bincount(slice_ids).max() < 100


def test_max_key_of_all_null_column_is_zero(spark):
    assert get_max_keys(spark.range(4).selectExpr("id", "bigint(NULL) AS other")) == [
        3,
        0,
    ]
