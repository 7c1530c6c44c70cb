"""Tests for skew joins and size-limited broadcast joins."""

import pytest

from starmart.operators.joins import (
    broadcast_if_small,
    prefilter_by_batch_keys,
    anti_join_stored,
    skew_join,
)
from starmart.settings import BROADCAST_BYTES
from tests.building import contents, collect_sorted, get_physical_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_skew_join_matches_regular_join(spark, how, key_type):
    def make_join_input(keys, index_column):
        df = spark.createDataFrame(
            list(enumerate(keys)), f"{index_column} int, key bigint"
        )
        return df.withColumn("key", df["key"].cast(key_type))

    left_df = make_join_input([1, 1, -2, None, -(2**63), 5], "a")
    right_df = make_join_input([1, 1, None, -(2**63), 2**63 - 1], "b")
    expected_df = left_df.join(right_df, "key", how)
    assert contents(
        skew_join(left_df, right_df, "key", how).select(expected_df.columns)
    ) == contents(expected_df)


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, configure, key_type
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        f"{key_type}(if(id % 3 = 0, 0, id)) AS key", "hash(id) AS v"
    )
    result = (
        skew_join(df, df.groupBy("key").count(), "key").groupBy("key").sum("v", "count")
    )
    assert len(result.collect()) == 60_001
    assert "skew=true" in get_physical_plan(result)


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")


def test_broadcasts_only_when_size_is_known_and_within_limit(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, BROADCAST_BYTES.name: 160})
    stored_df = spark.range(100)
    batch_df = spark.range(95, 105)
    text_df = batch_df.selectExpr("id", "string(id) AS text")
    assert "Broadcast" in get_physical_plan(
        stored_df.join(broadcast_if_small(batch_df, 10), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        stored_df.join(broadcast_if_small(batch_df, 11), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        stored_df.join(broadcast_if_small(text_df, 1), "id")
    )
    assert prefilter_by_batch_keys(stored_df, batch_df, "id", 10).count() == 5
    assert prefilter_by_batch_keys(stored_df, batch_df, "id", 11).count() == 100
    for row_count in (10, 11):
        assert collect_sorted(
            anti_join_stored(batch_df, stored_df, "id", row_count)
        ) == [(n,) for n in range(100, 105)]
