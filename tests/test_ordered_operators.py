"""Tests for operators over ordered groups against plain Python reference implementations."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from starmart.operators import ordered
from starmart.operators.changes import filter_effective_changes
from starmart.operators.dedupe import first_per_key, last_per_key
from starmart.operators.ordered import with_running_aggregates, number_rows
from starmart.settings import BLOCK_ROWS, CHUNK_ROWS
from tests.building import collect_sorted, get_physical_plan


@pytest.mark.parametrize("piece_rows", [1, 7, 10_000])
@pytest.mark.parametrize("by", [[], ["g"]])
def test_running_aggregates_are_independent_of_chunk_size(
    spark, configure, piece_rows, by
):
    configure({CHUNK_ROWS.name: piece_rows})
    rng = Random(piece_rows)
    groups = ["hot", "hot", None, "b", "c"]
    texts = [None, "", "é", 'a"b', "z"]
    values = [None, None, None, -2, 5]
    rows = [
        (n, rng.choice(groups), rng.choice(texts), rng.choice(values))
        for n in range(300)
    ]

    expected, sums, latest = [], Counter(), {}
    for n, group, _, value in sorted(
        rows, key=lambda row: (row[2] is not None, row[2], row[0])
    ):
        group = group if by else None
        expected.append((n, sums[group], latest.get(group)))
        if value is not None:
            sums[group] += value
            latest[group] = value

    df = spark.createDataFrame(rows, "n int, g string, t string, v int")
    result = with_running_aggregates(
        df, by, ["t", "n"], sums={"total": F.col("v")}, latest={"last": F.col("v")}
    )
    assert result.columns == [*df.columns, "total", "last"]
    assert collect_sorted(result, "n", "total", "last") == sorted(expected)


def test_row_numbers_are_consecutive_regardless_of_partitioning(spark, configure):
    configure({CHUNK_ROWS.name: 50})
    for num_partitions in (1, 13):
        df = spark.range(0, 3000, 3, num_partitions)
        numbered_df = number_rows(
            df, "key", [-F.col("id")], after=2**40, at_most=1000, reread_by="id"
        )
        assert collect_sorted(numbered_df, "key", "id") == [
            (2**40 + n + 1, 2997 - 3 * n) for n in range(1000)
        ]


def test_query_planning_succeeds_with_max_range_boundaries(spark, configure):
    configure({CHUNK_ROWS.name: 1})
    numbered_df = number_rows(
        spark.range(100_000), "number", ["id"], at_most=100_000, reread_by="id"
    )
    assert numbered_df.where("number = id + 1").count() == 100_000


def test_inclusive_sums_are_equal_for_tied_rows(spark, configure):
    configure({CHUNK_ROWS.name: 7})
    df = spark.range(200).selectExpr("id", "id % 2 AS g", "id div 30 AS day")
    result = with_running_aggregates(
        df, ["g"], ["day"], sums={"total": F.col("id")}, inclusive=True
    )
    expected = [
        (n, sum(m for m in range(n % 2, 200, 2) if m // 30 <= n // 30))
        for n in range(200)
    ]
    assert collect_sorted(result, "id", "total") == expected


@pytest.mark.parametrize("unique_column", [None, "id"])
def test_splits_only_skewed_groups_into_balanced_chunks(
    spark, configure, unique_column
):
    configure({CHUNK_ROWS.name: 1000})
    df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS _group")
    sort_key = ordered._global_sort_key(["id"])
    boundaries = ordered._choose_range_boundaries(df, sort_key, 90_000, unique_column)
    chunk_sizes_df = (
        df.where("_group = 0")
        .groupBy(ordered._chunk_index(df, sort_key, boundaries).alias("piece"))
        .count()
    )
    assert {boundary.group for boundary in boundaries} == {0}
    assert chunk_sizes_df.agg(F.max("count")).first()[0] < 2500


@pytest.mark.parametrize("block_rows", [2, 3, 7, 1000])
def test_effective_changes_match_sequential_replay(spark, configure, block_rows):
    configure({BLOCK_ROWS.name: block_rows, CHUNK_ROWS.name: 40})
    rng = Random(block_rows)
    initial = {
        0: ("a", None, "a"),
        1: (None, None, None),
        2: ("b", "b", "b"),
        3: (None, "a", None),
    }
    rows = [
        (
            rng.choice([0, 0, 0, 1, 2, 3]),
            n,
            *(rng.choice([None, None, "a", "a", "a", "b"]) for _ in range(3)),
        )
        for n in range(260)
    ]

    expected, baselines = [], dict(initial)
    for group, n, *values in rows:
        if any(
            old and new and old != new
            for old, new in zip(baselines[group], values, strict=True)
        ):
            baselines[group] = values
            expected.append((n,))

    schema = "g int, n int, x string, y string, z string, start array<string>"
    df = spark.createDataFrame([(*row, initial[row[0]]) for row in rows], schema)
    initial_columns = [F.col("start")[index] for index in range(3)]
    assert (
        collect_sorted(
            filter_effective_changes(
                df, "g", ["n"], [F.col(c) for c in "xyz"], initial_columns
            ),
            "n",
        )
        == expected
    )


def test_deduplicates_within_partitions_before_shuffle(spark):
    df = spark.range(0, 100, numPartitions=4).selectExpr("id", "id % 2 AS key")
    assert collect_sorted(first_per_key(df, ["key"], "id")) == [(0, 0), (1, 1)]
    assert collect_sorted(last_per_key(df, ["key"], "id")) == [(98, 0), (99, 1)]
    pre_shuffle_plan = get_physical_plan(first_per_key(df, ["key"], "id")).partition(
        "Exchange"
    )[2]
    assert "WindowGroupLimit" in pre_shuffle_plan
