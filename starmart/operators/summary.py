"""Grouped aggregations that combine sums with distinct counts."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from starmart.operators.census import estimate_skew
from starmart.operators.stack import union_by_name
from starmart.session import get_shuffle_partitions

# Target number of chunks aggregated per task, unless that needs more tasks than a shuffle handles efficiently.
_CHUNKS_PER_TASK = 3
_MAX_TASKS = 20_000


def summarize(
    df: DataFrame, key: str, measures: Mapping[str, Column], apart: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the named ``measures`` by ``key``, which must not be null.

    When an aggregation includes a distinct count, Spark shuffles every sum once per distinct value. The
    counts listed in ``apart`` are aggregated separately instead, reading and shuffling only their own column.
    The results are co-partitioned, so joining them needs no further shuffle.
    """
    grouped = df.groupBy(key)
    aggregated = grouped.agg(
        *(
            measure.alias(name)
            for name, measure in measures.items()
            if name not in apart
        )
    )
    for name in apart:
        aggregated = aggregated.join(
            grouped.agg(measures[name].alias(name)), key, "left"
        )
    return aggregated.select(key, *measures)


def summarize_by_range(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate the named ``measures`` by ``keys``, for groups too small to benefit from map-side aggregation.

    The input is range-partitioned by key in a single shuffle, which also serves distinct counts and keeps
    adjacent groups in the same task. Only hot keys are partially aggregated first, each across many tasks.
    ``df`` is scanned several times, so it should be read directly from storage.
    """
    spark, (num_chunks, is_hot_key) = df.sparkSession, estimate_skew(df, keys)
    required_tasks = min(
        math.ceil(num_chunks / _CHUNKS_PER_TASK),
        max(_MAX_TASKS, get_shuffle_partitions(spark)),
    )
    num_partitions = max(required_tasks, spark.sparkContext.defaultParallelism)
    regular_df, *hot_dfs = (
        [df] if is_hot_key is None else [df.where(~is_hot_key), df.where(is_hot_key)]
    )
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    return union_by_name(
        part.groupBy(*keys).agg(*agg_exprs)
        for part in [regular_df.repartitionByRange(num_partitions, *keys), *hot_dfs]
    )
