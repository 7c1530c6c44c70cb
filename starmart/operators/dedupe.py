"""Deduplication and top-N selection per key.

Spark applies a small limit on a row number both before and after the shuffle, so each task emits
only its local top rows and a hot key is not a bottleneck.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import is_broadcastable
from starmart.sources import scratch


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows per key, sorted by ``order_by`` and numbered from 1 in ``rank_column``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(F.col(rank_column) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the row that sorts first by ``order_by`` for each key."""
    return top_per_key(df, keys, order_by, 1, "_position").drop("_position")


def last_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row that sorts last by ``order_by`` for each key."""
    return first_per_key(df, keys, *map(F.desc, order_by))


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a unique key and possible duplicates, so that only the latter need a shuffle.

    The split itself shuffles only key hashes. Hash collisions count as possible duplicates, as do all
    rows if there are too many duplicate hashes to broadcast. ``df`` should be cheap to rescan.
    """
    key_hash = F.xxhash64(*keys)
    duplicates = scratch.save(
        df.groupBy(key_hash.alias("_repeated")).count().where("count > 1").drop("count")
    )
    if not is_broadcastable(duplicates.rows, duplicates.count):
        return df.limit(0), df
    duplicate_hashes = F.broadcast(duplicates.rows)
    is_duplicate = key_hash == F.col("_repeated")
    return df.join(duplicate_hashes, is_duplicate, "left_anti"), df.join(
        duplicate_hashes, is_duplicate, "left_semi"
    )
