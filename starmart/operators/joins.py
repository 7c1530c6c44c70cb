"""Joins for skewed tables, where one key may account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    NumericType,
    TimestampType,
)

from starmart.operators.census import estimate_skew
from starmart.operators.stack import union_by_name
from starmart.settings import BROADCAST_BYTES

JoinKind = Literal["inner", "left", "left_semi", "left_anti"]

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)
_BYTES_PER_FIELD = 8


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: JoinKind = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark does not split a skewed join that shares its shuffle with an upstream or downstream aggregation
    on the same key. Joining on a derived key gives the join its own shuffle without changing the
    result. A side that Spark measures as small is still broadcast.
    """
    keys = _validate_join_keys(left, right, on)
    if len(keys) == 1 and isinstance(left.schema[keys[0]].dataType, IntegralType):
        # The bitwise complement uniquely identifies the key, and joins on a single integer are fastest.
        derived_key = F.bitwise_not(keys[0])
        replaced_keys = keys
        retained_keys = []
    else:
        derived_key = F.hash(*keys)
        replaced_keys = []
        retained_keys = keys
    right = right.withColumn("_stand_in", derived_key).drop(*replaced_keys)
    return (
        left.withColumn("_stand_in", derived_key)
        .join(right, [*retained_keys, "_stand_in"], how)
        .drop("_stand_in")
    )


def skew_lookup_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join to ``lookup_df``, which must be unique on ``key``, without shuffling the rows of hot keys.

    A shuffle would make one task sort all rows of a hot key, including null, whenever the partition is
    too small for AQE to split. The few lookup rows for those keys are broadcast instead. ``df`` is
    scanned up to three times, so it should be read directly from storage.
    """
    is_hot_key = estimate_skew(df, _validate_join_keys(df, lookup_df, key)).is_crowded
    if is_hot_key is None:
        return skew_join(df, lookup_df, key, "left")
    broadcast_joined = df.where(is_hot_key).join(
        F.broadcast(lookup_df.where(is_hot_key)), key, "left"
    )
    return union_by_name(
        [skew_join(df.where(~is_hot_key), lookup_df, key, "left"), broadcast_joined]
    )


def is_broadcastable(df: DataFrame, row_count: int) -> bool:
    """Check whether the schema and measured ``row_count`` guarantee that ``df`` fits the broadcast threshold."""
    if not all(isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in df.schema):
        return False
    return row_count * (len(df.schema) + 1) * _BYTES_PER_FIELD <= BROADCAST_BYTES.of(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    return F.broadcast(df) if is_broadcastable(df, row_count) else df


def prefilter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, on: str | Sequence[str], batch_size: int
) -> DataFrame:
    """Filter out stored rows that cannot match ``batch``, to avoid shuffling a large table.

    Broadcasts one key hash per batch row, but only if the measured row count ``batch_size`` fits the
    broadcast threshold. Some or all unmatched rows may remain, so an exact join must follow.
    """
    key_hash = F.xxhash64(*_validate_join_keys(stored, batch, on))
    batch_hashes = batch.select(key_hash.alias("_wanted"))
    if not is_broadcastable(batch_hashes, batch_size):
        return stored
    return stored.join(
        F.broadcast(batch_hashes), key_hash == F.col("_wanted"), "left_semi"
    )


def anti_join_stored(
    batch: DataFrame, stored: DataFrame, key: str, batch_size: int
) -> DataFrame:
    """Return the rows of ``batch`` whose ``key`` is not in ``stored``, which may be arbitrarily large."""
    return skew_join(
        batch,
        prefilter_by_batch_keys(stored.select(key), batch, key, batch_size),
        key,
        "left_anti",
    )


def _validate_join_keys(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> list[str]:
    """Return the join keys, rejecting type mismatches because equal values of different types hash differently."""
    keys = [on] if isinstance(on, str) else list(on)
    for key in keys:
        if left.schema[key].dataType != right.schema[key].dataType:
            raise TypeError(f"The join key {key} has a different type on each side")
    return keys
