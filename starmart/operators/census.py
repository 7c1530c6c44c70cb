"""Estimate a DataFrame's size and detect hot keys that have too many rows for a single task.

The estimates come from a sample. They only affect how work is partitioned, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.logic import is_in
from starmart.functions.measures import total
from starmart.settings import CHUNK_ROWS

_SAMPLES_PER_CHUNK = 20

# Caps the number of hot keys collected to the driver. Beyond it, the least frequent are treated as regular keys.
_MAX_HOT_KEYS = 20_000


class SkewProfile(NamedTuple):
    """The estimated number of `CHUNK_ROWS`-sized chunks (``pieces``) and a hot-key predicate, if any key is hot."""

    pieces: float
    is_crowded: Column | None


def estimate_skew(df: DataFrame, keys: Sequence[str]) -> SkewProfile:
    """Sample ``df`` to find hot keys, which fill roughly a chunk or more. Null is treated like any other key."""
    chunk_rows = CHUNK_ROWS.of(df.sparkSession)
    samples_per_chunk = min(_SAMPLES_PER_CHUNK, chunk_rows)
    key_hash = f"xxhash64({', '.join(keys)})"
    sample = df.select(*keys).sample(samples_per_chunk / chunk_rows, seed=0)
    key_counts = sample.groupBy(F.expr(key_hash).alias("key")).count()
    hot_counts = F.collect_list(
        F.when(F.col("count") >= samples_per_chunk, F.struct("count", "key"))
    )
    sample_size, hot_keys = key_counts.agg(
        total("count"),
        F.slice(F.sort_array(hot_counts, False), 1, _MAX_HOT_KEYS)["key"],
    ).first()
    return SkewProfile(
        sample_size / samples_per_chunk, is_in(key_hash, hot_keys) if hot_keys else None
    )
