"""Running sums, row numbers and previous values over groups of any size.

A window sorts each group in a single task, which fails when one customer has a third of the rows or
the group is the whole table. This module samples range boundaries that split large groups into chunks.
The window runs per chunk, and each chunk is then offset by the aggregates of the preceding chunks in
its group. The boundaries only affect how work is partitioned, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from starmart.functions.logic import is_in
from starmart.functions.measures import zero_if_null
from starmart.settings import CHUNK_ROWS
from starmart.sources import scratch

# These cap the sample, the boundary list and the broadcast of chunk offsets, regardless of input size.
_MAX_CHUNKS = 20_000
_SAMPLES_PER_CHUNK = 20

# Minimum chunk count for an input that needs splitting, so that chunks are distributed evenly across tasks.
_MIN_CHUNKS = 32


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    sums: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
    inclusive: bool = False,
    at_most: int | None = None,
    reread_by: str | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group.

    Each entry in ``sums`` adds the sum over the preceding rows (0 for the first row). Each entry in
    ``latest`` adds their last non-null value. If ``by`` is empty, all rows form one group. ``order_by`` is
    ascending. Ties are only allowed with ``inclusive``, where sums include the current row and its ties.

    Chunking scans the input three times, so it is materialized first. This is skipped if ``at_most``, an
    upper bound on the row count, shows that no chunking is needed. Inputs that are cheap to rescan can also
    skip it by passing a unique column as ``reread_by`` too, which lets sampling be pushed down to the scan.
    """
    sums, latest = sums or {}, latest or {}
    if at_most is None or (at_most > CHUNK_ROWS.of(df.sparkSession) and not reread_by):
        saved = scratch.save(df)
        df, at_most = saved.rows, saved.count

    df = df.withColumn("_group", F.xxhash64(F.lit(0), *by))
    sort_key = _global_sort_key(order_by)
    boundaries = _choose_range_boundaries(df, sort_key, at_most, reread_by)
    if by and not boundaries:
        return df.withColumns(
            _window_aggregates(_window_frame(by, order_by, inclusive), sums, latest)
        ).drop("_group")

    is_chunked = (
        is_in("_group", {boundary.group for boundary in boundaries})
        if by
        else F.lit(True)
    )
    chunks = df.withColumn(
        "_piece",
        F.when(is_chunked, _chunk_index(df, sort_key, boundaries)).otherwise(0),
    )
    windowed = chunks.withColumns(
        _window_aggregates(
            _window_frame([*by, "_piece"], order_by, inclusive), sums, latest
        )
    )
    if not boundaries:
        return windowed.drop("_group", "_piece")

    # Only chunked groups need offsets, so this has at most two rows per boundary.
    offsets = _compute_chunk_offsets(
        chunks.where(is_chunked), by, sort_key, sums, latest
    )
    combined = {name: F.col(name) + zero_if_null(f"_handed.{name}") for name in sums}
    combined |= {name: F.coalesce(name, f"_handed.{name}") for name in latest}
    return (
        windowed.join(
            F.broadcast(offsets), F.struct(*by, "_piece") == F.col("_receiver"), "left"
        )
        .withColumns(combined)
        .drop("_group", "_piece", "_receiver", "_handed")
    )


def number_rows(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    *,
    by: Sequence[str] = (),
    after: int = 0,
    at_most: int | None = None,
    reread_by: str | None = None,
) -> DataFrame:
    """Number each group's rows consecutively by ``order_by``, from ``after + 1``. See `with_running_aggregates`."""
    numbered = with_running_aggregates(
        df, by, order_by, sums={name: F.lit(1)}, at_most=at_most, reread_by=reread_by
    )
    return numbered.withColumn(name, F.col(name) + (after + 1))


def _global_sort_key(order_by: Sequence[Column | str]) -> Column:
    """Build a global sort key from the group hash followed by the ``order_by`` columns."""
    keys = [
        (F.col(key) if isinstance(key, str) else key).alias(f"key{n}")
        for n, key in enumerate(order_by)
    ]
    return F.struct(F.col("_group").alias("group"), *keys)


def _choose_range_boundaries(
    df: DataFrame, sort_key: Column, at_most: int, unique_column: str | None
) -> list[Row]:
    """Sample boundaries that split groups into chunks of roughly equal size. Small groups are not split."""
    max_chunk_rows = CHUNK_ROWS.of(df.sparkSession)
    if at_most <= max_chunk_rows:
        return []
    chunk_rows = math.ceil(
        at_most / min(max(at_most / max_chunk_rows, _MIN_CHUNKS), _MAX_CHUNKS)
    )
    samples_per_chunk = min(_SAMPLES_PER_CHUNK, chunk_rows)
    sample = _sample(df, samples_per_chunk / chunk_rows, unique_column).select(
        sort_key.alias("place")
    )
    row_number = F.row_number().over(Window.partitionBy("place.group").orderBy("place"))
    boundaries = sample.withColumn("position", row_number).where(
        F.col("position") % samples_per_chunk == 0
    )
    return boundaries.select("place.group", F.to_json("place").alias("text")).collect()


def _sample(df: DataFrame, fraction: float, unique_column: str | None) -> DataFrame:
    """Sample by the hash of ``unique_column`` if given. Unlike a random sample, this is pushed down below joins."""
    if unique_column is None:
        return df.sample(fraction, seed=0)
    return df.where(F.xxhash64(unique_column) / 2.0**64 + 0.5 <= fraction)


def _chunk_index(df: DataFrame, sort_key: Column, boundaries: list[Row]) -> Column:
    """Count the boundaries at or before each row's sort key, using binary search."""
    sort_key_type = df.select(sort_key).schema[0].dataType.simpleString()
    boundaries_json = F.lit(f"[{','.join(boundary.text for boundary in boundaries)}]")
    sorted_boundaries = F.sort_array(
        F.from_json(boundaries_json, f"array<{sort_key_type}>")
    )
    strides = F.lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(sorted_boundaries, index + stride) <= sort_key,
            index + stride,
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def _window_frame(
    by: Sequence[str], order_by: Sequence[Column | str], inclusive: bool = False
) -> WindowSpec:
    window = Window.partitionBy(*by).orderBy(*order_by)
    if inclusive:
        return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _window_aggregates(
    frame: WindowSpec, sums: Mapping[str, Column], latest: Mapping[str, Column]
) -> dict[str, Column]:
    columns = {
        name: zero_if_null(F.sum(value).over(frame)) for name, value in sums.items()
    }
    return columns | {
        name: F.last(value, ignorenulls=True).over(frame)
        for name, value in latest.items()
    }


def _compute_chunk_offsets(
    chunks: DataFrame,
    by: Sequence[str],
    sort_key: Column,
    sums: Mapping[str, Column],
    latest: Mapping[str, Column],
) -> DataFrame:
    """For each chunk, compute the sums and latest values over the preceding chunks in its group."""
    chunk_totals = chunks.groupBy(*by, "_piece").agg(
        F.first("_group").alias("_group"),
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(
            F.max_by(value, F.when(value.isNotNull(), sort_key)).alias(name)
            for name, value in latest.items()
        ),
    )
    frame = _window_frame(["_group", *by], ["_piece"])
    offsets = _window_aggregates(
        frame,
        {name: F.col(name) for name in sums},
        {name: F.col(name) for name in latest},
    )
    return chunk_totals.withColumns(offsets).select(
        F.struct(*by, "_piece").alias("_receiver"), F.struct(*offsets).alias("_handed")
    )
