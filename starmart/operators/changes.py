"""Detect the effective changes in an ordered sequence of rows.

A row is a change if it differs from the baseline, which is the most recent change. Nulls never count
as a difference, and a skipped row does not become the baseline, so comparing adjacent rows is
incorrect: the rows must be replayed in order.

The replay is still parallelized within a group. For any baseline, the first change in a segment (or
stretch) of consecutive rows is one of a few candidates: the segment's first row or, for some column,
the first row with a non-null value or the first with a different value. Each candidate, stored in the
``doors`` column, determines the segment's final baseline. A block of rows therefore compresses to a
few candidates, blocks of blocks are compressed recursively, and the baselines are propagated back
down. No array ever holds more than one block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.ordered import with_running_aggregates
from starmart.settings import BLOCK_ROWS
from starmart.sources import scratch


def filter_effective_changes(
    df: DataFrame,
    by: str,
    order_by: Sequence[Column | str],
    values: Sequence[Column],
    initial: Sequence[Column],
    *,
    at_most: int | None = None,
) -> DataFrame:
    """Return the rows whose ``values`` differ from those of the previous effective change in their group.

    ``initial`` is the group's starting baseline and must be the same in all its rows. Two lists of
    strings differ if, at some position, both are non-null and unequal.
    """
    numbered = with_running_aggregates(
        df, [by], order_by, sums={"_position": F.lit(1)}, at_most=at_most
    )
    segments = numbered.select(
        F.col(by).alias("group"),
        F.array(*initial).alias("initial"),
        F.col("_position").alias("position"),
        F.array(*values).alias("values"),
        F.struct(*df.columns).alias("item"),
    ).withColumn("doors", F.expr("array(struct(values, values AS outcome))"))
    replayed = _with_baselines(segments, len(values))
    return replayed.where(
        _differs_from_baseline(F.col("baseline"), F.expr("doors[0].values"))
    ).select("item.*")


def _differs_from_baseline(baseline: Column, values: Column) -> Column:
    differences = F.zip_with(baseline, values, lambda old, new: old != new)
    return F.array_contains(differences, True).eqNullSafe(True)


def _baseline_after_segment(baseline: Column, stretch: Column) -> Column:
    """Return the outcome of the segment's first candidate that differs from ``baseline``, else ``baseline``."""
    differing = F.filter(
        stretch["doors"],
        lambda candidate: _differs_from_baseline(baseline, candidate["values"]),
    )
    return F.coalesce(F.get(differing, 0)["outcome"], baseline)


def _with_baselines(
    segments: DataFrame, num_columns: int, max_segments: float = math.inf
) -> DataFrame:
    """Add the baseline at the start of each segment. ``max_segments`` is an upper bound per group."""
    block_size = BLOCK_ROWS.of(segments.sparkSession)
    blocks = segments.groupBy(
        "group", "initial", F.expr(f"position div {block_size}").alias("block")
    ).agg(
        F.sort_array(F.collect_list(F.struct("position", "doors", "item"))).alias(
            "stretches"
        )
    )
    start_baseline, max_blocks = F.col("initial"), 1
    if max_segments > block_size:
        saved = scratch.save(blocks, last_block=F.max("block"))
        blocks = saved.rows
        max_blocks = (saved.figures["last_block"] or 0) + 1
    if max_blocks > 1:
        large_group_blocks = blocks.where(
            (F.col("block") > 0) | (F.size("stretches") == block_size)
        )
        block_baselines = _with_baselines(
            _compress_to_segments(large_group_blocks, num_columns),
            num_columns,
            max_blocks,
        )
        block_baselines = block_baselines.selectExpr(
            "group", "item AS block", "baseline"
        )
        blocks = blocks.join(block_baselines, ["group", "block"], "left")
        start_baseline = F.coalesce("baseline", "initial")

    baselines = F.aggregate(
        F.slice("stretches", 1, F.size("stretches") - 1),
        F.array(start_baseline),
        lambda acc, stretch: F.concat(
            acc, F.array(_baseline_after_segment(F.element_at(acc, -1), stretch))
        ),
    )
    paired = F.zip_with(
        "stretches",
        baselines,
        lambda stretch, baseline: stretch.withField("baseline", baseline),
    )
    return blocks.select("group", F.inline(paired))


def _compress_to_segments(blocks: DataFrame, num_columns: int) -> DataFrame:
    """Compress each block into one segment with at most ``2 * num_columns + 1`` candidates."""
    segments = F.col("stretches")
    all_candidates = F.col("inner_doors")

    def tag_candidates(stretch: Column, index: Column) -> Column:
        return F.transform(
            stretch["doors"],
            lambda candidate: candidate.withField("rest_from", index + 2),
        )

    def find_candidate_positions(column_index: int) -> list[Column]:
        values = F.transform(
            all_candidates, lambda candidate: candidate["values"][column_index]
        )
        first_value = F.get(F.array_compact(values), 0)
        equals_first = F.zip_with(
            values,
            F.array_repeat(first_value, F.size(all_candidates)),
            lambda x, y: x == y,
        )
        return [
            F.array_position(equals_first, True),
            F.array_position(equals_first, False),
        ]

    def replay_to_block_end(candidate: Column) -> Column:
        remaining = F.slice(segments, candidate["rest_from"], F.size(segments))
        outcome = F.aggregate(remaining, candidate["outcome"], _baseline_after_segment)
        return F.struct(candidate["values"].alias("values"), outcome.alias("outcome"))

    positions = F.array(
        F.lit(1),
        *(pos for i in range(num_columns) for pos in find_candidate_positions(i)),
    )
    unique_positions = F.sort_array(
        F.array_distinct(F.array_remove(positions.cast("array<int>"), 0))
    )
    candidates = F.transform(
        unique_positions,
        lambda pos: replay_to_block_end(F.element_at(all_candidates, pos)),
    )
    return blocks.withColumn(
        "inner_doors", F.flatten(F.transform(segments, tag_candidates))
    ).select(
        "group",
        "initial",
        F.col("block").alias("position"),
        candidates.alias("doors"),
        F.col("block").alias("item"),
    )
