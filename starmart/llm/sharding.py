"""Shard assignment that balances bytes, tokens and rows using vector bin packing.

Each group of identical texts is a vector of its shares of the corpus's bytes, tokens and rows. Groups
are assigned largest first. Among the bins with enough free bytes, each goes to the one whose remaining
capacity has the highest dot product with it (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).

The heuristic is sequential, so it runs in two stages. Tasks first pack the groups in each hash bucket
(the ``lot`` column) into chunks (the ``parcel`` column). The chunks, whose count depends only on the
number of shards, are then packed into shards on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import (
    restore_columns,
    stash_columns,
    text_digest,
    text_or_empty,
)
from starmart.llm.words import WORD_PATTERN
from starmart.operators.joins import broadcast_if_small, skew_join
from starmart.operators.ordered import number_rows
from starmart.sources import scratch

# With few shards, use many buckets per shard for parallelism. Above ``_TARGET_BUCKETS`` in total, use
# only as many as balancing requires, since every chunk is scored against every shard.
_FEWEST_LOTS_PER_SHARD = 4
_MOST_LOTS_PER_SHARD = 64
_TARGET_BUCKETS = 4096
_CHUNKS_PER_BUCKET = 16

# Duplicate groups of up to this many rows are never split, even if they dominate a small corpus.
_MIN_ROWS_PER_PART = 64

_LOAD_COLUMNS = ("bytes", "tokens", "rows")


class _Bins:
    """Bins of equal ``capacity`` in bytes, tokens and rows."""

    def __init__(self, num_bins: int, capacity: np.ndarray) -> None:
        self._capacity = capacity
        self._room = np.ones((num_bins, len(capacity)))
        self._rows = [0] * num_bins

    def place(self, load: np.ndarray) -> tuple[int, int]:
        """Assign ``load`` to a bin and return the bin's index and previous row count.

        If the load fits in no bin, use the one with the most free bytes.
        """
        share = load / self._capacity
        fits = self._room[:, 0] >= share[0]
        bin_index = int(
            (
                np.where(fits, self._room @ share, -np.inf)
                if fits.any()
                else self._room[:, 0]
            ).argmax()
        )
        self._room[bin_index] -= share
        self._rows[bin_index] += int(load[-1])
        return bin_index, self._rows[bin_index] - int(load[-1])


def assign_shards(
    docs: DataFrame, shards: int, tokens: Column | None = None
) -> DataFrame:
    """Add each row's zero-based ``shard`` and ``slot``, its position in the shard. Slots are contiguous.

    Also add ``size`` (the text's UTF-8 length plus 1) and ``text_crc32`` so readers can validate a shard.
    ``tokens`` is the per-row token count and defaults to the word count; null is treated as 0.

    Identical texts get consecutive slots in one shard, ordered by ``doc_id`` with nulls first and ties
    broken arbitrarily. A duplicate group is split only if it has many rows and would overflow a shard
    on its own. Null text is treated as empty. Duplicate rows each get a slot, and shards may be empty.
    Existing columns with the output names are overwritten. The result is independent of the input
    partitioning.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    spark = docs.sparkSession
    size = F.octet_length(text_or_empty()).cast("long") + 1
    tokens = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        if tokens is None
        else F.coalesce(tokens, F.lit(0))
    )
    doc_sizes = docs.select(
        text_digest().alias("digest"),
        size.alias("size"),
        tokens.cast("long").alias("tokens"),
    )
    groups = scratch.save(
        doc_sizes.groupBy("digest", "size").agg(
            F.count("*").alias("copies"), F.sum("tokens").alias("tokens")
        ),
        bytes=F.sum(F.col("size") * F.col("copies")),
        tokens=F.sum("tokens"),
        rows=F.sum("copies"),
    )
    capacity = np.array([groups.figures[name] or 1 for name in _LOAD_COLUMNS]) / shards
    parts = scratch.save(
        _pack_chunks(
            _split_oversized_groups(groups.rows, int(capacity[0])), shards, capacity
        )
    ).rows
    chunks = _pack_shards(parts, shards, capacity)
    chunks = broadcast_if_small(spark.createDataFrame(chunks), len(chunks))

    df = stash_columns(
        docs,
        digest=text_digest(),
        size=size,
        crc=F.crc32(text_or_empty()),
        doc_id=F.col("doc_id"),
    )
    df = number_rows(
        df,
        "copy",
        ["doc_id"],
        by=["digest"],
        after=-1,
        at_most=groups.figures["rows"] or 0,
        reread_by="doc_id",
    )
    rows_per_part = _rows_per_part(int(capacity[0]))
    assignments = parts.join(chunks, "parcel").selectExpr(
        "digest", "part", "shard", "parcel_slot + offset AS first_slot"
    )
    joined = skew_join(
        df.withColumn("part", F.expr(f"copy div {rows_per_part}")),
        assignments,
        ["digest", "part"],
    )
    slot = F.expr(f"first_slot + copy % {rows_per_part}")
    return restore_columns(
        docs,
        joined,
        size=F.col("size"),
        text_crc32=F.col("crc"),
        shard=F.col("shard"),
        slot=slot,
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new Parquet directory, partitioned by shard and sorted by slot."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _rows_per_part(shard_bytes: int) -> str:
    return f"greatest({shard_bytes} div size, {_MIN_ROWS_PER_PART})"


def _split_oversized_groups(groups: DataFrame, shard_bytes: int) -> DataFrame:
    """Split oversized groups into shard-sized parts and return the bytes, tokens and rows of each group or part."""
    rows_per_part = _rows_per_part(shard_bytes)
    parts = groups.selectExpr(
        "*", f"explode(sequence(0, (copies - 1) div {rows_per_part})) AS part"
    )
    parts = parts.withColumn(
        "rows", F.expr(f"least({rows_per_part}, copies - part * {rows_per_part})")
    )
    tokens = "bigint(tokens / copies * rows) AS tokens"
    return parts.selectExpr("digest", "part", "rows * size AS bytes", tokens, "rows")


def _pack_chunks(parts: DataFrame, shards: int, capacity: np.ndarray) -> DataFrame:
    buckets_per_shard = min(
        max(_TARGET_BUCKETS // shards, _FEWEST_LOTS_PER_SHARD), _MOST_LOTS_PER_SHARD
    )
    bucketed = parts.withColumn(
        "lot", F.pmod(F.xxhash64("digest", "part"), F.lit(shards * buckets_per_shard))
    )
    sorted_parts = bucketed.repartition("lot").sortWithinPartitions(
        "lot", F.desc("bytes"), "digest", "part"
    )
    pack = partial(_pack_buckets, capacity / (buckets_per_shard * _CHUNKS_PER_BUCKET))
    input_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in sorted_parts.dtypes
    )
    return sorted_parts.mapInArrow(pack, f"{input_schema}, parcel long, offset long")


def _pack_buckets(
    capacity: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_bucket, bins = None, None
    for batch in batches:
        bucket_ids = batch["lot"].to_numpy()
        assignments = np.zeros((2, len(batch)), np.int64)
        for i, load in enumerate(_get_load_matrix(batch)):
            if bucket_ids[i] != current_bucket:
                current_bucket = bucket_ids[i]
                bins = _Bins(_CHUNKS_PER_BUCKET, capacity)
            assignments[:, i] = bins.place(load)
        chunk_ids = pa.array(bucket_ids * _CHUNKS_PER_BUCKET + assignments[0])
        yield batch.append_column("parcel", chunk_ids).append_column(
            "offset", pa.array(assignments[1])
        )


def _pack_shards(parts: DataFrame, shards: int, capacity: np.ndarray) -> pa.Table:
    """Pack chunks into shards on the driver and return each chunk's shard and first slot."""
    chunks = (
        parts.groupBy("parcel")
        .agg(*(F.sum(name).alias(name) for name in _LOAD_COLUMNS))
        .toArrow()
    )
    chunks = chunks.sort_by([("bytes", "descending"), ("parcel", "ascending")])
    bins = _Bins(shards, capacity)
    shard_ids, slots = (
        np.array([bins.place(load) for load in _get_load_matrix(chunks)], np.int64)
        .reshape(-1, 2)
        .T
    )
    return pa.table(
        {
            "parcel": chunks["parcel"],
            "shard": shard_ids.astype(np.int32),
            "parcel_slot": slots,
        }
    )


def _get_load_matrix(table: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.stack([table[name].to_numpy() for name in _LOAD_COLUMNS], axis=1)
