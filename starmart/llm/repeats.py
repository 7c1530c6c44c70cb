"""Exact substring deduplication across a corpus using suffix arrays.

A corpus-wide suffix array would shuffle many bytes per byte of text. Instead, each window of
``min_bytes`` is keyed by its anchor (minimizer), the minimum hash of its byte n-grams. Identical
windows have the same anchor, and adjacent windows usually share one, so each text splits into few
pieces. Pieces whose anchor occurs more than once are partitioned by anchor, and each task finds the
repeated windows in the actual bytes with a suffix array built by bucket-pointer refinement.

Identical pieces are deduplicated before the shuffle. To limit skew, the pieces of a hot anchor are
re-keyed with longer n-grams, up to the whole window, so no task has to hold a large group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    HASH_MULTIPLIER,
    RaggedArray,
    read_uint64_windows,
    low_bytes,
    run_start_mask,
    mix64,
    span_indexes,
    find_true_runs,
    rebatch_by_key,
)
from starmart.llm.corpus import (
    stashed_column_name,
    compute_digest,
    join_on_text_digest,
    let,
    restore_columns,
    stash_columns,
    text_bytes,
    text_digest,
)
from starmart.llm.suffix_sort import SuffixArray
from starmart.llm.words import WORD_PATTERN
from starmart.operators.joins import prefilter_by_batch_keys, skew_join
from starmart.sources import scratch

# Batch sizes for hashing (in windows) and suffix sorting (in bytes), chosen for CPU cache locality.
_HASH_BATCH_WINDOWS = 1 << 15
_SORT_BATCH_BYTES = 1 << 18

_SPANS_SCHEMA = "array<struct<start:int,end:int>>"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, pieces_per_anchor: int = 4096
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. Matches may be in the same text and may overlap, but never
    cross document boundaries. All occurrences are removed, including the first. Adds these columns:

    - ``repeats``: the maximal removed spans, as byte offsets ``start`` (zero-based) and ``end`` (exclusive);
    - ``kept_bytes``: the exact remaining bytes;
    - ``kept_text``: the remaining text, excluding characters split by a span boundary.

    Null text is treated as empty. Duplicate rows count as repeats, and ids are ignored. Existing
    columns with the output names are overwritten. ``pieces_per_anchor`` limits the group size within
    a task and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select(
        text_digest().alias("digest"),
        text_bytes().alias("data"),
        F.lit(1).alias("copies"),
    )

    def compute_spans() -> DataFrame:
        windows = _find_repeated_windows(
            texts, min_bytes, max(min_bytes * 3 // 5, 1), pieces_per_anchor
        )
        span = F.struct(
            F.col("first").alias("start"),
            F.expr(f"first + windows + {min_bytes - 1}").alias("end"),
        )
        return windows.groupBy("digest").agg(
            let(F.sort_array(F.collect_list(span)), _merge_spans).alias("spans")
        )

    joined = join_on_text_digest(
        docs, scratch.materialize_and_clean_up(docs.sparkSession, compute_spans).rows
    )
    data = text_bytes(stashed_column_name(docs, "text"))
    spans = F.coalesce("spans", F.array().cast(_SPANS_SCHEMA))
    return restore_columns(
        docs,
        joined,
        repeats=spans,
        kept_bytes=let(data, lambda text: _remove_spans(text, spans)).cast("binary"),
        kept_text=let(
            data,
            lambda text: _remove_spans(text, _expand_to_char_boundaries(text, spans)),
        ),
    )


def deduplicate_passages(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Apply `remove_repeats` to ``text``, keeping the input columns. Drop rows that the removal leaves with no words."""
    df = remove_repeats(stash_columns(docs, text=F.col("text")), min_bytes)
    is_unchanged = F.size("repeats") == 0
    df = df.where(is_unchanged | F.col("kept_text").rlike(WORD_PATTERN))
    return restore_columns(
        docs,
        df.withColumn(
            stashed_column_name(docs, "text"),
            F.when(is_unchanged, df.text).otherwise(df.kept_text),
        ),
    )


def _find_repeated_windows(
    texts: DataFrame, width: int, reach: int, pieces_per_anchor: int
) -> DataFrame:
    """Return the ranges (``first``, ``windows``) of repeated windows for each ``digest``.

    ``reach`` is the number of candidate anchor positions in each window.
    """
    pieces = scratch.materialize_and_clean_up(
        texts.sparkSession, lambda: _extract_candidate_pieces(texts, width, reach)
    ).rows
    group_sizes = pieces.groupBy("anchor").agg(F.count_distinct("piece").alias("size"))
    hot_keys = scratch.save(
        group_sizes.where(F.col("size") > pieces_per_anchor).select("anchor")
    )
    if hot_keys.count and reach > 1:
        skewed = skew_join(pieces, hot_keys.rows, "anchor", "left_semi").selectExpr(
            "piece AS digest", "data", "copies"
        )
        repeats = _find_repeats_by_suffix_sort(
            skew_join(pieces, hot_keys.rows, "anchor", "left_anti"), width
        ).unionByName(
            _find_repeated_windows(
                skewed, width, max(reach // 10, 1), pieces_per_anchor
            )
        )
    else:
        repeats = _find_repeats_by_suffix_sort(pieces, width)
    piece_offsets = pieces.select("piece", "digest", F.col("first").alias("offset"))
    joined = skew_join(
        piece_offsets, repeats.withColumnRenamed("digest", "piece"), "piece"
    )
    return joined.selectExpr("digest", "offset + first AS first", "windows")


def _extract_candidate_pieces(texts: DataFrame, width: int, reach: int) -> DataFrame:
    """Return the pieces of each distinct text that may contain a repeat, with their bytes."""
    shared_runs = scratch.materialize_and_clean_up(
        texts.sparkSession, lambda: _find_shared_anchor_runs(texts, width, reach)
    )
    deduped = prefilter_by_batch_keys(
        texts, shared_runs.rows, "digest", shared_runs.count
    ).groupBy("digest")
    deduped = deduped.agg(
        F.first("data").alias("data"), F.sum("copies").alias("copies")
    )

    def slice_runs(data: Column) -> Column:
        return F.transform(
            "runs",
            lambda run: run.withField(
                "data", F.substring(data, run["first"] + 1, run["windows"] + width - 1)
            ),
        )

    pieces = deduped.join(shared_runs.rows, "digest").select(
        "digest", "copies", F.inline(let(F.col("data"), slice_runs))
    )
    return pieces.withColumn("piece", compute_digest(F.col("data")))


def _find_shared_anchor_runs(texts: DataFrame, width: int, reach: int) -> DataFrame:
    """Return each text's runs of windows whose anchor occurs more than once."""
    schema = "digest binary, first int, windows int, anchor long, recurs boolean"
    runs = scratch.save(
        texts.mapInArrow(partial(_compute_anchor_runs, width, reach), schema)
    ).rows
    anchor_counts = runs.groupBy("anchor").agg(
        F.sum(F.col("recurs").cast("int") + 1).alias("sightings")
    )
    shared_runs = skew_join(
        runs,
        anchor_counts.where("sightings > 1").select("anchor"),
        "anchor",
        "left_semi",
    )
    sorted_runs = F.sort_array(F.collect_set(F.struct("first", "windows", "anchor")))
    return shared_runs.groupBy("digest").agg(sorted_runs.alias("runs"))


def _find_repeats_by_suffix_sort(pieces: DataFrame, width: int) -> DataFrame:
    deduped = pieces.groupBy("anchor", "data").agg(F.sum("copies").alias("copies"))
    partitioned = deduped.repartition("anchor").sortWithinPartitions("anchor")
    partitioned = partitioned.withColumn("digest", compute_digest(F.col("data")))
    return partitioned.mapInArrow(
        partial(_find_repeats, width), "digest binary, first int, windows int"
    )


def _find_repeats(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_key(batches, "anchor", "data", _SORT_BATCH_BYTES):
        pieces = RaggedArray.from_arrow(block["data"])
        windows = pieces.lengths - width + 1
        copies = np.zeros(len(pieces.values), np.uint8)
        copies[span_indexes(pieces.starts, windows)] = np.repeat(
            np.minimum(block["copies"].to_numpy(), 2), windows
        )
        starts, lengths = find_true_runs(
            pieces.holding(SuffixArray(pieces.values, width).repeated(copies))
        )
        rows = starts.rows
        yield pa.record_batch(
            {
                "digest": block["digest"].take(rows),
                "first": (starts.values - pieces.starts[rows]).astype(np.int32),
                "windows": lengths.astype(np.int32),
            }
        )


def _compute_anchor_runs(
    width: int, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's runs of consecutive windows that share an anchor.

    Runs depend only on the text, so duplicate texts produce identical runs.
    """
    for batch in batches:
        texts = RaggedArray.from_arrow(batch["data"])
        has_duplicates = batch["copies"].to_numpy() > 1
        rows, offsets, counts = _split_ranges(
            np.maximum(texts.lengths - width + 1, 0), _HASH_BATCH_WINDOWS
        )
        starts = texts.starts[rows] + offsets
        for parts in np.split(
            np.arange(len(rows)),
            np.flatnonzero(run_start_mask(starts // _HASH_BATCH_WINDOWS)),
        )[1:]:
            low = starts[parts[0]]
            high = starts[parts[-1]] + counts[parts[-1]] + width - 1
            anchors, recurs = _compute_window_anchors(
                texts.values[low:high], width, reach
            )
            valid_windows = RaggedArray.of(
                span_indexes(starts[parts] - low, counts[parts]), counts[parts]
            )
            anchors = anchors[valid_windows.values]
            is_run_start = run_start_mask(anchors)
            is_run_start[valid_windows.starts] = True
            run_starts = np.flatnonzero(is_run_start)
            # Only periodic text has the same anchor for more than ``reach`` consecutive windows.
            runs, run_offsets, windows = _split_ranges(
                np.diff(run_starts, append=len(anchors)), reach
            )
            positions = run_starts[runs] + run_offsets
            run_rows = rows[parts][
                np.searchsorted(valid_windows.offsets, positions, "right") - 1
            ]
            yield pa.record_batch(
                {
                    "digest": batch["digest"].take(run_rows),
                    "first": (
                        valid_windows.values[positions] + low - texts.offsets[run_rows]
                    ).astype(np.int32),
                    "windows": windows.astype(np.int32),
                    "anchor": mix64(anchors[positions]).view(np.int64),
                    "recurs": np.logical_or.reduceat(
                        recurs[valid_windows.values], positions
                    )
                    | has_duplicates[run_rows],
                }
            )


def _compute_window_anchors(
    data: np.ndarray, width: int, reach: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether the next window has the same anchor at a different position."""
    ngram_size = width - reach + 1
    covered = min(ngram_size, 8)
    hashes = mix64(
        low_bytes(read_uint64_windows(data)[: len(data) - covered + 1], covered)
        + HASH_MULTIPLIER
    )
    while covered < ngram_size:
        step = min(covered, ngram_size - covered)
        hashes = (
            hashes[:-step] * (HASH_MULTIPLIER + np.uint64(2 * covered)) + hashes[step:]
        )
        covered += step
    minima, covered = hashes, 1
    while covered < reach:
        step = min(covered, reach - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima, (hashes[: len(minima)] == minima) & np.append(
        minima[1:] == minima[:-1], False
    )


def _split_ranges(
    lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into parts of at most ``max_length``. Return each part's range index, offset and length."""
    part_counts = -(-lengths // max_length)
    range_indexes = np.repeat(np.arange(len(lengths)), part_counts)
    offsets = span_indexes(0, part_counts) * max_length
    return (
        range_indexes,
        offsets,
        np.minimum(lengths[range_indexes] - offsets, max_length),
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""
    first_spans = F.filter(
        spans,
        lambda span, i: ~(span["start"] <= F.get(spans, i - 1)["end"]).eqNullSafe(True),
    )
    last_spans = F.filter(
        spans,
        lambda span, i: ~(F.get(spans, i + 1)["start"] <= span["end"]).eqNullSafe(True),
    )
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    def get_gap_before(i: Column) -> Column:
        start = F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
        return F.substring(
            data,
            start + 1,
            F.coalesce(F.get(spans, i)["start"], F.length(data)) - start,
        ).cast("string")

    return F.array_join(
        F.transform(F.sequence(F.lit(0), F.size(spans)), get_gap_before), ""
    )


def _expand_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Expand each span outwards to the nearest UTF-8 character boundaries."""

    def align(offset: Column, step: int) -> Column:
        def skip_continuation_byte(acc: Column, i: int) -> Column:
            is_continuation = F.substring(data, offset + i * step + 1, 1).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )
            return F.when(is_continuation, acc).otherwise(offset + i * step)

        return reduce(skip_continuation_byte, (2, 1, 0), offset + 3 * step)

    return F.transform(
        spans,
        lambda span: F.struct(
            align(span["start"], -1).alias("start"), align(span["end"], 1).alias("end")
        ),
    )
