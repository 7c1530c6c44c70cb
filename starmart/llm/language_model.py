"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Each text is tokenized into ASCII-lowercased words followed by an end token. Training counts every
n-gram: tasks pre-aggregate each chunk, so frequent words do not become hot keys, and the packed
counts are shuffled by filter segment. Words are identified by 63-bit hashes, and higher-order
n-grams by their segment ID and fingerprint.

If the filter's measured size is within the broadcast threshold, it is broadcast and scoring does not
shuffle any text. Otherwise it stays partitioned: texts are grouped into bundles, and each bundle's
distinct n-grams are shuffled to the matching segments. Both strategies produce the same scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bloom
from starmart.llm.arrays import (
    HASH_MULTIPLIER,
    RaggedArray,
    run_start_mask,
    mix64,
    rebatch_by_key,
)
from starmart.llm.corpus import MEGABYTE, text_bytes
from starmart.llm.words import hash_words, lower_case
from starmart.operators.joins import skew_join
from starmart.session import preferring
from starmart.sources import scratch

_CHUNK_BYTES = 2 * MEGABYTE

# Every Python worker holds the filter in memory, so keep the Arrow batches small.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_CHUNK_BYTES)}

# The low bit is set for unigram keys and cleared for higher-order n-gram keys.
_LOW_BIT = np.uint64(1)
_END_TOKEN_HASH = HASH_MULTIPLIER
_START_TOKEN_HASH = ~HASH_MULTIPLIER
_HALF_WIDTH_BITS = np.uint64(32)

# Additive smoothing constant for unigram probabilities.
_PSEUDO_COUNT = 0.5

_COUNTS_SCHEMA = "segment long, fingerprints binary, upper_halves binary, counts binary"
_SEGMENTS_SCHEMA = "segment long, blocks binary, words array<long>, counts array<long>"
_SCORES_SCHEMA = (
    "n_tokens long, score double, n_common long, common_score double, rare array<long>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``segments`` has one row per filter segment, including its exact word counts.

    ``tokens`` is the training token count, ``vocabulary`` the distinct token count, and ``texts`` the row count.
    """

    segments: DataFrame
    segment_count: int
    filter_bytes: int
    order: int
    tokens: int
    vocabulary: int
    texts: int

    def word_counts(self) -> DataFrame:
        return self.segments.selectExpr("inline(arrays_zip(words, counts))").toDF(
            "word", "count"
        )


def train_language_model(
    docs: DataFrame,
    order: int = 2,
    bits_per_entry: int = 10,
    text_per_segment: int = 4 * MEGABYTE,
) -> LanguageModel:
    """Train a model by counting all n-grams of up to ``order`` tokens in ``docs``.

    Null text is treated as empty and yields only the end token. Rows are not deduplicated. With
    ``bits_per_entry=10``, about 2% of lookups overestimate the count by one quantization level.
    """
    if min(order, bits_per_entry, text_per_segment) < 1:
        raise ValueError("All parameters must be positive")
    texts = docs.select(text_bytes().alias("data"))
    row_count, total_bytes = _count_rows_and_bytes(texts)
    segment_count = total_bytes * max(order - 1, 1) // text_per_segment + 1
    partial_counts_df = texts.mapInArrow(
        partial(_count_ngrams, order, segment_count), _COUNTS_SCHEMA
    )
    partitioned_df = partial_counts_df.repartition("segment").sortWithinPartitions(
        "segment"
    )
    segments_df = partitioned_df.mapInArrow(
        partial(_build_segments, bits_per_entry), _SEGMENTS_SCHEMA
    )
    materialized = _save_with_small_batches(
        docs.sparkSession,
        lambda: segments_df,
        filter_bytes=F.sum(F.length("blocks")),
        tokens=F.sum(
            F.aggregate("counts", F.lit(0).cast("long"), lambda acc, count: acc + count)
        ),
        vocabulary=F.sum(F.size("words")),
    )
    totals = {name: total or 0 for name, total in materialized.figures.items()}
    return LanguageModel(
        materialized.rows, segment_count, order=order, texts=row_count, **totals
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    prior: float = 1000.0,
    broadcast_bytes: int = 128 * MEGABYTE,
    broadcast_words: int = 1 << 20,
) -> DataFrame:
    """Score ``docs`` and return one row per input row, with these columns:

    - ``doc_id``: passed through unchanged, including nulls and duplicates;
    - ``n_tokens`` and ``n_known``: the number of tokens, and how many of them were seen in training;
    - ``base_score``: the log10 probability of the text under exact unigram counts with add-0.5 smoothing;
    - ``score``: its log10 probability under the filter's counts. A token's conditional probability is
      ``(count + prior * p) / (context_count + prior)``, where ``p`` is the next lower-order probability;
    - ``perplexity``: the per-token perplexity derived from ``score``.

    Null text is treated as empty, and other columns are ignored. A model trained on an empty corpus
    assigns probability 1 to every text. ``broadcast_bytes`` and ``broadcast_words`` only limit how much
    is broadcast and do not affect the results.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select("doc_id", text_bytes().alias("data"))
    smoothed_total = model.tokens + _PSEUDO_COUNT * (model.vocabulary + 1)
    common_words_bc = sc.broadcast(_get_most_common_words(model, broadcast_words))
    score_fn = partial(_score_batch, model.order, smoothed_total, model.texts, prior)
    schema = f"doc_id {texts.dtypes[0][1]}, {_SCORES_SCHEMA}"

    def compute_scores() -> DataFrame:
        strategy = (
            _score_with_broadcast_filter
            if model.filter_bytes <= broadcast_bytes
            else _score_with_partitioned_filter
        )
        scores_df = strategy(
            texts,
            model,
            lambda batch, levels_of: score_fn(common_words_bc.value, batch, levels_of),
            schema,
        )
        return scores_df.withColumn("row", F.monotonically_increasing_id())

    scores_df = _save_with_small_batches(docs.sparkSession, compute_scores).rows
    # Only words too rare to be broadcast need a join to look up their exact counts.
    rare_by_row = skew_join(
        scores_df.select("row", F.explode("rare").alias("word")),
        model.word_counts(),
        "word",
    ).groupBy("row")
    log_ratio_to_unseen = F.log10(F.col("count") / _PSEUDO_COUNT + 1)
    rare_by_row = rare_by_row.agg(
        F.count("*").alias("n_rare"), F.sum(log_ratio_to_unseen).alias("rare_score")
    )
    unseen_score = F.col("n_tokens") * math.log10(_PSEUDO_COUNT / smoothed_total)
    return (
        scores_df.join(rare_by_row, "row", "left")
        .fillna(0, ["n_rare", "rare_score"])
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_common") + F.col("n_rare")).alias("n_known"),
            (unseen_score + F.col("common_score") + F.col("rare_score")).alias(
                "base_score"
            ),
            "score",
            F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
        )
    )


def _save_with_small_batches(
    spark: SparkSession, build_df: Callable[[], DataFrame], **metrics: Column
) -> scratch.MaterializedResult:
    with preferring(spark, _SMALL_BATCH_CONF):
        return scratch.materialize_and_clean_up(spark, build_df, **metrics)


def _count_rows_and_bytes(texts: DataFrame) -> tuple[int, int]:
    row_count, total_bytes = texts.agg(
        F.count("*"), F.sum(F.length("data") + 8)
    ).first()
    return row_count, total_bytes or 0


def _compute_ngram_keys(
    texts: RaggedArray, order: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's tokens and the keys of the n-grams ending at each token, one row per n up to ``order``."""
    words = hash_words(lower_case(texts))
    tokens = RaggedArray.of(
        np.insert(words.values | _LOW_BIT, words.offsets[1:], _END_TOKEN_HASH),
        words.lengths + 1,
    )
    keys = [tokens.values]
    while len(keys) < order:
        keys.append(
            mix64(
                _lag_values(
                    tokens, keys[-1], _START_TOKEN_HASH + np.uint64(2 * len(keys))
                )
                * HASH_MULTIPLIER
                + keys[0]
            )
            & ~_LOW_BIT
        )
    return tokens, np.stack(keys)


def _lag_values(
    tokens: RaggedArray, values: np.ndarray, fill_value: float
) -> np.ndarray:
    """Lag ``values`` by one token, using ``fill_value`` at the start of each text."""
    shifted = np.roll(values, 1)
    shifted[tokens.starts] = fill_value
    return shifted


def _group_by_segment(
    keys: np.ndarray, segment_count: int
) -> tuple[np.ndarray, RaggedArray]:
    """Group sorted keys by segment and return the segment IDs and each segment's keys."""
    segment_ids = bloom.get_segment_ids(keys, segment_count)
    group_starts = np.flatnonzero(run_start_mask(segment_ids))
    return segment_ids[group_starts], RaggedArray(
        keys, np.append(group_starts, len(keys))
    )


def _count_ngrams(
    order: int, segment_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in RaggedArray.from_arrow(batch["data"]).chunks(_CHUNK_BYTES):
            keys, counts = np.unique(
                _compute_ngram_keys(texts, order)[1], return_counts=True
            )
            segment_ids, keys_by_segment = _group_by_segment(keys, segment_count)
            # Only words need exact counts, so only their keys include the upper 32 bits in the shuffle.
            word_keys = keys_by_segment.where(keys & _LOW_BIT)
            yield pa.record_batch(
                {
                    "segment": segment_ids,
                    "fingerprints": keys_by_segment.holding(
                        bloom.fingerprints(keys)
                    ).to_binary(),
                    "upper_halves": word_keys.holding(
                        (word_keys.values >> _HALF_WIDTH_BITS).astype(np.uint32)
                    ).to_binary(),
                    "counts": keys_by_segment.holding(
                        counts.astype(np.uint32)
                    ).to_binary(),
                }
            )


def _build_segments(
    bits_per_entry: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        _build_segment_batch(partial_counts, bits_per_entry)
        for partial_counts in rebatch_by_key(batches, "segment", "counts", size=1)
    )


def _build_segment_batch(
    partial_counts: pa.RecordBatch, bits_per_entry: int
) -> pa.RecordBatch:
    keys = RaggedArray.from_arrow(
        partial_counts["fingerprints"], np.uint32
    ).values.astype(np.uint64)
    keys[np.flatnonzero(keys & _LOW_BIT)] |= (
        RaggedArray.from_arrow(partial_counts["upper_halves"], np.uint32).values
        << _HALF_WIDTH_BITS
    )
    sort_indices = np.argsort(keys)
    group_starts = np.flatnonzero(run_start_mask(keys[sort_indices]))
    counts = np.add.reduceat(
        RaggedArray.from_arrow(partial_counts["counts"], np.uint32).values[
            sort_indices
        ],
        group_starts,
        dtype=np.int64,
    )
    keys = keys[sort_indices[group_starts]]
    is_word = (keys & _LOW_BIT).astype(bool)
    return pa.record_batch(
        {
            "segment": partial_counts["segment"][:1],
            "blocks": [bloom.build_segment(keys, counts, bits_per_entry).tobytes()],
            "words": [keys[is_word].view(np.int64)],
            "counts": [counts[is_word]],
        }
    )


def _get_most_common_words(
    model: LanguageModel, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys and their counts for up to ``max_words`` top words, plus a max-value sentinel key."""
    words_df = model.word_counts().withColumn("band", F.floor(2 * F.log2("count")))
    band_sizes = words_df.groupBy("band").agg(F.count("*").alias("words")).collect()
    top_bands = [
        row.band
        for row in band_sizes
        if sum(other.words for other in band_sizes if other.band >= row.band)
        <= max_words
    ]
    table = (
        words_df.where(F.col("band").isin(top_bands)).select("word", "count").toArrow()
    )
    keys = table["word"].to_numpy().view(np.uint64)
    sort_indices = np.argsort(keys)
    return np.append(keys[sort_indices], ~np.uint64(0)), np.append(
        table["count"].to_numpy()[sort_indices], 0
    )


def _score_batch(
    order: int,
    total: float,
    training_texts: int,
    prior: float,
    common: tuple[np.ndarray, np.ndarray],
    batch: pa.RecordBatch,
    levels_of: Callable[[np.ndarray], np.ndarray],
) -> pa.RecordBatch:
    """Score a batch. ``levels_of`` probes the filter for the batch's distinct n-gram keys, in ascending order."""
    tokens, keys = _compute_ngram_keys(RaggedArray.from_arrow(batch["data"]), order)
    distinct_keys, inverse_indices = np.unique(keys, return_inverse=True)
    estimates = bloom.COUNT_BY_LEVEL[levels_of(distinct_keys)[inverse_indices]]

    counts = estimates[0]
    probabilities = (counts + _PSEUDO_COUNT) / total
    for estimate in estimates[1:]:
        context_counts = _lag_values(tokens, counts, training_texts)
        # An n-gram cannot be more frequent than its prefix or suffix. This cap corrects most filter errors.
        counts = np.minimum(estimate, np.minimum(context_counts, counts))
        probabilities = (counts + prior * probabilities) / (context_counts + prior)

    common_keys, common_counts = common
    positions = np.searchsorted(common_keys, distinct_keys)
    exact_counts = np.where(
        common_keys[positions] == distinct_keys, common_counts[positions], 0
    )[inverse_indices[0]]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": tokens.lengths,
            "score": tokens.sums(np.log10(np.minimum(probabilities, 1))),
            "n_common": tokens.sums(exact_counts > 0),
            "common_score": tokens.sums(np.log10(exact_counts / _PSEUDO_COUNT + 1)),
            "rare": tokens.holding(tokens.values.view(np.int64))
            .where(exact_counts == 0)
            .to_lists(),
        }
    )


def _score_with_broadcast_filter(
    texts: DataFrame, model: LanguageModel, score: Callable, schema: str
) -> DataFrame:
    filter_bc = texts.sparkSession.sparkContext.broadcast(_collect_filter(model))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, _ in RaggedArray.from_arrow(batch["data"]).chunks(
                _CHUNK_BYTES
            ):
                yield score(
                    batch[row_slice],
                    partial(bloom.probe, RaggedArray(*filter_bc.value)),
                )

    return texts.mapInArrow(score_partition, schema)


def _collect_filter(model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Collect the filter to the driver as blocks and segment offsets. A segment with no keys gets one empty block."""
    block_counts = np.ones(model.segment_count, np.int64)
    for segment_id, size_bytes in model.segments.select(
        "segment", F.length("blocks")
    ).collect():
        block_counts[segment_id] = size_bytes // 8
    bloom_filter = RaggedArray.of(np.zeros(block_counts.sum(), np.uint64), block_counts)
    for segment_id, blocks in model.segments.select(
        "segment", "blocks"
    ).toLocalIterator():
        bloom_filter.values[
            bloom_filter.offsets[segment_id] : bloom_filter.offsets[segment_id + 1]
        ] = np.frombuffer(blocks, np.uint64)
    return bloom_filter.values, bloom_filter.offsets


def _score_with_partitioned_filter(
    texts: DataFrame, model: LanguageModel, score: Callable, schema: str
) -> DataFrame:
    order = model.order
    segment_count = model.segment_count
    bundle_count = _count_rows_and_bytes(texts)[1] // _CHUNK_BYTES + 1
    # Replicate segments to avoid overloading their tasks when the input is much larger than the training corpus.
    replica_count = math.ceil(bundle_count / (8 * segment_count))
    bundle_id = F.pmod(F.xxhash64("doc_id", "data"), F.lit(bundle_count))
    texts_by_bundle = texts.withColumn("bundle", bundle_id).groupBy("bundle")

    def build_probe_requests(bundle: pa.Table) -> pa.Table:
        keys = np.sort(
            _compute_ngram_keys(RaggedArray.from_arrow(bundle["data"]), order)[1],
            axis=None,
        )
        segment_ids, keys_by_segment = _group_by_segment(
            keys[run_start_mask(keys)], segment_count
        )
        bundle_ids = pa.repeat(bundle["bundle"][0], len(segment_ids))
        fingerprints = keys_by_segment.holding(
            bloom.fingerprints(keys_by_segment.values)
        ).to_binary()
        return pa.table(
            {"bundle": bundle_ids, "segment": segment_ids, "fingerprints": fingerprints}
        )

    def probe_segment(probe_requests: pa.Table, segment: pa.Table) -> pa.Table:
        blocks = RaggedArray.from_arrow(
            segment["blocks"] if len(segment) else pa.array([bytes(8)]), np.uint64
        )
        fingerprints = RaggedArray.from_arrow(probe_requests["fingerprints"], np.uint32)
        levels = fingerprints.holding(
            bloom.probe(blocks, fingerprints.values)
        ).to_binary()
        return probe_requests.select(["bundle", "segment"]).append_column(
            "levels", levels
        )

    def score_bundle(bundle: pa.Table, probe_results: pa.Table) -> pa.Table:
        levels = RaggedArray.from_arrow(
            probe_results.sort_by("segment")["levels"]
        ).values
        return pa.table(
            score(pa.concat_batches(bundle.to_batches()), lambda keys: levels)
        )

    probe_requests = texts_by_bundle.applyInArrow(
        build_probe_requests, "bundle long, segment long, fingerprints binary"
    )
    probe_requests = probe_requests.withColumn(
        "replica", F.col("bundle") % replica_count
    ).groupBy("segment", "replica")
    segment_replicas_df = model.segments.selectExpr(
        "segment", "blocks", f"explode(sequence(0L, {replica_count - 1})) AS replica"
    )
    probe_results = probe_requests.cogroup(
        segment_replicas_df.groupBy("segment", "replica")
    )
    probe_results = probe_results.applyInArrow(
        probe_segment, "bundle long, segment long, levels binary"
    )
    return texts_by_bundle.cogroup(probe_results.groupBy("bundle")).applyInArrow(
        score_bundle, schema
    )
