"""Detect short benchmark items in long documents with a size-partitioned MinHash containment search.

Each of an item's lowest shingle hashes occurs in a document with probability equal to the item's
containment in it, regardless of document length. Items are partitioned by size, and each partition
uses the smallest bottom-k sketch with no false negatives: a document that meets the threshold for the
partition's largest item must still match two sketch values. Candidates are then verified on shingle text.

Hashes shared by several items rank last, which keeps question templates out of the sketches. Otherwise
every document that quotes a template would be paired with every item that uses it.

The search uses only DataFrame expressions. Only a document's sketch hits are shuffled, unless the
benchmark is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import (
    join_on_text_digest,
    let,
    restore_columns,
    text_digest,
    text_or_empty,
)
from starmart.operators.joins import (
    broadcast_if_small,
    prefilter_by_batch_keys,
    skew_join,
)
from starmart.sources import scratch

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# A single hit could come from any common phrase.
_MIN_SKETCH_HITS = 2


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add ``leaks``: the ``item_id`` and ``containment`` of each benchmark item in the document, sorted by id.

    An item matches a document that contains at least ``threshold`` of its distinct ``width``-word shingles.
    Words are lowercased runs of letters and digits, so punctuation and line breaks are ignored.
    An item shorter than ``width`` words must occur in full. Items and texts that are null or have no words
    never match, and an empty benchmark flags nothing. Items that share an id, even a null one, are searched
    separately and reported once with their maximum containment. All rows are preserved, document ids are
    ignored, and an existing ``leaks`` column is replaced.
    """
    leaks = _find_leaks_per_text(docs, benchmark, width, threshold)
    empty_array = F.array().cast(leaks.schema["leaks"].dataType)
    return restore_columns(
        docs, join_on_text_digest(docs, leaks), leaks=F.coalesce("leaks", empty_array)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop the rows in which `find_leaks` finds a benchmark item, leaving the rest unchanged."""
    return restore_columns(
        docs,
        join_on_text_digest(
            docs, _find_leaks_per_text(docs, benchmark, width, threshold)
        ).where("leaks IS NULL"),
    )


def _find_leaks_per_text(
    docs: DataFrame, benchmark: DataFrame, width: int, threshold: float
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be positive, and the threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(text_digest().alias("digest"), text_or_empty().alias("text"))

    def search() -> DataFrame:
        items = scratch.save(
            _prepare_benchmark_items(benchmark, width), widths=F.collect_set("width")
        )
        widths = sorted(items.figures["widths"] or [width])
        candidates = scratch.save(
            _find_candidates(
                texts, _build_sketch_index(items.rows, exact_threshold), widths
            )
        )
        return _verify_candidates(
            texts, items.rows, candidates, widths, exact_threshold
        )

    return scratch.materialize_and_clean_up(docs.sparkSession, search).rows


def _prepare_benchmark_items(benchmark: DataFrame, width: int) -> DataFrame:
    """Deduplicate the items and give each a surrogate key and its shingles, as text and as hashes."""
    words = (
        benchmark.select("item_id", _extract_words().alias("words"))
        .where(F.size("words") > 0)
        .distinct()
    )
    item_width = F.least(F.size("words"), F.lit(width))

    def build_item_shingles(combine: Callable[..., Column]) -> Column:
        branches = (
            F.when(item_width == n, _build_ngrams(F.col("words"), n, combine))
            for n in range(1, width + 1)
        )
        return F.array_distinct(F.coalesce(*branches))

    return words.select(
        F.monotonically_increasing_id().alias("item"),
        "item_id",
        item_width.alias("width"),
        build_item_shingles(_join_words).alias("shingles"),
        build_item_shingles(F.xxhash64).alias("hashes"),
    )


def _build_sketch_index(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each item's bottom-k hashes, ranking shared ones last, with its size partition's candidate thresholds."""
    numerator, denominator = threshold.as_integer_ratio()
    postings = items.select("item", F.explode("hashes").alias("hash"))
    postings = skew_join(
        postings, postings.groupBy("hash").agg(F.count("*").alias("holders")), "hash"
    )
    sorted_hashes = F.sort_array(F.collect_list(F.struct("holders", "hash")))["hash"]
    ranked = postings.groupBy("item").agg(sorted_hashes.alias("hashes"))
    # A size partition covers items with ``smallest`` to ``2 * smallest - 1`` shingles.
    partitioned = ranked.withColumn(
        "smallest", F.expr("shiftleft(1L, length(bin(size(hashes))) - 1)")
    )
    max_missing = f"(2 * smallest - 1) * {denominator - numerator} div {denominator}"
    min_overlap = f"(smallest * {numerator} + {denominator - 1}) div {denominator}"
    return partitioned.selectExpr(
        "item",
        f"{min_overlap} AS least_shingles",
        f"least({min_overlap}, {_MIN_SKETCH_HITS}) AS least_hits",
        f"explode(slice(hashes, 1, int({max_missing} + {_MIN_SKETCH_HITS}))) AS hash",
    )


def _find_candidates(
    texts: DataFrame, sketches: DataFrame, widths: Collection[int]
) -> DataFrame:
    index = scratch.save(sketches)
    hashed = texts.select(
        "digest",
        F.explode(F.array(_build_shingles(widths, F.xxhash64))).alias("hashes"),
    )
    probes = hashed.select("digest", F.size("hashes").alias("shingles"), "hashes")
    probes = probes.select("digest", "shingles", F.explode("hashes").alias("hash"))
    hits = probes.join(broadcast_if_small(index.rows, index.count), "hash").where(
        "shingles >= least_shingles"
    )
    hit_counts = hits.groupBy("digest", "item", "least_hits").agg(
        F.count_distinct("hash").alias("hits")
    )
    return hit_counts.where("hits >= least_hits").select("digest", "item")


def _verify_candidates(
    texts: DataFrame,
    items: DataFrame,
    candidates: scratch.MaterializedResult,
    widths: Collection[int],
    threshold: Fraction,
) -> DataFrame:
    """Verify candidates by exact containment. Each text is shingled once, regardless of duplicates or item count."""
    sized_items = items.select(
        "item", "item_id", F.size("shingles").cast("long").alias("size"), "shingles"
    )
    item_shingles = (
        skew_join(candidates.rows, sized_items, "item")
        .withColumn("shingle", F.explode("shingles"))
        .drop("shingles")
    )
    query_shingles = item_shingles.groupBy("digest").agg(
        F.collect_set("shingle").alias("asked")
    )
    candidate_texts = prefilter_by_batch_keys(
        texts, candidates.rows, "digest", candidates.count
    ).dropDuplicates(["digest"])
    matched_shingles = candidate_texts.join(query_shingles, "digest").select(
        "digest",
        F.explode(
            F.array_intersect(_build_shingles(widths, _join_words), "asked")
        ).alias("shingle"),
    )
    overlaps = (
        item_shingles.join(matched_shingles, ["digest", "shingle"], "left_semi")
        .groupBy("digest", "item", "item_id", "size")
        .count()
    )
    verified = overlaps.where(
        F.col("count") * threshold.denominator >= F.col("size") * threshold.numerator
    )
    scores = verified.groupBy("digest", "item_id").agg(
        F.max(F.col("count") / F.col("size")).alias("containment")
    )
    return scores.groupBy("digest").agg(
        F.sort_array(F.collect_list(F.struct("item_id", "containment"))).alias("leaks")
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)


def _build_shingles(widths: Collection[int], combine: Callable[..., Column]) -> Column:
    return let(
        _extract_words(),
        lambda words: F.concat(
            *(_build_ngrams(words, width, combine) for width in widths)
        ),
    )


def _build_ngrams(words: Column, width: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` words."""
    first_words = F.slice(words, 1, F.greatest(F.size(words) - (width - 1), F.lit(0)))
    return F.transform(
        first_words,
        lambda word, i: combine(word, *(F.get(words, i + k) for k in range(1, width))),
    )


def _join_words(*words: Column) -> Column:
    return F.concat_ws(" ", *words)
