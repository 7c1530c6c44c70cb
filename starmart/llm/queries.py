"""Named queries that run the corpus operators on a folder of ``documents``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.corpus import text_bytes
from starmart.llm.decontamination import find_leaks
from starmart.llm.jaccard import JaccardJoin
from starmart.llm.language_model import score_texts, train_language_model
from starmart.llm.licenses import scan_licenses
from starmart.llm.pieces import encode
from starmart.llm.quality import score_quality, train_quality_model
from starmart.llm.repeats import remove_repeats
from starmart.llm.sharding import assign_shards
from starmart.llm.token_counts import count_tokens
from starmart.llm.toxicity import score_toxicity, train_toxicity_model
from starmart.llm.vocabulary import load_vocabulary

_FOLDS = 5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def suffix_array_dedup(
    spark: SparkSession, folder: str, min_bytes: int = 200
) -> DataFrame:
    """Return each document's repeated spans, the number of bytes removed and a digest of the remaining bytes."""
    return remove_repeats(_read_documents(spark, folder), min_bytes).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        (F.length(text_bytes()) - F.length("kept_bytes"))
        .cast("long")
        .alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "repeats",
    )


def sentencepiece_round_trip(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's piece ids and whether they decode back to its text."""
    encoded = encode(
        _read_documents(spark, folder), load_vocabulary(model_path), verify=True
    )
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "round_trip"
    )


def token_counts(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count and size in bytes."""
    counts = count_tokens(_read_documents(spark, folder), load_vocabulary(model_path))
    return counts.select(
        "doc_id", "n_tokens", F.length(text_bytes()).cast("long").alias("n_bytes")
    )


def language_model_scores(
    spark: SparkSession, folder: str, held_out_fold: int = 1
) -> DataFrame:
    """Return each document's log10 probability under models trained on all but the held-out fold."""
    docs = _read_documents(spark, folder)
    held_out = _in_fold(held_out_fold)
    model = train_language_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum containment."""
    return find_leaks(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(F.array_max("leaks.containment"), F.lit(0.0)).alias("containment"),
        "leaks",
    )


def ngram_jaccard_join(
    spark: SparkSession, folder: str, width: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Return each document's shingle count and the minimum id in its near-duplicate cluster."""
    return (
        JaccardJoin(width, threshold)
        .groups(_read_documents(spark, folder))
        .drop("text")
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics, whether it fails the base rules and whether the quality filter keeps it."""
    docs = _read_documents(spark, folder)
    scored = score_quality(
        docs, train_quality_model(docs, read_table(spark, folder, "labels"))
    )
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select(
        "doc_id", *stat_columns, "base_failed", "kept", "quality_score"
    )


def balanced_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by bytes, so adding one requires a full repack."""
    return assign_shards(_read_documents(spark, folder), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses that each document names or quotes, as comma-separated labels."""
    scanned = scan_licenses(_read_documents(spark, folder)).drop("text")
    return scanned.withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    )


def toxicity_scores(
    spark: SparkSession, folder: str, held_out_fold: int = 0
) -> DataFrame:
    """Return each document's toxicity probability from a model trained without the held-out fold's labels."""
    docs = _read_documents(spark, folder)
    held_out = _in_fold(held_out_fold)
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _in_fold(fold: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % _FOLDS).eqNullSafe(fold)
