"""Convert raw documents to token ids, removing toxic text, near-duplicates, repeated passages and benchmark leaks.

Each stage takes a session, the previous stage's output, and the directory containing ``labels`` and
``benchmark``. All stages except the last preserve their input columns. Null and empty texts pass
every filter and produce no token ids, and an empty input produces an empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import drop_contaminated
from starmart.llm.jaccard import JaccardJoin
from starmart.llm.pieces import encode
from starmart.llm.queries import read_table
from starmart.llm.repeats import deduplicate_passages
from starmart.llm.toxicity import drop_toxic, train_toxicity_model
from starmart.llm.vocabulary import load_vocabulary
from starmart.session import preferring
from starmart.sources import scratch

# Python workers are reused across stages and retain the memory of their largest Arrow batch.
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH = "6m"


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a model on the labelled documents and drop all documents scored as toxic. No-op without labels."""
    _limit_batch_size(spark)
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping a single row with the lowest id per group."""
    return JaccardJoin(width=5, threshold=0.8).keep_one_per_group(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 200 bytes and recompute ``n_chars``."""
    deduplicated = deduplicate_passages(docs, min_bytes=200)
    lengths = {
        name: F.length("text").cast(data_type)
        for name, data_type in docs.dtypes
        if name == "n_chars"
    }
    return deduplicated.withColumns(
        {name: F.coalesce(length, name) for name, length in lengths.items()}
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its token count, token ids and a round-trip decoding flag."""
    encoded = encode(docs.select("doc_id", "text"), load_vocabulary(), verify=True)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "round_trip"
    )


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, for callers that write stage outputs outside `run`."""
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, _SMALL_BATCH)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet to shared storage and read back."""
    docs = read_table(spark, sf_dir, "documents")
    with preferring(spark, {_BATCH_BYTES: _SMALL_BATCH}):
        for _, stage in STAGES:
            docs = scratch.materialize_and_clean_up(
                spark, partial(stage, spark, docs, sf_dir)
            ).rows
    return docs
