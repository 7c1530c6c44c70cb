"""DataFrame helpers shared by the corpus operators.

Processing is keyed by a digest of the text, never by ``doc_id``, so exact duplicates are processed once and
null or duplicate ids cannot conflate documents. The caller's other columns pass through under temporary names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.llm.arrays import RaggedArray
from starmart.operators.joins import skew_join
from starmart.operators.stack import union_by_name

Columns = Mapping[str, np.ndarray | pa.Array]

MEGABYTE = 1 << 20


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def text_bytes(column: str = "text") -> Column:
    return text_or_empty(column).cast("binary")


def compute_digest(data: Column) -> Column:
    """Return the first 128 bits of SHA-256, enough to make collisions negligible at any corpus size."""
    return F.unhex(F.substring(F.sha2(data, 256), 1, 32))


def text_digest() -> Column:
    """Return the text digest, made non-nullable so that joins do not infer a null filter that recomputes it."""
    return F.coalesce(compute_digest(text_bytes()), F.lit(b""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def stash_columns(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Add ``extra_cols`` and give the original columns temporary names to avoid collisions. See `restore_columns`."""
    return docs.select("*", *extra_cols.values()).toDF(
        *(f"aside_{i}" for i in range(len(docs.columns))), *extra_cols
    )


def stashed_column_name(docs: DataFrame, name: str) -> str:
    """Return the temporary name that `stash_columns` gives a column of ``docs``."""
    return f"aside_{[column.lower() for column in docs.columns].index(name)}"


def restore_columns(docs: DataFrame, rows: DataFrame, **added: Column) -> DataFrame:
    """Restore the columns of ``docs`` stashed in ``rows`` and append ``added``, replacing same-named columns."""
    original_names = {
        f"aside_{i}": name
        for i, name in enumerate(docs.columns)
        if name.lower() not in added
    }
    return rows.select(*original_names, *added.values()).toDF(
        *original_names.values(), *added
    )


def join_on_text_digest(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Apply `stash_columns` to ``docs`` and left-join ``results`` on the text ``digest``."""
    return skew_join(
        stash_columns(docs, digest=text_digest()), results, "digest", "left"
    )


def with_computed_columns(
    docs: DataFrame,
    source: Column,
    compute: Callable[[RaggedArray], Columns],
    schema: str,
    chunk_size: int = MEGABYTE,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to chunks of ``source``, which must not contain nulls.

    Only ``source`` is sent to Python. Task memory scales with the larger of the chunk size and the longest row.
    """
    result_type = StructType.fromDDL(schema)
    names = result_type.names

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, chunk in RaggedArray.from_arrow(batch).chunks(chunk_size):
                columns = compute(chunk)
                yield pa.StructArray.from_arrays(
                    [columns[name] for name in names], names
                )

    # Mark the UDF nondeterministic so that the optimizer does not re-evaluate it for a downstream filter.
    compute_udf = F.arrow_udf(compute_batches, result_type).asNondeterministic()
    rows = stash_columns(docs, result=compute_udf(source))
    return restore_columns(
        docs, rows, **{name: F.col("result")[name] for name in names}
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, rows_per_class: int
) -> DataFrame:
    """Sample up to ``rows_per_class`` documents per class (0 and 1) as ``doc_id``, ``label`` and ``text``.

    Sampling is by a hash of the id, so it is deterministic. Null ids and labels are dropped.
    Duplicate ids are reduced to one row with the maximum label and the minimum text.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    valid_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = union_by_name(
        valid_labels.where(F.col("label") == value)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows_per_class)
        for value in (0, 1)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
