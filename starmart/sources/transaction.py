"""Transactional writes for one job. Each goes to a new directory, invisible to readers until the job commits."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import replace
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.operators.stack import union_by_name
from starmart.session import get_shuffle_partitions
from starmart.settings import CHUNK_ROWS, RANGE_KEYS
from starmart.sources.files import HadoopDirectory
from starmart.sources.tables import PERIODS_PER_KEY_RANGE, TableStorage, Tables
from starmart.table import KeyRanges, Table

Counts = dict[str, Any]

# Glob for the write directories under the warehouse root: <table name>/<random id>.
WRITE_DIR_GLOB = "*/" + "[0-9a-f]" * 32

_KEY_RANGE_COLUMN = "key_range"

# monotonically_increasing_id() stores the row index within a task in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33

# A source is partitioned without a shuffle if that produces at most this multiple of the ideal file count.
_MAX_SCATTER = 4


def conform_to_schema(rows: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Select the table's columns, computing derived ones and casting all to their declared types."""
    columns = [
        f"cast({f.derived or f'`{f.name}`'} AS {f.type}) AS `{f.name}`"
        for f in table.fields
    ]
    return rows.selectExpr(*columns, *extra_columns)


class Transaction(Tables):
    """A running job's view of the tables, including its own uncommitted writes.

    Every write returns the number of ``rows`` written. ``notes`` holds small JSON metadata values
    that are committed with the tables. Different tables may be written concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: HadoopDirectory,
        storage: dict[str, TableStorage],
        notes: dict[str, Any],
    ) -> None:
        super().__init__(spark, storage)
        self.notes = notes
        self._root = root

    def start_over(self, storage: dict[str, TableStorage]) -> None:
        """Reset the tables to ``storage`` and clear all notes. No files are modified."""
        self.storage = dict(storage)
        self.notes.clear()

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        *,
        arranged: bool = False,
        **metrics: Column,
    ) -> Counts:
        """Overwrite the table with ``rows``. ``metrics`` are small aggregates observed during the write.

        Set ``arranged`` to skip the shuffle if the rows are already clustered so that each task holds few partitions.
        """
        return self._write(table, self._spread(table, rows, arranged), [], **metrics)

    def append(self, table: Table, rows: DataFrame) -> Counts:
        """Append ``rows`` to the table."""
        return self._write(table, self._spread(table, rows), self._own(table).folders)

    def append_with_new_keys(
        self, table: Table, rows: DataFrame, row_count: int = 0
    ) -> Counts:
        """Append ``rows`` with unique surrogate keys above all previous ones. Keys are unordered and may have gaps.

        The task that writes a row also assigns its key, so task retries cannot cause collisions. Keys
        are interleaved across tasks, so at worst each row consumes as many keys as the maximum task count.
        Pass ``row_count`` to scale that maximum with the input, so that no task has to sort too many rows.
        """
        storage = self._own(table)
        num_chunks = row_count // CHUNK_ROWS.of(self.spark)
        max_tasks = max(
            get_shuffle_partitions(self.spark),
            self.spark.sparkContext.defaultParallelism,
            num_chunks,
        )
        index_in_task = F.monotonically_increasing_id() % _ROWS_PER_TASK
        key = (
            index_in_task * max_tasks
            + F.spark_partition_id()
            + (self.last_key(table) + 1)
        )
        return self._write(
            table,
            self._spread(table, rows).coalesce(max_tasks).withColumn(table.key, key),
            storage.folders,
        )

    def new_folder(self, table: Table) -> str:
        """Return a unique output path for ``table``."""
        return f"{self._root.path}/{table.name}/{uuid4().hex}"

    def replace_partitions(
        self,
        table: Table,
        partitions: Collection[int],
        rows: DataFrame,
        *,
        arranged: bool = False,
        **metrics: Column,
    ) -> Counts:
        """Truncate ``partitions`` and append ``rows``, which may also belong to other partitions."""
        retained_dirs = self._folders_outside(table, partitions)
        return self._write(
            table, self._spread(table, rows, arranged), retained_dirs, **metrics
        )

    def rewrite(
        self,
        table: Table,
        partitions: Collection[int],
        transform: Callable[[DataFrame], DataFrame],
        *append_dfs: DataFrame,
        shuffles: bool = True,
        **metrics: Column,
    ) -> Counts:
        """Rewrite ``partitions`` by applying ``transform`` to their rows, and append ``append_dfs``.

        ``shuffles`` says whether ``transform`` shuffles. If not, each task rewrites the files it read, with no shuffle.
        A table still backed by its external source is transformed in full, so that the same write also
        partitions it. ``transform`` must therefore pass unaffected rows through unchanged.
        """
        if self.storage_of(table).source:
            transformed_df = transform(self.read(table))
            retained_dirs = []
            shuffles = shuffles or not self._is_large_and_arranged(table)
        else:
            transformed_df = transform(self.read_partitions(table, partitions))
            retained_dirs = self._folders_outside(table, partitions)
        if shuffles:
            output_df = self._spread(
                table, union_by_name([transformed_df, *append_dfs])
            )
        else:
            output_df = union_by_name(
                [
                    self._with_folders(table, transformed_df),
                    *(self._spread(table, df) for df in append_dfs),
                ]
            )
        return self._write(table, output_df, retained_dirs, **metrics)

    def _is_large_and_arranged(self, table: Table) -> bool:
        """Return whether multiple tasks read the table and each spans few partitions. Scans only key columns."""
        if not table.key or self.key_span(table).rows <= RANGE_KEYS.of(self.spark):
            return False
        task_partitions_df = (
            self.read(table)
            .selectExpr(
                "spark_partition_id() AS task", f"{self.partition(table)} AS part"
            )
            .distinct()
        )
        num_files, num_tasks, num_partitions = task_partitions_df.agg(
            F.count("*"), F.count_distinct("task"), F.count_distinct("part")
        ).first()
        return num_tasks > 1 and num_files <= _MAX_SCATTER * (
            num_tasks + num_partitions
        )

    def _folders_outside(
        self, table: Table, partitions: Collection[int]
    ) -> list[tuple[int, str]]:
        excluded = set(partitions)
        return [
            (partition, path)
            for partition, path in self._own(table).folders
            if partition not in excluded
        ]

    def _own(self, table: Table) -> TableStorage:
        """Return the table's storage, first copying the table into the warehouse if it is still external."""
        if self.storage_of(table).source:
            self.replace(table, self.read(table))
        return self.storage_of(table)

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        kept: list[tuple[int, str]],
        **metrics: Column,
    ) -> Counts:
        path = self.new_folder(table)
        ranges = list(self.key_ranges(table)) if table.ranged_by else None
        metrics["rows"] = F.count("*")
        if table.key:
            metrics["last_key"] = F.max(table.key)
        observation = Observation()
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )

        if partition_cols := _partition_columns(table):
            conform_to_schema(rows, table, *partition_cols).sortWithinPartitions(
                *partition_cols, *table.sort
            ).write.parquet(path, partitionBy=partition_cols)
            directories = sorted(
                HadoopDirectory(self.spark, path).find(
                    "/".join(f"{name}=*" for name in partition_cols)
                )
            )
            written_dirs = [
                (_parse_partition_number(directory, len(partition_cols)), directory)
                for directory in directories
            ]
        else:
            conform_to_schema(rows, table).write.parquet(path)
            written_dirs = [(0, path)]

        counts = dict(observation.get)
        max_keys = (self.storage_of(table).last_key, counts.pop("last_key", None))
        last_key = max((key for key in max_keys if key is not None), default=None)
        directories = kept + written_dirs if counts["rows"] else kept
        self.storage[table.name] = TableStorage(
            None, directories, last_key, {f.name: f.type for f in table.fields}, ranges
        )
        return counts

    def key_ranges(self, table: Table) -> KeyRanges:
        """Return the table's key ranges, pinned on first use so that partition numbers are consistent within a job."""
        ranges = super().key_ranges(table)
        if not self.storage_of(table).ranges:
            self.storage[table.name] = replace(
                self.storage_of(table), ranges=list(ranges)
            )
        return ranges

    def _with_folders(self, table: Table, rows: DataFrame) -> DataFrame:
        if table.ranged_by:
            rows = rows.withColumn(
                _KEY_RANGE_COLUMN,
                F.expr(self.key_ranges(table).number(table.ranged_by)),
            )
        return (
            rows.withColumn(table.layout.folder, F.expr(table.layout.partition))
            if table.layout
            else rows
        )

    def _spread(
        self, table: Table, rows: DataFrame, arranged: bool = False
    ) -> DataFrame:
        """Rebalance rows so that each task writes few partitions and large partitions are split across tasks."""
        partition_cols = _partition_columns(table)
        rows = self._with_folders(table, rows)
        return (
            rows.hint("rebalance", *partition_cols)
            if partition_cols and not arranged
            else rows
        )


def _partition_columns(table: Table) -> list[str]:
    return [_KEY_RANGE_COLUMN] * bool(table.ranged_by) + (
        [table.layout.folder] if table.layout else []
    )


def _parse_partition_number(path: str, depth: int) -> int:
    values = dict(segment.split("=") for segment in path.split("/")[-depth:])
    return int(values.pop(_KEY_RANGE_COLUMN, 0)) * PERIODS_PER_KEY_RANGE + sum(
        map(int, values.values())
    )
