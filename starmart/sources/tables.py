"""Read access to a consistent snapshot of all tables."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import to_date_key
from starmart.functions.logic import is_in
from starmart.schemas import INPUT_TABLES, STORED_TABLES, TABLES
from starmart.session import preferring
from starmart.settings import RANGE_KEYS
from starmart.table import FIRST_DAY_KEY, LAST_DAY_KEY, Field, KeyRanges, Table

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Partition number = key range * PERIODS_PER_KEY_RANGE + the partition value from the table's layout.
PERIODS_PER_KEY_RANGE = 100_000_000


class KeySpan(NamedTuple):
    rows: int
    lowest: int
    highest: int


@dataclass(frozen=True)
class TableStorage:
    """The storage location and metadata of a table.

    Data is stored either in ``source``, an external read-only Parquet path, or in ``folders``, a list
    of (partition number, path) pairs. ``last_key`` is the highest surrogate key assigned, and
    ``columns`` maps the written column names to their types. ``ranges`` holds the table's
    `KeyRanges`, and ``buckets`` is the bucket count of an id table.
    """

    source: str | None = None
    folders: list[tuple[int, str]] = field(default_factory=list)
    last_key: int | None = None
    columns: dict[str, str] = field(default_factory=dict)
    ranges: list[int] | None = None
    buckets: int | None = None


def get_partition_period(partition: int) -> int:
    """Return the day, month or hash bucket encoded in a partition number."""
    return partition % PERIODS_PER_KEY_RANGE


class Tables:
    """A point-in-time snapshot of the tables. A table that was never written reads as empty.

    ``warehouse`` is the root path of the warehouse that they belong to, if any.
    """

    def __init__(
        self,
        spark: SparkSession,
        storage: dict[str, TableStorage],
        warehouse: str | None = None,
    ) -> None:
        self.spark = spark
        self.storage = dict(storage)
        self.warehouse = warehouse
        self._source_spans: dict[str, KeySpan] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, directory: str) -> Tables:
        """Open the tables and feeds stored in ``directory`` as ``<name>.parquet``."""
        return cls(
            spark,
            {
                table.name: TableStorage(f"{directory}/{table.name}.parquet")
                for table in INPUT_TABLES
            },
        )

    def including(self, other: Tables, tables: Collection[Table]) -> Tables:
        """Return a copy of this snapshot with ``tables`` taken from ``other``."""
        return Tables(
            self.spark,
            self.storage | {table.name: other.storage_of(table) for table in tables},
        )

    def storage_of(self, table: Table) -> TableStorage:
        return self.storage.get(table.name, TableStorage())

    def is_empty(self, table: Table) -> bool:
        """Return whether the table is known to be empty from its metadata alone."""
        storage = self.storage_of(table)
        return not storage.source and not storage.folders

    def read(self, table: Table) -> DataFrame:
        return self._scan(table, lambda partition: True)

    def read_all(self, *tables: Table) -> list[DataFrame]:
        return [self.read(table) for table in tables]

    def read_by_name(self, name: str) -> DataFrame:
        """Read a declared table, or a job result stored under ``name``."""
        if name in TABLES:
            return self.read(TABLES[name])
        return self.read(
            Table(
                name,
                tuple(Field(*column) for column in self.storage[name].columns.items()),
            )
        )

    def partition(self, table: Table) -> str:
        """Return the SQL expression for a row's partition number in ``table``."""
        period = table.layout.partition if table.layout else "0"
        return (
            f"{self.key_ranges(table).number(table.ranged_by)} * {PERIODS_PER_KEY_RANGE} + {period}"
            if table.ranged_by
            else period
        )

    def partitions_where(self, table: Table, condition: Column | None = None) -> Column:
        """Return an aggregate of the rows' distinct partition numbers, optionally filtered by ``condition``."""
        partition = F.expr(self.partition(table))
        return F.collect_set(
            partition if condition is None else F.when(condition, partition)
        )

    def read_partitions(self, table: Table, partitions: Collection[int]) -> DataFrame:
        """Read the given partitions, pruning the others before file listing."""
        selected_partitions = set(partitions)
        df = self._scan(table, lambda partition: partition in selected_partitions)
        return (
            df.where(is_in(self.partition(table), selected_partitions))
            if self.storage_of(table).source
            else df
        )

    def read_days(self, table: Table, day_keys: Collection[int]) -> DataFrame:
        """Read the given days from a date-partitioned table."""
        periods = set(map(table.layout.partition_of, day_keys))
        df = self._scan(
            table, lambda partition: get_partition_period(partition) in periods
        )
        return df.where(is_in(table.layout.column, day_keys))

    def read_above(self, table: Table, key: int) -> DataFrame:
        """Read the rows of a range-partitioned table whose key is greater than ``key``."""
        min_range = self.key_ranges(table).first_above(key)
        return self._scan(
            table, lambda partition: partition // PERIODS_PER_KEY_RANGE >= min_range
        ).where(F.col(table.ranged_by) > key)

    def read_period(
        self, table: Table, first: date | None = None, last: date | None = None
    ) -> DataFrame:
        """Read a date-partitioned table from ``first`` to ``last``, inclusive."""
        layout = table.layout
        min_period = layout.partition_of(to_date_key(first) if first else FIRST_DAY_KEY)
        max_period = layout.partition_of(to_date_key(last) if last else LAST_DAY_KEY)
        df = self._scan(
            table,
            lambda partition: min_period
            <= get_partition_period(partition)
            <= max_period,
        )
        if first:
            df = df.where(F.col(layout.column) >= to_date_key(first))
        if last:
            df = df.where(F.col(layout.column) <= to_date_key(last))
        return df

    def last_key(self, table: Table) -> int:
        """Return the table's highest surrogate key, or 0 if it has never had any rows."""
        storage = self.storage_of(table)
        return self.key_span(table).highest if storage.source else storage.last_key or 0

    def key_span(self, table: Table) -> KeySpan:
        """Return the row count and min and max key, all 0 if empty. Cached for sources, which are immutable."""
        source = self.storage_of(table).source
        if source in self._source_spans:
            return self._source_spans[source]
        stats = (
            self.read(table)
            .agg(F.count("*"), F.min(table.key), F.max(table.key))
            .first()
        )
        span = KeySpan(*(value or 0 for value in stats))
        if source:
            self._source_spans[source] = span
        return span

    def key_ranges(self, table: Table) -> KeyRanges:
        """Return the table's key ranges. Before its first write, derive them from the table that owns its key."""
        if stored_ranges := self.storage_of(table).ranges:
            return KeyRanges(*stored_ranges)
        width = RANGE_KEYS.of(self.spark)
        row_count, min_key, max_key = self.key_span(
            next(owner for owner in STORED_TABLES if owner.key == table.ranged_by)
        )
        if not row_count:
            return KeyRanges(width, -1, width)
        if self.storage_of(table).folders:
            # Partitions written without key ranges belong to range 0, so that range must span all their keys.
            return KeyRanges(width, max_key, 2**63 - 1)
        return KeyRanges(
            width,
            max_key,
            min(width * ((max_key - min_key) // row_count + 1), 2**63 - 1),
        )

    def _scan(self, table: Table, partition_filter: Callable[[int], bool]) -> DataFrame:
        storage = self.storage_of(table)
        reader = self.spark.read.schema(table.schema)
        if storage.source:
            derived_columns = {
                f.name: F.expr(f.derived).cast(f.type)
                for f in table.fields
                if f.derived
            }
            df = reader.parquet(storage.source)
            return df.withColumns(derived_columns) if derived_columns else df
        paths = [
            path for partition, path in storage.folders if partition_filter(partition)
        ]
        if not paths:
            null_columns = ", ".join(
                f"cast(NULL AS {f.type}) AS `{f.name}`" for f in table.fields
            )
            return self.spark.sql(f"SELECT {null_columns} WHERE false")
        # Use one listing task per core; Spark's default of one per directory is mostly overhead.
        with preferring(
            self.spark,
            {_LISTING_PARALLELISM_KEY: str(self.spark.sparkContext.defaultParallelism)},
        ):
            return reader.parquet(*paths)
