"""Table definitions: columns, constraints and storage layout."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

# Day keys outside these bounds are clamped to the first or last partition, so that invalid keys
# and incorrect clocks cannot inflate the partition count.
FIRST_DAY_KEY = 19000000
LAST_DAY_KEY = 22000000

# Sentinel for a column that defaults to the run timestamp.
RUN_TIME = object()


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``length`` is the maximum string length in characters, ``derived`` is the SQL expression of a
    computed column, and a ``hidden`` column is stored but omitted from the table's SQL definition.
    """

    name: str
    type: str
    length: int | None = None
    required: bool = False
    default: object = None
    derived: str | None = None
    is_json: bool = False
    hidden: bool = False


@dataclass(frozen=True)
class DatePartitioning:
    """Partitioning by the day or month of a ``yyyyMMdd`` column."""

    folder: str
    column: str
    divisor: int

    @classmethod
    def daily(cls, column: str) -> DatePartitioning:
        return cls("day", column, 1)

    @classmethod
    def monthly(cls, column: str) -> DatePartitioning:
        return cls("year_month", column, 100)

    @property
    def partition(self) -> str:
        """The SQL expression for a row's partition number."""
        return f"least(greatest({self.column}, {FIRST_DAY_KEY}), {LAST_DAY_KEY}) div {self.divisor}"

    def partition_of(self, day_key: int) -> int:
        return min(max(day_key, FIRST_DAY_KEY), LAST_DAY_KEY) // self.divisor


@dataclass(frozen=True)
class HashPartitioning:
    """Partitioning into a fixed number of buckets by the hash of a column."""

    folder: str
    column: str
    buckets: int

    @property
    def partition(self) -> str:
        """The SQL expression for a row's partition number."""
        return f"pmod(xxhash64({self.column}), {self.buckets})"


class KeyRanges(NamedTuple):
    """A mapping of keys to range partitions. Warehouse-generated keys are dense, with ``width`` keys per range.

    Imported keys, up to ``last_adopted``, may be sparse, so their ranges are proportionally wider.
    """

    width: int
    last_adopted: int
    adopted_width: int

    def number(self, column: str) -> str:
        """Return the SQL expression for a row's range number. Imported keys map to ranges 0 and below."""
        width, max_imported_key, imported_width = self
        imported_range = (
            f"{column} div {imported_width} - {max_imported_key}L div {imported_width}"
        )
        return f"if({column} > {max_imported_key}L, ({column} - {max_imported_key}L - 1) div {width} + 1, {imported_range})"

    def first_above(self, key: int) -> float:
        """Return a lower bound on the range number of any key greater than ``key``."""
        return (
            (key - self.last_adopted) // self.width + 1
            if key >= self.last_adopted
            else -math.inf
        )


@dataclass(frozen=True)
class Table:
    """A table or feed definition. ``key`` names its surrogate key, and ``sort`` is the sort order within its files.

    Setting ``ranged_by`` to a key column also partitions the table by `KeyRanges`, so that updating a
    row rewrites a bounded number of other rows.
    """

    name: str
    fields: tuple[Field, ...]
    key: str | None = None
    layout: DatePartitioning | HashPartitioning | None = None
    sort: tuple[str, ...] = ()
    ranged_by: str | None = None

    @classmethod
    def holding(cls, name: str, df: DataFrame) -> Table:
        """Define an unpartitioned table from the schema of ``df``, for a result that needs no explicit declaration."""
        return cls(
            name, tuple(Field(column, data_type) for column, data_type in df.dtypes)
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)
