"""Atomic multi-table commits on Parquet.

A job writes its output to new directories. It then commits a small versioned manifest that lists
the directories of each table. Readers use the latest manifest, so they see all of a job's tables
change together, and a job that fails midway changes nothing. Stored files are never overwritten
or deleted.

Only one application may write to a warehouse at a time. Its jobs and streams are serialized by a lock.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict
from threading import RLock
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starmart.session import preferring
from starmart.sources import catalog, scratch
from starmart.sources.files import HadoopDirectory
from starmart.sources.tables import TableStorage, Tables
from starmart.sources.transaction import WRITE_DIR_GLOB, Counts, Transaction
from starmart.table import Table

_VERSIONS_DIR = "_versions"
_STEPS = "steps"

_JOB_SETTINGS = {
    # Unlike the default INT96, this type has column statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Even a few rows can span hundreds of days, and one task is slow to write that many files.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    # Replaced files stay on disk, so better compression saves space on every rewrite.
    "spark.sql.parquet.compression.codec": "zstd",
    # A task that rewrites files sorts their rows, which take many times their on-disk size in memory.
    "spark.sql.files.maxPartitionBytes": "64MB",
}

# Merged into the counts of a job that was skipped because it had already been committed.
SKIPPED = {"skipped": True}

_WRITE_LOCKS: dict[str, RLock] = {}


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. This job had no effect and can be retried."""


class Step(NamedTuple):
    """The idempotency key for one execution of a recurring job, such as a streaming micro-batch."""

    name: str
    execution: str


class Warehouse:
    """The versioned tables stored under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._root = HadoopDirectory(spark, root)
        manifest_files = [
            name
            for name in self._root.names_in(_VERSIONS_DIR)
            if name.endswith(".json")
        ]
        self._seen = max(
            (int(name.removesuffix(".json")) for name in manifest_files), default=0
        )

    @property
    def root(self) -> str:
        return self._root.path

    @property
    def version(self) -> int:
        """The latest version, which equals the number of committed jobs."""
        while self._root.has(_version_file(self._seen + 1)):
            self._seen += 1
        return self._seen

    def tables(self) -> Tables:
        """Return the latest snapshot of the tables."""
        return Tables(self.spark, self._begin(self.version).storage, self.root)

    def notes(self) -> dict[str, Any]:
        """Return the metadata that jobs have committed with the tables."""
        return self._begin(self.version).notes

    def read(self, table: Table) -> DataFrame:
        return self.tables().read(table)

    def run(
        self,
        job: Callable[..., Counts],
        *args: Any,
        step: Step | None = None,
        **kwargs: Any,
    ) -> Counts:
        """Call ``job(transaction, *args, **kwargs)``, commit its writes and return its counts.

        If ``step`` matches the last execution recorded under its name, the job has already been committed:
        it is skipped, and the counts of that execution are returned, marked as `SKIPPED`.
        """
        with _WRITE_LOCKS.setdefault(self.root, RLock()):
            version = self.version
            transaction = self._begin(version)
            last_execution = (
                transaction.notes.get(_STEPS, {}).get(step.name) if step else None
            )
            if last_execution and last_execution["execution"] == step.execution:
                return last_execution["counts"] | SKIPPED
            with scratch.job_scope(self.spark), preferring(self.spark, _JOB_SETTINGS):
                counts = job(transaction, *args, **kwargs)
            if step:
                transaction.notes.setdefault(_STEPS, {})[step.name] = {
                    "execution": step.execution,
                    "counts": counts,
                }
            self._publish(version + 1, transaction)
            catalog.follow(Tables(self.spark, transaction.storage, self.root))
            return counts

    def unused_folders(self) -> list[str]:
        """List directories that the latest snapshot does not reference, for storage retention policies to expire."""
        referenced_dirs = {
            path
            for storage in self.tables().storage.values()
            for _, path in storage.folders
        }
        ancestor_dirs = {
            path.rsplit("/", levels)[0] for path in referenced_dirs for levels in (1, 2)
        }
        partition_dirs = [
            *self._root.find(f"{WRITE_DIR_GLOB}/*=*"),
            *self._root.find(f"{WRITE_DIR_GLOB}/*=*/*=*"),
        ]
        sibling_dirs = {
            path for path in partition_dirs if path.rpartition("/")[0] in ancestor_dirs
        }
        return sorted(
            {*self._root.find(WRITE_DIR_GLOB), *sibling_dirs}
            - ancestor_dirs
            - referenced_dirs
        )

    def _begin(self, version: int) -> Transaction:
        manifest = (
            json.loads(self._root.read_text(_version_file(version))) if version else {}
        )
        storage = {
            name: TableStorage(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }
        return Transaction(self.spark, self._root, storage, manifest.get("notes", {}))

    def _publish(self, version: int, transaction: Transaction) -> None:
        tables = {
            name: asdict(storage) for name, storage in transaction.storage.items()
        }
        manifest_json = json.dumps({"tables": tables, "notes": transaction.notes})
        try:
            self._root.publish_text(_version_file(version), manifest_json)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Version {version} of {self.root} already exists"
            ) from error


def _version_file(version: int) -> str:
    return f"{_VERSIONS_DIR}/{version:010d}.json"


def attach(tx: Transaction, tables: Tables) -> Counts:
    """Reset the warehouse to reference ``tables`` in place. Their files are not copied and are never modified."""
    tx.start_over(tables.storage)
    return {"tables": len(tx.storage)}


def open_tables(spark: SparkSession, location: str) -> Tables:
    """Open the tables at ``location``: a warehouse, or a plain directory of ``<name>.parquet`` files."""
    warehouse = Warehouse(spark, location)
    return (
        warehouse.tables()
        if warehouse.version
        else Tables.in_folder(spark, warehouse.root)
    )


def read_tables(spark: SparkSession, location: str, *tables: Table) -> list[DataFrame]:
    """Read ``tables`` from a single snapshot of ``location``."""
    return open_tables(spark, location).read_all(*tables)


def create_sandbox(spark: SparkSession, location: str) -> Warehouse:
    """Create a scratch warehouse for trial runs, initialized from the tables at ``location``."""
    warehouse = Warehouse(spark, scratch.new_folder(spark))
    warehouse.run(attach, open_tables(spark, location))
    return warehouse
