"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized result survives executor loss, truncates the lineage of iterative jobs, and gives the planner
accurate size statistics. Row counts and other metrics are observed during the write, avoiding a second pass.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.session import preferring
from starmart.sources.files import HadoopDirectory

# Small row groups let the next step read with more tasks than were used for the write.
_WRITE_OPTIONS = {"parquet.block.size": str(4 * 1024 * 1024)}

# Without this, shuffle files from a completed write remain until its plan is garbage-collected.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_JOB_DIR: ContextVar[str | None] = ContextVar("job_folder", default=None)
_APPLICATION_DIRS: dict[str, str] = {}
_CLEANUP_STACKS: dict[str, ExitStack] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="starmart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession) -> str:
    """Return a unique temporary path on shared storage, scoped to the current job or else the application."""
    return f"{_JOB_DIR.get() or _get_application_dir(spark)}/{uuid4().hex}"


@contextmanager
def successive_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new directory, deleted on application exit or once the next one for ``purpose`` has been written."""
    with ExitStack() as stack:
        yield HadoopDirectory(spark, _get_application_dir(spark)).for_block(stack)
        previous_stack, _CLEANUP_STACKS[purpose] = (
            _CLEANUP_STACKS.get(purpose),
            stack.pop_all(),
        )
    if previous_stack:
        previous_stack.close()


def _get_application_dir(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _APPLICATION_DIRS:
        _APPLICATION_DIRS[checkpoint_dir] = HadoopDirectory(
            spark, checkpoint_dir
        ).for_application()
    return _APPLICATION_DIRS[checkpoint_dir]


@contextmanager
def job_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all results materialized within this context when it exits."""
    with ExitStack() as stack:
        token = _JOB_DIR.set(
            HadoopDirectory(spark, _get_application_dir(spark)).for_block(stack)
        )
        stack.callback(_JOB_DIR.reset, token)
        yield


@dataclass(frozen=True)
class MaterializedResult:
    """A DataFrame read back from storage, with its row count and the metrics observed during the write."""

    rows: DataFrame
    count: int
    figures: dict[str, Any]


def save(rows: DataFrame, /, **figures: Column) -> MaterializedResult:
    """Materialize ``rows``. ``figures`` are aggregate metrics to observe during the write; each must be small."""
    return _write(rows, new_folder(rows.sparkSession), figures)


def materialize_and_clean_up(
    spark: SparkSession, steps: Callable[[], DataFrame], **figures: Column
) -> MaterializedResult:
    """Materialize the result of ``steps`` like `save`, then delete its intermediate results and shuffle files."""
    path = new_folder(spark)
    with job_scope(spark), preferring(spark, _SHUFFLE_CLEANUP_CONF):
        return _write(steps(), path, figures)


def _write(
    rows: DataFrame, path: str, figures: dict[str, Column]
) -> MaterializedResult:
    spark = rows.sparkSession
    observation = Observation()
    agg_exprs = [expr.alias(name) for name, expr in figures.items()]
    rows.observe(observation, F.count("*").alias("_count"), *agg_exprs).write.options(
        **_WRITE_OPTIONS
    ).parquet(path)
    metrics = dict(observation.get)
    return MaterializedResult(
        spark.read.schema(rows.schema).parquet(path), metrics.pop("_count"), metrics
    )
