"""Size thresholds that control how work is partitioned. They affect query plans, never results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that can be overridden with the Spark config key ``name``."""

    name: str
    default: int
    minimum: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.name, str(self.default)))
        if value < self.minimum:
            raise ValueError(
                f"{self.name} must be at least {self.minimum}, not {value}"
            )
        return value


# Approximate maximum rows per chunk when splitting an ordered group. Each chunk is sorted by a separate task.
CHUNK_ROWS = IntSetting("spark.starmart.pieceRows", 100_000, minimum=1)

# Maximum rows from one group to collect into a single array.
BLOCK_ROWS = IntSetting("spark.starmart.blockRows", 256, minimum=2)

# Maximum measured batch size to broadcast; larger batches are shuffled.
BROADCAST_BYTES = IntSetting(
    "spark.starmart.broadcastBytes", 64 * 1024 * 1024, minimum=0
)

# Keys per range partition, which caps the rows rewritten by one update. Fixed when a table is first written.
RANGE_KEYS = IntSetting("spark.starmart.rangeKeys", 1_000_000, minimum=1)

# Maximum stored sales rows that a load scans for duplicate IDs. Above this, it maintains a separate ID index table.
SCANNED_IDS = IntSetting("spark.starmart.scannedIds", 4_000_000, minimum=0)
