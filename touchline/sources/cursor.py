"""Progress tracking for incremental jobs."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from touchline.functions.clock import Instant, to_datetime
from touchline.operators.bounded import create_local_dataframe
from touchline.sources import files

_LOG_DDL = "move bigint, position timestamp, seen string"


@dataclass(frozen=True)
class CursorState:
    """A cursor's position in epoch seconds, and the row counts the job recorded with it."""

    position: int | None = None
    seen: Mapping[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Cursor:
    """A persisted position. Updates are append-only, so a crash never loses the previous state."""

    spark: SparkSession
    path: str

    def read(self) -> CursorState:
        """Return the latest state, with the position truncated to whole seconds."""
        latest = self._latest()
        return (
            CursorState(latest.position, json.loads(latest.seen))
            if latest
            else CursorState()
        )

    def move(
        self, position: Instant | None, row_counts: Mapping[str, int] | None = None
    ) -> None:
        """Persist a new position. Rewinding makes the next run reprocess from that point."""
        latest = self._latest()
        row = (
            latest.move + 1 if latest else 0,
            None if position is None else to_datetime(position),
            json.dumps(dict(row_counts or {}), sort_keys=True),
        )
        create_local_dataframe(self.spark, [row], _LOG_DDL).write.mode(
            "append"
        ).parquet(self.path)

    def _latest(self) -> Row | None:
        if not files.exists(self.spark, self.path):
            return None
        history = self.spark.read.schema(_LOG_DDL).parquet(self.path)
        history = history.withColumn("position", F.unix_seconds("position"))
        return history.orderBy(F.desc("move")).first()
