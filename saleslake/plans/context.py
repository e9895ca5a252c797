"""The identity of one run: its run time and batch id.

A run time is fixed once, in the driver, and passed to every table as a
literal, so all tables written by one run carry the same ``_ingest_ts`` /
``processing_ts`` / ``run_ts``.  A scheduler may pin it (its logical run
time) to make a rerun reproduce the same table contents exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import SparkSession

RUN_TS_CONF = "saleslake.run.ts"
BATCH_ID_CONF = "saleslake.run.batch_id"
DEFAULT_BATCH_ID = "batch_001"


def _now() -> datetime:
    return datetime.now(timezone.utc)


@dataclass(frozen=True)
class RunContext:
    run_ts: datetime = field(default_factory=_now)
    batch_id: str = DEFAULT_BATCH_ID

    @classmethod
    def from_session(cls, spark: SparkSession) -> "RunContext":
        """Run identity pinned in the session conf, else now / ``batch_001``."""
        ts = spark.conf.get(RUN_TS_CONF, None)
        batch = spark.conf.get(BATCH_ID_CONF, None) or DEFAULT_BATCH_ID
        if ts:
            parsed = datetime.fromisoformat(ts)
            if parsed.tzinfo is None:
                parsed = parsed.replace(tzinfo=timezone.utc)
            return cls(parsed, batch)
        return cls(_now(), batch)
