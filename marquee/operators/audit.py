"""The audit log: one row per stage outcome, appended when a job finishes or fails."""

from __future__ import annotations

import datetime as dt
import time
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from marquee.schemas import LOG_SCHEMA

SUCCESS = "success"
FAILED = "failed"


@dataclass
class StageRecord:
    count_rows: int | None = None


@dataclass
class AuditLog:
    """Collects stage outcomes of one job; ``rows()`` turns them into ``etl_log`` rows.

    Counts are the stage's input rows. Duration is wall-clock seconds of the stage; a failed
    stage records the error text and no count or duration.
    """

    spark: SparkSession
    entries: list[tuple] = field(default_factory=list)

    def record(self, run_id: str | None, stage: str, outcome: str, rows_in: int | None = None,
               seconds: float | None = None, error: Exception | None = None) -> None:
        message = f"{type(error).__name__}: {error}" if error else None
        self.entries.append((run_id, stage, outcome, rows_in, message, dt.datetime.now(), seconds))

    @contextmanager
    def stage(self, run_id: str | None, stage: str):
        """Time a stage; on error log it as failed under its own name and re-raise."""
        rec = StageRecord()
        began = time.monotonic()
        try:
            yield rec
        except Exception as error:
            self.record(run_id, stage, FAILED, error=error)
            raise
        self.record(run_id, stage, SUCCESS, rec.count_rows, time.monotonic() - began)

    def assign_run(self, run_id: str | None) -> None:
        """Give entries logged before the run id was known (``None``) that run id."""
        self.entries = [(run_id, *e[1:]) if e[0] is None else e for e in self.entries]

    def rows(self) -> DataFrame:
        return self.spark.createDataFrame(self.entries, LOG_SCHEMA)
