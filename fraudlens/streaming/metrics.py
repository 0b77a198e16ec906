"""Record counts of every trigger of the live jobs, kept as a table."""

from __future__ import annotations

import json
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from fraudlens.sources.sinks import _write_text

TRIGGER_SCHEMA = ("query string, run_id string, batch_id long, input_rows long, records long, valid long, invalid long, "
                  "late array<struct<operator:string,rows_dropped:long>>")


class TriggerLog(StreamingQueryListener):
    """Writes one JSON file per trigger under ``folder``: records read, valid and
    invalid ones where the job observes them, and the rows that each stateful
    operator dropped as late."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._ended: dict[str, threading.Event] = {}

    def _end_of(self, run_id) -> threading.Event:
        return self._ended.setdefault(str(run_id), threading.Event())

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        seen = p.observedMetrics.get("throughput") if p.observedMetrics else None
        row = {"query": p.name, "run_id": str(p.runId), "batch_id": p.batchId, "input_rows": p.numInputRows,
               **({k: seen[k] for k in ("records", "valid", "invalid")} if seen else {}),
               "late": [{"operator": op.operatorName, "rows_dropped": op.numRowsDroppedByWatermark}
                        for op in p.stateOperators]}
        _write_text(self._spark, f"{self._folder}/{p.runId}-{p.batchId:012d}.json", json.dumps(row))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._end_of(event.runId).set()

    def wait_for(self, query, seconds: float = 60) -> None:
        """Wait until all reports of the finished ``query`` are written."""
        if not self._end_of(query.runId).wait(seconds):
            raise TimeoutError(f"no end of {query.name} reported within {seconds} s")


def read_triggers(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TRIGGER_SCHEMA).json(folder)
