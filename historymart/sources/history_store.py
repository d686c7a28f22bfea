"""Storage of the versioned history between snapshot runs.

The history cannot be rebuilt from the source, so it is never overwritten: every run
writes a complete new copy to a new folder, and a small run log (a JSON table appended
after each successful write) records which runs are done and where their result lives.
A restarted job reads the log and resumes after the last recorded run.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from historymart.sources.logs import add_entry, read_entries
from historymart.sources.schemas import CUSTOMER_HISTORY_SCHEMA, HISTORY_COLUMNS

_RUN_LOG_SCHEMA = "run_ts string, location string, committed_at string"


def write_history(df: DataFrame, location: str) -> str:
    """Write a full history to a new folder; refuses to replace an existing one."""
    df.select(*HISTORY_COLUMNS).write.mode("errorifexists").option("compression", "zstd").parquet(location)
    return location


def read_history(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(CUSTOMER_HISTORY_SCHEMA).parquet(location)


def ts_text(value: dt.datetime | str) -> str:
    return value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)


class HistoryStore:
    """A folder holding one history copy per run plus the run log.

    ``<root>/runs/<label>-<id>/``  a complete history after that run
    ``<root>/_run_log/``           one JSON row per committed run
    """

    # Runs whose extract proved faulty; they are not made up for.
    withdrawn: frozenset[str] = frozenset()

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_run_log"

    def completed(self) -> list[dict]:
        """Committed runs in run order (one small row per run)."""
        runs = read_entries(self.spark, self.log_path, _RUN_LOG_SCHEMA)
        return sorted((r.asDict() for r in runs), key=lambda r: (r["run_ts"] or "", r["committed_at"]))

    def latest(self) -> dict | None:
        runs = self.completed()
        return runs[-1] if runs else None

    def new_location(self, run_ts: dt.datetime | str) -> str:
        label = ts_text(run_ts).replace(" ", "T").replace(":", "")
        return f"{self.root}/runs/{label}-{uuid.uuid4().hex[:12]}"

    def commit(self, run_ts: dt.datetime | str, location: str) -> dict:
        """Record a finished run; the history at ``location`` must be fully written."""
        entry = {"run_ts": ts_text(run_ts), "location": location,
                 "committed_at": dt.datetime.now(dt.timezone.utc).isoformat()}
        add_entry(self.spark, self.log_path, **{name: F.lit(value) for name, value in entry.items()})
        return entry

    def read(self, location: str) -> DataFrame:
        return read_history(self.spark, location)


def run_values(df: DataFrame, column: str) -> list:
    """The distinct values of a low-cardinality run column (e.g. extracted_at), sorted."""
    return [r[0] for r in df.select(column).distinct().orderBy(column).collect()
            if r[0] is not None]
