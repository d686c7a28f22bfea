"""Layouts of the stored history in which a snapshot run leaves most of it where it is.

``HistoryArchive`` keeps closed versions in an archive that only grows: a run writes the open
versions and those it closes. ``BucketedHistory`` stores whole histories in buckets of
customers, which joins and windows on the customer use as they are.

Both log a run once its files are complete, as one row written in one step. Readers take all
parts from the log, so they always see one run's result.
"""

from __future__ import annotations

import datetime as dt
import re
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from historymart.sources.history_store import HistoryStore, ts_text
from historymart.sources.logs import add_entry, read_entries
from historymart.sources.schemas import CUSTOMER_HISTORY_SCHEMA, HISTORY_COLUMNS

# The log's name for the state before the first run; it sorts before every time.
START = ""
_WITHDRAWALS_SCHEMA = "run_ts string, log string, withdrawn_at timestamp"


class HistoryArchive(HistoryStore):
    """An archive of closed versions and a current part with the open ones.

    ``<root>/parts/run=<label>/closed=true``   versions that the run closed
    ``<root>/parts/run=<label>/closed=false``  all open versions after the run

    When a run is withdrawn, a new log takes the place of the old one: it names the parts of the
    runs before, and new parts for those after. The old log stays, with all that it names.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._before: str | None = None
        done = sorted(read_entries(spark, f"{self.root}/_withdrawals", _WITHDRAWALS_SCHEMA), key=lambda r: r.withdrawn_at)
        self.withdrawn = frozenset(r.run_ts for r in done)
        if done:
            self.log_path = done[-1].log

    def completed(self) -> list[dict]:
        """Completed runs in order. If a run was completed twice, the first one counts."""
        runs: dict[str, dict] = {}
        for entry in super().completed():
            if self._before is None or (entry["run_ts"] or START) < self._before:
                runs.setdefault(entry["run_ts"] or START, entry)
        return [runs[k] for k in sorted(runs)]

    def before(self, run_ts: dt.datetime | str) -> HistoryArchive:
        """The archive as a run finds it, whatever other jobs complete meanwhile."""
        view = copy(self)
        view._before = ts_text(run_ts)
        return view

    def without(self, run_ts: dt.datetime | str) -> HistoryArchive:
        """The archive with the runs before ``run_ts`` only, to which later runs can be added.
        It takes this one's place with ``confirm_withdrawal``."""
        branch, run = copy(self), ts_text(run_ts)
        branch.log_path = f"{self.log_path}_without_{run.replace(' ', 'T').replace(':', '')}"
        branch.withdrawn = self.withdrawn | {run}
        have = {r["run_ts"] or START for r in branch.completed()}
        for entry in self.before(run_ts).completed():
            if (entry["run_ts"] or START) not in have:
                branch.commit(entry["run_ts"] or START, entry["location"])
        return branch

    def confirm_withdrawal(self, run_ts: dt.datetime | str) -> None:
        """From now on, whoever opens the archive gets this branch."""
        add_entry(self.spark, f"{self.root}/_withdrawals", run_ts=F.lit(ts_text(run_ts)),
                  log=F.lit(self.log_path), withdrawn_at=F.current_timestamp())

    def _rows(self, runs: list[dict], closed: bool) -> DataFrame:
        schema = T.StructType([*CUSTOMER_HISTORY_SCHEMA.fields, T.StructField("archived_run", T.TimestampNTZType()),
                               T.StructField("closed", T.BooleanType())])
        rows = (self.spark.read.schema(schema).option("basePath", f"{self.root}/parts")
                .parquet(*[r["location"] for r in runs]))
        return rows.where(F.col("closed") == closed).select(*HISTORY_COLUMNS, "archived_run")

    def current(self) -> DataFrame:
        """The open versions after the last completed run."""
        return self._rows(self.completed()[-1:], closed=False)

    def open_after(self, run: dict) -> DataFrame:
        """The open versions after one completed run."""
        return self._rows([run], closed=False).select(*HISTORY_COLUMNS)

    def archived(self) -> DataFrame:
        """All closed versions, with the run that closed them (NULL if closed from the start)."""
        return self._rows(self.completed(), closed=True)

    def both_parts(self) -> DataFrame:
        """The whole history after the last completed run."""
        runs = self.completed()
        return self._rows(runs, closed=True).unionByName(self._rows(runs[-1:], closed=False))

    def split_at(self, runs: int) -> tuple[DataFrame, DataFrame]:
        """The versions closed by the first ``runs`` runs, and all others."""
        done = self.completed()
        rest = self._rows(done[-1:], closed=False)
        if done[runs:]:
            rest = rest.unionByName(self._rows(done[runs:], closed=True))
        return self._rows(done[:runs], closed=True).select(*HISTORY_COLUMNS), rest.select(*HISTORY_COLUMNS)

    def add(self, run_ts: dt.datetime | str, rows: DataFrame) -> None:
        """Complete a run: ``rows`` are all open versions after it and those it closed."""
        location = self.new_location(run_ts).replace("/runs/", "/parts/run=")
        closed = F.col("valid_to").isNotNull()
        of_run = F.lit(None if run_ts == START else str(run_ts)).cast("timestamp_ntz")
        (rows.select(*HISTORY_COLUMNS, F.when(closed, of_run).alias("archived_run"), closed.alias("closed"))
         .write.option("compression", "zstd").partitionBy("closed").parquet(location))
        self.commit(run_ts, location)


class BucketedHistory(HistoryStore):
    """Whole histories, one per run, stored in ``buckets`` buckets of ``customer_id``.

    Spark reads the buckets of a table in its catalog without an exchange. A stored history is
    entered there under a name made of its folder's when it is written or first read; the number
    of buckets is part of the folder's name, so each history is read as it was written."""

    def __init__(self, spark: SparkSession, root: str, buckets: int):
        super().__init__(spark, root)
        self.buckets = buckets

    def _table(self, location: str) -> tuple[str, int]:
        number, buckets = re.search(r"-([0-9a-f]+)-in-(\d+)$", location).groups()
        return f"history_{number}", int(buckets)

    def new_location(self, run_ts: dt.datetime | str) -> str:
        return f"{super().new_location(run_ts)}-in-{self.buckets}"

    def write(self, rows: DataFrame, location: str) -> None:
        (rows.select(*HISTORY_COLUMNS).write.format("parquet").option("path", location)
         .bucketBy(self.buckets, "customer_id").sortBy("customer_id").saveAsTable(self._table(location)[0]))

    def read(self, location: str) -> DataFrame:
        name, buckets = self._table(location)
        if not self.spark.catalog.tableExists(name):
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CUSTOMER_HISTORY_SCHEMA)
            self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (customer_id) "
                           f"SORTED BY (customer_id) INTO {buckets} BUCKETS LOCATION '{location}'")
        return self.spark.table(name)


def bucket_of_customer(buckets: int):
    """The bucket in which Spark stores a row of a table bucketed by customer."""
    return F.pmod(F.hash("customer_id"), F.lit(buckets)).cast("int")
