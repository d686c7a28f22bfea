"""Spark session defaults and the shared working folder.

Jobs that must store something (marts, new history versions, quarantine tables, stream
checkpoints) write below one shared folder. On a cluster that is the folder named by
``spark.checkpoint.dir``, which every executor can reach; ``spark.historymart.work.dir``
overrides it. Only a local session with neither setting gets a fresh scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.historymart.work.dir"

# Settings the jobs are tuned for: adaptive execution re-plans joins and partition
# counts at runtime and splits skewed join partitions; all timestamps are UTC wall time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "historymart",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored results and lineage cuts.

    Reads ``spark.historymart.work.dir`` or ``spark.checkpoint.dir`` from the session. A local
    session with neither gets a new scratch folder (and a checkpoint dir set to it); a
    cluster session with neither is an error, because a machine-local folder would not
    be visible to other executors.
    """
    base = spark.conf.get(WORK_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir (or spark.historymart.work.dir) to a folder shared by "
                "all executors")
        base = tempfile.mkdtemp(prefix="historymart-")
        spark.sparkContext.setCheckpointDir(os.path.join(base, "checkpoints"))
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    spark.conf.set(WORK_DIR_CONF, base)
    return base


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A new folder for one execution of ``job``: ``<shared>/historymart/<job>/<run id>``.

    Every execution gets its own folder, so a job never overwrites what it reads.
    """
    run_id = run_id or uuid.uuid4().hex
    return f"{shared_dir(spark).rstrip('/')}/historymart/{job}/{run_id}"
