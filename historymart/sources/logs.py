"""Logs of small entries that several jobs may write at the same time.

Each entry is a folder of its own below the log: Spark clears a folder's temporary files when a
write ends, so two writes into one folder could lose each other's rows.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, Row, SparkSession


def add_entry(spark: SparkSession, log: str, /, **values: Column) -> None:
    """Add one entry; readers see it once it is complete."""
    row = spark.range(1, numPartitions=1).select(*[value.alias(name) for name, value in values.items()])
    row.write.json(f"{log}/{uuid.uuid4().hex}")


def read_entries(spark: SparkSession, log: str, schema: str) -> list[Row]:
    """All complete entries in no particular order; none if the log does not exist."""
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").json(log).collect()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
