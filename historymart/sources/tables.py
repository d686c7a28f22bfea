"""Reading source tables and publishing views and tables.

Sources are Parquet files read with a declared schema; published tables are Parquet
folders rebuilt in full on every build, each build into a new folder, so nothing being
read is ever overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from historymart.sources.logs import add_entry, read_entries
from historymart.sources.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with its declared schema (no inference)."""
    return spark.read.schema(schema).parquet(location)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known lending tables from a folder of ``<name>.parquet`` files."""
    return read_source(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared columns, in order, cast to declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


BUILDS_SCHEMA = "location string, built_at timestamp"
RELEASES_SCHEMA = "label string, tables map<string,string>, built_at timestamp"


def publish(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table named by the folder ``table`` and return its new rows.

    Each build is written to a folder of its own below ``table`` and then entered in the
    table's log of builds. Readers see the newest entry, so they have the earlier build
    until the new one is complete, and a build that stops half-way changes nothing."""
    spark = df.sparkSession
    location = f"{table.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").partitionBy(*partition_by).parquet(location)
    add_entry(spark, f"{table.rstrip('/')}/_builds", location=F.lit(location), built_at=F.current_timestamp())
    return spark.read.schema(df.schema).parquet(location).select(*df.columns)


def is_published(spark: SparkSession, table: str) -> bool:
    """Whether a published table has a complete build."""
    return bool(read_entries(spark, f"{table.rstrip('/')}/_builds", BUILDS_SCHEMA))


def released(spark: SparkSession, layer: str) -> list[Row]:
    """The releases of the folder ``layer`` (see ``publish_tables``), oldest first."""
    return sorted(read_entries(spark, f"{layer.rstrip('/')}/_releases", RELEASES_SCHEMA), key=lambda r: r.built_at)


def read_published(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete build of a table, published alone or in a release with others."""
    layer, _, name = table.rstrip("/").rpartition("/")
    builds = [(r.built_at, r.tables[name]) for r in released(spark, layer) if name in r.tables]
    builds += [(r.built_at, r.location) for r in read_entries(spark, f"{layer}/{name}/_builds", BUILDS_SCHEMA)]
    if not builds:
        raise ValueError(f"no complete build of {table}")
    return spark.read.parquet(max(builds)[1])


def load_table(df: DataFrame, schema: T.StructType, table: str,
               partition_by: Sequence[str] = ()) -> DataFrame:
    """Publish ``df`` conformed to ``schema``: a second load replaces the first."""
    return publish(conform(df, schema), table, partition_by)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a staging query as a (session) view: nothing is stored."""
    df.createOrReplaceTempView(name)
    return df


def publish_tables(tables: dict[str, DataFrame], layer: str, threads: int = 4, label: str | None = None,
                   derive: Callable[[dict[str, DataFrame]], dict[str, DataFrame]] | None = None) -> dict[str, DataFrame]:
    """Replace several tables below the folder ``layer`` in one step, and return their new rows.

    Each table is written to a folder of its own; the writes are Spark jobs submitted from a small
    thread pool, so they share the cluster. Once all are complete, one row of the layer's
    log of releases names them all: readers go from all old tables to all new ones. ``label`` is
    kept in the log. ``derive`` makes further tables of the release from the stored ones."""
    layer, places = layer.rstrip("/"), {}
    spark = next(iter(tables.values())).sparkSession

    def store(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        places.update({name: f"{layer}/{name}/{uuid.uuid4().hex}" for name in tables})
        with ThreadPoolExecutor(max_workers=max(1, min(threads, len(tables)))) as pool:
            for write in [pool.submit(df.write.option("compression", "zstd").parquet, places[name])
                          for name, df in tables.items()]:
                write.result()
        return {name: spark.read.schema(df.schema).parquet(places[name]).select(*df.columns)
                for name, df in tables.items()}

    stored = store(tables)
    if derive:
        stored |= store(derive(stored))
    named = F.create_map(*[F.lit(x) for place in places.items() for x in place])
    add_entry(spark, f"{layer}/_releases", label=F.lit(label).cast("string"), tables=named,
              built_at=F.current_timestamp())
    return stored


def write_clustered(df: DataFrame, keys: list[str], target: str,
                    files: int | None = None) -> str:
    """Write ``df`` range-partitioned and sorted by ``keys``.

    Each output file then covers a narrow, disjoint key range, so Parquet min/max
    statistics let a lookup of one key skip almost every file, and a join on the key
    reads the rows of a key from one file. ``files`` defaults to the session's shuffle
    partition count.
    """
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, *keys)
       .sortWithinPartitions(*keys)
       .write.mode("errorifexists").parquet(target))
    return target
