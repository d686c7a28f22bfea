"""Tables maintained from streams, one micro-batch at a time, exactly once.

Every streaming job follows the same pattern inside ``foreachBatch``:

1. the micro-batch's raw deliveries are stored under ``received/batch_id=<n>`` with a
   dynamic partition overwrite, so a batch that Spark re-runs after a failure replaces
   its own earlier attempt instead of adding to it;
2. the keys it touches map to hash buckets; each touched bucket is recomputed from the
   job's fixed starting state plus *all* deliveries received so far for that bucket, and
   replaces the bucket's partition of the maintained table (dynamic partition overwrite).

Because a bucket is always rebuilt from everything received, redeliveries, late and
out-of-order deliveries converge to the batch answer, and a replayed batch is
idempotent. Work per micro-batch is proportional to the touched buckets, not the table.
Progress (which batches are done) lives in the stream's checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "bucket"
BATCH = "batch_id"


def bucket_of(key: str | Column, buckets: int) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k), F.lit(buckets)).cast("int")


def stream_path(tables_dir: str, name: str) -> str:
    """A path pattern a file stream can read for table ``name``: a file stream needs a
    folder or a glob, and this glob names ``<name>.parquet`` whether it is one file or a
    folder of part files."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


class BucketedState:
    """State of one streaming job under ``root``, all partitioned by hash bucket of the
    key so a micro-batch reads and writes only the buckets it touches:

    * ``base/``      the starting state, written once;
    * ``received/``  every delivery, partitioned by (bucket, batch id);
    * ``table/``     the maintained table.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.buckets = buckets
        self.base_path = f"{self.root}/base"
        self.table_path = f"{self.root}/table"
        self.received_path = f"{self.root}/received"

    def _overwrite(self, df: DataFrame, path: str, *columns: str) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(*columns).parquet(path))

    def _exists(self, path: str) -> bool:
        try:
            self.spark.read.parquet(path).limit(1).collect()
            return True
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc):
                return False
            raise

    def initialise(self, start: DataFrame) -> None:
        """Store the starting state, bucketed, as the base and as the first version of the
        table. A mark written last tells a restart that both are complete; without it, no
        batch was taken yet and they are written again."""
        ready = f"{self.root}/ready"
        if self._exists(ready):
            return
        rows = start.withColumn(BUCKET, bucket_of(self.key, self.buckets))
        self._overwrite(rows, self.base_path, BUCKET)
        self._overwrite(self.spark.read.parquet(self.base_path), self.table_path, BUCKET)
        self.spark.range(1).write.mode("overwrite").parquet(ready)

    def store_batch(self, batch: DataFrame, batch_id: int, bucket_key: str | None = None) -> None:
        rows = batch.withColumn(BUCKET, bucket_of(bucket_key or self.key, self.buckets)) \
            .withColumn(BATCH, F.lit(batch_id).cast("long"))
        self._overwrite(rows, self.received_path, BUCKET, BATCH)

    def touched(self, batch: DataFrame, bucket_key: str | None = None) -> list[int]:
        """The distinct buckets of a micro-batch: at most ``buckets`` small integers."""
        rows = batch.select(bucket_of(bucket_key or self.key, self.buckets).alias(BUCKET)) \
            .distinct().collect()
        return sorted(r[0] for r in rows)

    def received(self, columns: list[str], buckets: list[int]) -> DataFrame:
        """All deliveries received so far in ``buckets`` (partition-pruned read)."""
        got = self.spark.read.parquet(self.received_path)
        return got.where(F.col(BUCKET).isin(buckets)).select(*columns)

    def base(self, buckets: list[int]) -> DataFrame:
        """The starting state of ``buckets`` (partition-pruned read)."""
        got = self.spark.read.parquet(self.base_path)
        return got.where(F.col(BUCKET).isin(buckets)).drop(BUCKET)

    def replace(self, rebuilt: DataFrame) -> None:
        """Replace the partitions of the buckets present in ``rebuilt``. Rebuilt rows come
        from the base and the received deliveries, never from this table, so the
        overwrite does not read what it replaces. A rebuilt bucket must not be empty
        (jobs keep tombstone rows for removed keys)."""
        rows = rebuilt.withColumn(BUCKET, bucket_of(self.key, self.buckets))
        self._overwrite(rows, self.table_path, BUCKET)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.table_path).drop(BUCKET)


def run_stream(source: DataFrame, handler: Callable[[DataFrame, int], None],
               checkpoint: str) -> None:
    """Consume everything available now, one micro-batch at a time, then stop."""
    query = (source.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
