"""Cut a table into shards of near equal bytes with sampled splitters.

Records are ordered by a sort key and a tie-breaking id. Size-weighted samples of the keys
give quantile boundaries of many small ranges; records are dealt out by range, and the
ranges' totals turn positions within a range into positions in the whole order. A shard is
a stretch of that order, so a range that holds too much is divided at exactly the right records.
The result does not depend on the sample.

Groups of equal keys stay together if they fit in a shard. Those that take up a good part of
one, of which there are few, are dealt to shards first, largest first; the order then fills what
each shard has left.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

SAMPLES = 20_000


def sampled_splitters(rows: DataFrame, pieces: int, total: int) -> np.ndarray:
    """Sorted upper bounds of ``pieces`` ranges of ``key`` (long) and ``id`` (long).

    A record is drawn with a chance in proportion to ``size``, about SAMPLES in all. The id
    is part of a bound only where one key fills several ranges. Bounds are complex numbers,
    which numpy orders by their real and then their imaginary part.
    """
    draw = F.pmod(F.xxhash64("key", "id", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.where(draw < F.col("size") * (SAMPLES / max(1, total))).select("key", "id").toPandas()
    points = np.sort(drawn["key"].to_numpy(float) + 1j * drawn["id"].to_numpy(float))
    if not len(points):
        return points
    bounds = points[np.arange(1, pieces) * len(points) // pieces]
    first = np.append(True, bounds.real[1:] != bounds.real[:-1])
    bounds.imag[first[: len(bounds)]] = -np.inf  # before the key's first record
    return np.unique(bounds)


def range_number(bounds: np.ndarray):
    """A column function of (key, id): the range that a record belongs to."""
    def number(key: pd.Series, id: pd.Series) -> pd.Series:
        points = np.empty(len(key), complex)
        points.real, points.imag = key.to_numpy(float), id.to_numpy(float)
        return pd.Series(np.searchsorted(bounds, points, "right").astype("int32"))

    return F.pandas_udf(number, "int")


def deal(sizes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """A shard for every group, largest first to the emptiest shard, and each shard's bytes."""
    load, to = np.zeros(shards), np.zeros(len(sizes), np.int64)
    waiting = [(0.0, s) for s in range(shards)]
    for i in np.argsort(-sizes, kind="stable"):
        held, s = heapq.heappop(waiting)
        to[i], load[s] = s, held + sizes[i]
        heapq.heappush(waiting, (load[s], s))
    return to, load


def shard_by_bytes(docs: DataFrame, shards: int, size: Column, *, group: Column, key: str = "doc_id",
                   range_rows: int = 20_000, whole_group: float = 0.05) -> DataFrame:
    """Add ``size``, ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).

    Records are ordered by ``group`` (a hash) and key. Only groups larger than a shard are divided.
    Those above ``whole_group`` of a shard's bytes are dealt out first. A null key is ordered first. Columns of these names are
    replaced. Select the columns that must travel before: all of them are shuffled once.
    """
    rows = (docs.drop("size", "shard", "slot").withColumn("size", size.cast("long"))
            .withColumn("_key", F.shiftright(group, 12))
            .withColumn("_id", F.coalesce(F.col(key), F.lit(-1 << 62))).checkpoint())
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    # At most shards / whole_group groups.
    large = (rows.groupBy("_key").agg(F.sum("size").alias("bytes"))
             .where((F.col("bytes") > whole_group * total / shards) & (F.col("bytes") <= total / shards))
             .orderBy("_key").toPandas())
    to, load = deal(large["bytes"].to_numpy(float), shards)
    dealt = rows.sparkSession.createDataFrame(list(zip(large["_key"].tolist(), to.tolist())), "_key long, _dealt int")
    rows = rows.join(F.broadcast(dealt), "_key", "left").withColumn(
        "_size", F.when(F.col("_dealt").isNull(), F.col("size")).otherwise(0))
    left = np.maximum(total / shards - load, 0)
    ends = np.cumsum(left)[:-1] * ((total - load.sum()) / max(left.sum(), 1e-9))

    @F.pandas_udf("int")
    def filled(middle: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(ends, middle, "right").astype("int32"))

    thin = rows.select(F.col("_key").alias("key"), F.col("_id").alias("id"), "size")
    pieces = max(shards, -(-count // range_rows))
    bounds = sampled_splitters(thin, pieces, total)
    rows = rows.withColumn("_range", range_number(bounds)("_key", "_id"))
    before = (rows.groupBy("_range").agg(F.sum("_size").alias("bytes"))
              .withColumn("_before", F.sum("bytes").over(Window.orderBy("_range")) - F.col("bytes")).drop("bytes"))
    ordered = Window.partitionBy("_range").orderBy("_key", "_id")
    of_group = Window.partitionBy("_range", "_key")
    rows = (rows.join(F.broadcast(before), "_range")  # one row for each range, of which there are few
            .withColumn("_end", F.col("_before") + F.sum("_size").over(
                ordered.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_group_end", F.max("_end").over(of_group))
            .withColumn("_group_start", F.min(F.col("_end") - F.col("_size")).over(of_group)))
    # Groups that fill several ranges, fewer than there are ranges, are measured as a whole.
    wide = [int(k) for k in np.unique(bounds.real[np.isfinite(bounds.imag)])]
    whole = rows.where(F.col("_key").isin(wide)).groupBy("_key").agg(
        F.min("_group_start").alias("_start"), F.max("_group_end").alias("_stop"))
    rows = (rows.join(F.broadcast(whole), "_key", "left")
            .withColumn("_group_start", F.coalesce("_start", "_group_start"))
            .withColumn("_group_end", F.coalesce("_stop", "_group_end")).drop("_start", "_stop"))
    small = F.col("_group_end") - F.col("_group_start") <= whole_group * total / shards
    middle = F.when(small, F.col("_group_start") + F.col("_group_end")).otherwise(2 * F.col("_end") - F.col("_size")) / 2
    shard = F.coalesce("_dealt", filled(middle.cast("double")))
    rows = rows.withColumn("shard", shard).withColumn(
        "_place", F.row_number().over(Window.partitionBy("_range", "shard").orderBy("_key", "_id")))
    rows = rows.drop("_before", "_end", "_group_end", "_group_start", "_size", "_dealt").checkpoint()
    counts = rows.groupBy("_range", "shard").agg(F.count("*").alias("rows"))
    earlier = counts.select("_range", "shard", (F.sum("rows").over(
        Window.partitionBy("shard").orderBy("_range")) - F.col("rows")).alias("_earlier"))
    return (rows.join(F.broadcast(earlier), ["_range", "shard"])
            .withColumn("slot", F.col("_earlier") + F.col("_place") - 1)
            .drop("_range", "_key", "_id", "_place", "_earlier"))
