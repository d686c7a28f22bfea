"""Compare rows within groups of any size, and find connected components of the links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from historymart.session import job_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to a new table in the shared folder and read back: half the size of a
    checkpoint, and kept until the owner of the folder clears it."""
    path = job_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def in_blocks(rows: DataFrame, cell: list[str], order: str, size: int) -> DataFrame:
    """Prepare a comparison of all rows of a cell without gathering the cell in one task.

    Rows are dealt by ``order`` to blocks of about ``size`` rows, and every two blocks of a
    cell meet once, in the group (*cell, low, high); a row's own block is ``block``. Cells of
    one row are left out.
    """
    blocks = (rows.groupBy(*cell).agg(F.count("*").alias("rows")).where("rows > 1")
              .select(*cell, F.ceil(F.col("rows") / size).alias("blocks")))
    placed = (rows.join(blocks, cell)
              .withColumn("block", F.pmod(F.xxhash64(order, F.lit("block")), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (placed.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("other", "blocks"))


def labels(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For items 0 to ``size``, the smallest item that links (a[i], b[i]) connect each to."""
    label = np.arange(size)
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        label = new[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    while (label != label[label]).any():
        label = label[label]
    return label


def components(links: DataFrame) -> DataFrame:
    """(id, root) for every id on a link (columns a, b): root is the smallest id connected.

    Every round ties each id's larger neighbours to its smallest neighbour and then its
    smaller ones too, until only stars are left, after a few rounds.
    """
    pairs = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a != b").distinct().checkpoint())
    state = None
    while True:
        ends = pairs.union(pairs.select("b", "a"))
        lowest = ends.groupBy("a").agg(F.least(F.min("b"), "a").alias("low"))
        larger = (ends.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                  .distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = lowest.select("a", F.col("low").alias("b")).union(smaller).distinct().checkpoint()
        was, state = state, pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == was:
            return pairs.select(F.col("a").alias("id"), F.col("b").alias("root")).union(
                pairs.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())
