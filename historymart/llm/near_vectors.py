"""Link vectors of high cosine by hashing them to points of the E8 lattice.

Several random projections take every unit vector to eight dimensions, where it is decoded
to its nearest lattice points: its own cell and neighbouring ones. Vectors that share a
cell are compared in double precision. Each pair counts in the first cell it shares, so
links are counted once. Equal vectors are compared as one and counted with their number.

With the default lattice, vectors of cosine 0.9 share a cell in 99.9% of cases, nearer ones
more often. ``scale`` sets the size of cells: raise it, with more tables, as tables grow.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from historymart.llm.groups import components, in_blocks, labels
from historymart.llm.text import mix


def usable(vector: str) -> Column:
    """True for vectors with finite components of which at least one is not 0."""
    v = F.col(vector)
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(v, lambda x: x != 0), F.lit(False))


def shortest_steps() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead from a cell to its neighbours."""
    steps = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1, -1), repeat=2):
            step = np.zeros(8)
            step[i], step[j] = a, b
            steps.append(step)
    return np.array(steps + [np.array(s) / 2 for s in product((1, -1), repeat=8) if np.prod(s) > 0])


def nearest_integers(points: np.ndarray) -> np.ndarray:
    """Nearest integer points of even sum: round, and where the sum is odd round the worst
    coordinate the other way."""
    near = np.rint(points)
    off = points - near
    odd = np.flatnonzero(near.sum(1) % 2)
    worst = np.abs(off[odd]).argmax(1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def cells(points: np.ndarray, count: int) -> np.ndarray:
    """Codes of the lattice point nearest to each point and of its ``count - 1`` neighbours
    nearest to the point."""
    whole, half = nearest_integers(points), nearest_integers(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(1) <= ((points - half) ** 2).sum(1)
    own = np.where(nearer[:, None], whole, half)
    steps = shortest_steps()
    # |p - own - step|**2 = |p - own|**2 + 2 - 2 (p - own) step
    best = np.argsort(-(points - own) @ steps.T, axis=1, kind="stable")[:, : count - 1]
    near = np.concatenate([own[:, None], own[:, None] + steps[best]], axis=1)
    doubled = (near * 2).astype(np.int64).view(np.uint64)
    return mix((doubled * mix(np.arange(1, 9))).sum(2)).view(np.int64)


def unit(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.sqrt((values * values).sum(1, keepdims=True))


def link_vectors(vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding",
                 least: float = 0.9, tables: int = 3, probes: int = 6, scale: float = 0.6,
                 block_rows: int = 1500) -> DataFrame:
    """``key``, ``n_links`` (other vectors of cosine ``least`` or more), ``component_id``
    (smallest key reachable by links) and ``kept`` (the component's first vector) for every row.

    Null or zero vectors and vectors with a null or non-finite component link with nothing; nor
    do rows without a key, whose component is null. Vectors are compared with those of their own
    length. Rows that share a key count one by one.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    fits = usable("vector") & F.col("id").isNotNull()
    good = rows.where(fits).withColumn("node", F.xxhash64("vector", F.lit(5))).checkpoint()
    distinct = good.groupBy("node").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"))

    def draws(width: int) -> np.ndarray:
        return np.random.default_rng((8, width)).normal(size=(tables, width, 8)) * scale

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("vector").value_lengths().to_numpy()
            parts = [batch.take(pa.array(some[at: at + 2000])) for width in np.unique(widths)
                     for some in [np.flatnonzero(widths == width)] for at in range(0, len(some), 2000)]
            for part in parts:
                points = unit(part.column("vector"))
                codes = np.concatenate([cells(points @ d, probes) + i for i, d in enumerate(draws(points.shape[1]))],
                                       axis=1)
                yield pa.RecordBatch.from_pydict({
                    **{c: part.column(c) for c in ("node", "vector", "copies")},
                    "cells": pa.FixedSizeListArray.from_arrays(codes.reshape(-1), codes.shape[1]).cast(
                        pa.list_(pa.int64()))})

    placed = distinct.mapInArrow(hashed, "node long, vector array<float>, copies long, cells array<long>"
                                 if dict(good.dtypes)["vector"] == "array<float>" else
                                 "node long, vector array<double>, copies long, cells array<long>")

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        cell, block = table["cell"][0].as_py(), table["block"].to_numpy()
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        points = unit(table["vector"].combine_chunks())
        codes = table["cells"].combine_chunks().flatten().to_numpy().reshape(len(node), tables, probes)
        one = np.flatnonzero(block == table["low"][0].as_py())
        two = np.flatnonzero(block == table["high"][0].as_py())
        found, near_a, near_b = np.zeros(len(node), np.int64), [], []
        for at in range(0, len(one), 256):
            a, b = np.nonzero(points[one[at: at + 256]] @ points[two].T >= least - 1e-12)
            a, b = one[a + at], two[b]
            a, b = (a[a < b], b[a < b]) if one[0] == two[0] else (a, b)
            first = np.ones(len(a), bool)
            for t in range(tables):
                for x, y in product(range(probes), repeat=2):
                    code = codes[a, t, x]
                    first &= (code != codes[b, t, y]) | (code >= cell)
            np.add.at(found, a[first], copies[b[first]])
            np.add.at(found, b[first], copies[a[first]])
            near_a.append(a)
            near_b.append(b)
        root = labels(len(node), np.concatenate(near_a), np.concatenate(near_b)) if near_a else np.arange(len(node))
        linked = np.flatnonzero((found > 0) | (root != np.arange(len(node))))
        return pa.table({"node": node[linked], "links": found[linked], "root": node[root[linked]]})

    placed = placed.withColumn("cell", F.explode(F.array_distinct("cells"))).withColumn("width", F.size("vector"))
    blocks = in_blocks(placed, ["cell", "width"], "node", block_rows)
    found = blocks.groupBy("cell", "width", "low", "high").applyInArrow(
        compare, "node long, links long, root long").checkpoint()
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = (good.groupBy("node").agg(F.count("*").alias("copies"), F.min("id").alias("first"))
             .join(links, "node", "left").join(roots.withColumnRenamed("id", "node"), "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    lowest = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    nodes = nodes.join(lowest, "root").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = good.select("id", "node").join(nodes, "node").select("id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(fits, F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"),
                                     F.col("id").alias("component_id"))
    return linked.union(alone).select(F.col("id").alias(key), "n_links", "component_id",
                                      (F.col("id") == F.col("component_id")).alias("kept"))
