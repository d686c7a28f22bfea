"""Approximate search for the largest inner products by multiprobe p-stable hashing.

Vectors are scaled by the largest length and get one more coordinate, which makes all of
them unit vectors and the order of inner products that of distances. In each table, random
Gaussian projections cut into intervals place a vector in a bucket. By p-stability the
projections of a query and of a neighbour at distance d differ by a normal number of
deviation d, so the chance that a perturbed bucket holds the neighbour is known. A query
visits buckets in falling order of that chance until its tables together reach the wanted
recall. Candidates of all tables are merged and ranked by their exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import erf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from historymart.llm.near_vectors import usable

CODE = 64  # intervals of one projection are numbered from -CODE / 2

normal = np.vectorize(lambda x: (1 + erf(x / 2 ** 0.5)) / 2, otypes=[float])


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def neighbour_distance(good: DataFrame, wanted: int, longest: float, sample: int = 4000) -> float:
    """Distance within which most queries have ``wanted`` neighbours, judged from the rows of
    smallest hash: 64 of them as queries against ``sample``."""
    rows = good.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toPandas()["vector"]
    points = np.stack(rows.to_numpy()).astype(float)
    rank = min(len(points) - 1, max(1, round(wanted * len(points) / max(1, good.count()))))
    queries = points[:64]
    products = queries @ points.T / longest / np.linalg.norm(queries, axis=1)[:, None]
    near = -np.partition(-products, rank, axis=1)[:, rank]
    return float(np.sqrt(np.quantile(2 - 2 * near, 0.9)))


def nearest(vectors: DataFrame, queries: DataFrame, *, key: str = "vec_id", vector: str = "embedding",
            k: int = 20, recall: float = 0.97, tables: int = 2, projections: int = 2,
            width: float = 1.6, block_rows: int = 4000) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``key`` and ``score`` of the ``k`` nearest found for
    every row of ``queries``, without the query's own key; ties go to the smaller key.

    Rows take no part if their key or vector is null, or their vector is zero or has null or
    non-finite components. Vectors are compared with those of their own length, one length after
    the other. A key found several times counts once. A query that finds fewer rows than there are
    to find searches all of them.
    """
    def clean(rows: DataFrame) -> DataFrame:
        return (rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
                .where(usable("vector") & F.col("id").isNotNull()))

    result = f"query_id long, rank int, {key} long, score double"
    good, asked = clean(vectors), clean(queries)
    found = vectors.sparkSession.createDataFrame([], result)
    for (size,) in good.select(F.size("vector")).distinct().collect():
        own = F.size("vector") == size
        found = found.union(nearest_of_length(good.where(own), asked.where(own), size, k, recall, tables, projections,
                                              width, block_rows))
    return found


def nearest_of_length(good: DataFrame, asked: DataFrame, size: int, k: int, recall: float, tables: int,
                      projections: int, width: float, block_rows: int) -> DataFrame:
    """The search among vectors (``id``, ``vector``) of one length. Of many equal vectors only those
    that can be in a result are compared."""
    same = Window.partitionBy(F.xxhash64("vector")).orderBy("id")
    good = good.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1).drop("place").checkpoint()
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    longest = good.agg(F.max(square)).first()[0] ** 0.5
    distance = max(neighbour_distance(good, k, longest), 1e-6)
    chance = 1 - (1 - recall) ** (1 / tables)
    random = np.random.default_rng(2)
    draws = random.normal(size=(tables, size + 1, projections))
    shifts = random.uniform(0, width, size=(tables, projections))
    offsets = np.stack(np.meshgrid(*[np.arange(-6, 7)] * projections), -1).reshape(-1, projections)
    powers = CODE ** np.arange(projections)

    def bucket(numbers: np.ndarray, table: int) -> np.ndarray:
        return (np.clip(numbers + CODE // 2, 0, CODE - 1) * powers).sum(-1) * tables + table

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column("vector")) / longest
            more = np.sqrt(np.maximum(0, 1 - (points * points).sum(1)))
            points = np.append(points, more[:, None], axis=1)
            for t in range(tables):
                cell = bucket(np.floor((points @ draws[t] + shifts[t]) / width).astype(int), t)
                yield pa.RecordBatch.from_pydict({"cell": cell, "id": batch.column("id"), "vector": batch.column("vector")})

    def visited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, len(b), 1000)):
            points = matrix(batch.column("vector"))
            points /= np.linalg.norm(points, axis=1)[:, None]
            for t in range(tables):
                at = (points @ draws[t][:-1] + shifts[t]) / width
                own = np.floor(at).astype(int)
                # Chance of every interval around the query's, for each projection.
                edge = (np.arange(-6, 8) + own[..., None] - at[..., None]) * width / distance
                each = np.diff(normal(edge), axis=-1)
                both = np.prod([each[:, p][:, offsets[:, p] + 6] for p in range(projections)], axis=0)
                order = np.argsort(-both, axis=1, kind="stable")
                before = np.cumsum(np.take_along_axis(both, order, 1), axis=1)
                use = np.ones(order.shape, bool)
                use[:, 1:] = before[:, :-1] < chance
                row, place = np.nonzero(use)
                cell = bucket(own[row] + offsets[order[row, place]], t)
                _, first = np.unique(np.stack([row, cell]), axis=1, return_index=True)
                yield pa.RecordBatch.from_pydict({"cell": cell[first], **{
                    c: batch.column(c).take(pa.array(row[first])) for c in ("id", "vector")}})

    schema = "cell long, id long, vector array<double>"
    buckets, visits = good.mapInArrow(stored, schema), asked.mapInArrow(visited, schema)
    def best(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks, ids = table["asks"].to_numpy(), table["id"].to_numpy()
        points = matrix(table["vector"].combine_chunks())
        found, others = [], points[~asks]
        for at in range(0, int(asks.sum()), 256):
            q_ids, q = ids[asks][at: at + 256], points[asks][at: at + 256]
            products = q @ others.T
            products[q_ids[:, None] == ids[~asks][None]] = -np.inf
            top = min(k, len(others))
            least = -np.partition(-products, top - 1, axis=1)[:, top - 1] if top else np.zeros(len(q))
            row, column = np.nonzero((products >= least[:, None] - 1e-9 * longest ** 2) & np.isfinite(products))
            score = (q[row] * others[column]).sum(1)
            other = ids[~asks][column]
            order = np.lexsort((other, -score, row))
            row, other, score = row[order], other[order], score[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            found.append(np.rec.fromarrays([q_ids[row], other, score])[place < k])
        found = np.concatenate(found) if found else np.rec.fromarrays([ids[:0], ids[:0], points[:0, 0]])
        return pa.table({"query_id": found["f0"], "id": found["f1"], "score": found["f2"]})

    def search(visits: DataFrame) -> DataFrame:
        counts = (buckets.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).alias("parts"))
                  .join(visits.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).alias("askers")), "cell"))

        def dealt(rows: DataFrame, asks: bool) -> DataFrame:
            own, other = ("askers", "parts") if asks else ("parts", "askers")
            return (rows.join(counts, "cell").withColumn("_own", F.pmod(F.xxhash64("id", F.lit(3)), own))
                    .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                    .select("cell", F.col("_other" if asks else "_own").alias("part"), F.lit(asks).alias("asks"),
                            F.col("_own" if asks else "_other").alias("asker"), "id", "vector"))

        return (dealt(buckets, False).union(dealt(visits, True)).groupBy("cell", "part", "asker")
                .applyInArrow(best, "query_id long, id long, score double"))

    found = search(visits).distinct().checkpoint()
    # The buckets of one table, at most CODE ** projections, hold every row once.
    all_cells = [r.cell for r in buckets.where(F.col("cell") % tables == 0).select("cell").distinct().collect()]
    enough = min(k, good.select("id").distinct().count() - 1)
    served = found.groupBy("query_id").agg(F.count("*").alias("n")).where(F.col("n") >= enough)
    short = asked.join(served.select(F.col("query_id").alias("id")), "id", "left_anti")
    more = search(short.withColumn("cell", F.explode(F.lit(all_cells).cast("array<long>"))).select("cell", "id", "vector"))
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.union(more).distinct().withColumn("rank", ranked).where(F.col("rank") <= k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "id", "score")
