"""Mine hard negatives: rows of another label that score close to an anchor's positives.

All vectors are cut to whole steps, so scores are whole numbers that do not depend on the order
of a sum. Rows are ordered by label and along a Hilbert curve through the components that
vary most, and stored as blocks of one label. A block's zone map, the smallest and largest value
of every component, bounds the scores that an anchor can have in it by interval arithmetic.

A search asks for the best rows of an anchor within windows of scores. A bounded sample of the
rows gives every window a floor that the wanted rows reach in any case; the anchor then reads
just the blocks whose bounds meet one of its windows above the floor. Nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from historymart.llm.groups import stored

BLOCK = ["zone", "label", "width"]
AXES, BITS = 8, 7  # the curve's components and the bits of each
WINDOWS = "array<struct<number:long,low:long,high:long>>"
EVERYTHING = (1 << 62) - 1


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of every row of ``cells`` (whole numbers of ``bits`` bits).

    From the highest bit down, each bit of each axis tells how the cube of the remaining
    lower bits is turned; the Gray code of the turned bits is the position."""
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in x:
            upper = (axis >> bit) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(upper, below, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1, (1 << bit) - 1, 0)
    x ^= flip
    out = np.zeros_like(flip)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            out = out << 1 | (axis >> bit) & 1
    return out


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of whole numbers as floats while products stay exact, else as 64-bit numbers."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    exact = np.abs(values).max(initial=0).astype(float) ** 2 * max(1, values.shape[1]) < 2 ** 52
    return values.astype(float) if exact else values


def whole_points(rows: DataFrame, key: str, vector: str, label: str, steps: int) -> DataFrame:
    """The rows that take part: ``id``, ``label``, ``width`` and the vector in whole steps."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(fine, F.lit(False)))
            .select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                    F.size(vector).alias("width"),
                    F.transform(vector, lambda x: F.floor(x.cast("double") * steps)).alias("point")))


def in_blocks_along_curve(points: DataFrame, block_rows: int) -> DataFrame:
    """The points stored as blocks (``BLOCK``) of at most ``block_rows`` rows of one label."""
    spread = (points.select(F.posexplode("point").alias("axis", "value")).groupBy("axis")
              .agg(F.variance("value").alias("spread"), F.min("value").alias("low"), F.max("value").alias("high"))
              .orderBy(F.desc("spread"), "axis").limit(AXES).collect())

    @F.pandas_udf("long")
    def place(values):
        cells = np.stack(values.to_numpy())
        return type(values)(hilbert(np.clip(cells, 0, (1 << BITS) - 1), BITS))

    def cell(r):
        value = F.coalesce(F.get("point", F.lit(r.axis)), F.lit(r.low))
        return F.floor((value - r.low) * ((1 << BITS) - 1) / max(1, r.high - r.low))

    order = ["width", "label", "curve", "id"]
    curve = place(F.array(*[cell(r) for r in spread])) if spread else F.lit(0)
    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = points.withColumn("curve", curve).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    zone = F.floor(F.monotonically_increasing_id() / block_rows)
    return stored(rows.withColumn("zone", zone).drop("curve"), "vector_blocks")


def zone_maps(blocks: DataFrame) -> DataFrame:
    """Smallest and largest value of every component, for each block."""
    def ends(table: pa.Table) -> pa.Table:
        values = table["point"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        return pa.table({**{c: table[c][:1] for c in BLOCK}, "low": [values.min(0)], "high": [values.max(0)]})

    return blocks.groupBy(*BLOCK).applyInArrow(ends, "zone long, label long, width int, low array<long>, high array<long>")


def windows_of(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Row, number, low and high of every window of a table of anchors."""
    column = table["windows"]
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten()
    row = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())
    return row, *(flat.field(i).to_numpy() for i in range(3))


def with_floors(anchors: DataFrame, sample: DataFrame, same: bool, k: int) -> DataFrame:
    """Raise each window's low end to its ``k``-th best score in the sample, if it has one.
    The sample is bounded by its number of rows, so it is broadcast."""
    shared = anchors.sparkSession.sparkContext.broadcast(sample.toArrow())

    def raised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in (b.slice(i, 500) for b in batches for i in range(0, len(b), 500)):
            row, number, low, high = windows_of(batch)
            low, width = low.copy(), batch["width"].to_numpy()
            for size in np.unique(width):
                some = known.filter(pa.compute.equal(known["width"], int(size)))
                asked = np.flatnonzero(width == size)
                if some.num_rows < k:
                    continue
                scores = (matrix(batch["point"].take(pa.array(asked))) @ matrix(some["point"]).T).astype(np.int64)
                fits = (batch["label"].to_numpy()[asked][:, None] == some["label"].to_numpy()) == same
                fits &= batch["id"].to_numpy()[asked][:, None] != some["id"].to_numpy()
                for at in np.flatnonzero(width[row] == size):
                    i = np.searchsorted(asked, row[at])
                    inside = scores[i][fits[i] & (scores[i] >= low[at]) & (scores[i] <= high[at])]
                    if len(inside) >= k:
                        low[at] = np.partition(inside, len(inside) - k)[len(inside) - k]
            windows = pa.ListArray.from_arrays(
                np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32),
                pa.StructArray.from_arrays([number, low, high], ["number", "low", "high"]))
            yield pa.RecordBatch.from_pydict(
                {**{c: batch[c] for c in ("id", "label", "width", "point")}, "windows": windows})

    return anchors.mapInArrow(raised, f"id long, label long, width int, point array<long>, windows {WINDOWS}")


def best_in_windows(anchors: DataFrame, blocks: DataFrame, zones: DataFrame, sample: DataFrame, *,
                    same: bool, k: int, group_rows: int = 1000) -> DataFrame:
    """The ``k`` best rows in every window of every anchor: ``anchor``, ``number`` of the window,
    ``rank``, ``id`` and ``score``. Rows have the anchor's label (``same``) or another one.

    Anchors and zone maps meet in groups of at most about ``group_rows`` each."""
    asked = with_floors(anchors, sample, same, k)
    parts, pages = (max(1, -(-t.count() // group_rows)) for t in (anchors, zones))
    asked = (asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
             .withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(pages - 1)))))
    paged = (zones.withColumn("page", F.pmod(F.xxhash64(*BLOCK), F.lit(pages)))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    columns = ["zone", "of_label", "width", "part", "id", "point", "windows"]
    visit = f"zone long, of_label long, width int, part long, id long, point array<long>, windows {WINDOWS}"

    def visited(some: pa.Table, maps: pa.Table) -> pa.Table:
        found = [pa.table({c: [] for c in columns}, pa.schema([
            ("zone", pa.int64()), ("of_label", pa.int64()), ("width", pa.int32()), ("part", pa.int64()),
            *((c, some.schema.field(c).type) for c in ("id", "point", "windows"))]))]
        for size in np.unique(some["width"].to_numpy()) if maps.num_rows else ():
            mine = some.filter(pa.compute.equal(some["width"], int(size)))
            near = maps.filter(pa.compute.equal(maps["width"], int(size)))
            if not near.num_rows:
                continue
            points, low, high = matrix(mine["point"]), matrix(near["low"]).T, matrix(near["high"]).T
            up, down = np.maximum(points, 0), np.minimum(points, 0)
            most, least = up @ high + down @ low, up @ low + down @ high
            row, _, bottom, top = windows_of(mine)
            meets = (most[row] >= bottom[:, None]) & (least[row] <= top[:, None])
            needed = np.zeros(most.shape, bool)
            np.logical_or.at(needed, row, meets)
            needed &= (mine["label"].to_numpy()[:, None] == near["label"].to_numpy()) == same
            anchor, block = np.nonzero(needed)
            own = mine.take(pa.array(anchor))
            found.append(pa.table({
                "zone": near["zone"].take(pa.array(block)), "of_label": near["label"].take(pa.array(block)),
                "width": own["width"], **{c: own[c] for c in ("part", "id", "point", "windows")}}
            ).cast(found[0].schema))
        return pa.concat_tables(found)

    visits = stored(asked.groupBy("page", "part").cogroup(paged.groupBy("page", "part")).applyInArrow(visited, visit),
                    "block_visits").withColumnRenamed("of_label", "label")
    read = blocks.join(visits.select(*BLOCK, F.col("part").alias("reader")).distinct(), BLOCK)

    def compared(some: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros((0, 4), np.int64)]
        if some.num_rows and rows.num_rows:
            points, others = matrix(some["point"]), matrix(rows["point"]).T
            own, ids = some["id"].to_numpy(), rows["id"].to_numpy()
            row, number, low, high = windows_of(some)
            for at in range(0, len(row), 256):
                of = row[at: at + 256]
                first, back = np.unique(of, return_inverse=True)
                scores = (points[first] @ others).astype(np.int64)[back]
                window, column = np.nonzero((scores >= low[at: at + 256, None]) & (scores <= high[at: at + 256, None])
                                            & (own[of][:, None] != ids))
                score = scores[window, column]
                order = np.lexsort((ids[column], -score, window))
                window, column, score = window[order], column[order], score[order]
                top = np.arange(len(window)) - np.searchsorted(window, window) < k
                found.append(np.stack([own[of][window], number[at + window], ids[column], score], axis=1)[top])
        return pa.table(dict(zip(["anchor", "number", "id", "score"], np.concatenate(found).T.copy())))

    best = (visits.groupBy(*BLOCK, "part").cogroup(read.groupBy(*BLOCK, "reader"))
            .applyInArrow(compared, "anchor long, number long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("anchor", "number").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: str, *, key: str = "vec_id", vector: str = "embedding",
         label: str = "label", steps: int = 256, positives: int = 5, negatives: int = 10,
         least: int = 30, most: int = 90, block_rows: int = 2000, sample_rows: int = 4096) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``: for each anchor (rows that fulfil the SQL condition ``is_anchor``) and each
    of its ``positives`` best rows of the same label, the ``negatives`` best rows of other labels
    that score ``least`` to ``most`` hundredths of the positive. Ties go to the smaller key.

    Scores are inner products of the vectors in ``1 / steps``, rounded down. Rows with a null key,
    label or vector, or with a null or non-finite component, take no part. Vectors are compared
    with those of their own length. An anchor's key must be its own; other rows that share a
    key count one by one, but never for an anchor of that key.
    """
    blocks = in_blocks_along_curve(whole_points(vectors, key, vector, label, steps), block_rows)
    zones = stored(zone_maps(blocks), "zone_maps")
    sample = blocks.orderBy(F.xxhash64("id"), "id").limit(sample_rows).drop("zone")
    chosen = vectors.where(is_anchor).select(F.col(key).cast("long").alias("id")).distinct()
    anchors = stored(blocks.join(chosen, "id").drop("zone"), "anchors")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("number"), F.lit(-EVERYTHING).alias("low"),
                             F.lit(EVERYTHING).alias("high")))
    same = stored(best_in_windows(anchors.withColumn("windows", whole), blocks, zones, sample, same=True, k=positives)
                  .select("anchor", F.col("rank").cast("long").alias("number"), F.col("id").alias("positive_id"),
                          F.col("score").alias("positive_score")), "positives")
    low, high = F.ceil(F.col("positive_score") * least / 100), F.floor(F.col("positive_score") * most / 100)
    windows = (same.select("anchor", F.struct("number", low.alias("low"), high.alias("high")).alias("window"))
               .where("window.low <= window.high").groupBy(F.col("anchor").alias("id"))
               .agg(F.sort_array(F.collect_list("window")).alias("windows")))  # at most ``positives``
    other = best_in_windows(anchors.join(windows, "id"), blocks, zones, sample, same=False, k=negatives)
    return other.join(same, ["anchor", "number"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
