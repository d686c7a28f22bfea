"""Mix sources to target weights by Pareto order sampling.

Every source gets a target, counted in the documents' sizes. Its documents are expected
``target / source size`` times in the mix: the whole part of that is certain, the rest is
the mean inclusion probability of one more copy. Short documents have a higher probability
``p`` than long ones, so that no long text weighs heavily by chance; weighted by size, the
mean is kept exactly. Documents are ranked by the odds of a random number divided by the odds
of ``p``, and are taken in that order until the source reaches its target; one further
document, whose size fits the remaining gap best, closes it.

Random numbers are hashes of the document key, so reruns agree. Per source only a few
numbers reach the driver; documents are neither shuffled nor collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

WORD = r"[^\x20\x09-\x0D]+"
CELLS = 1 << 16
# Size at which a document counts as half long.
HALF_LONG = 500


def word_count(text: str) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: Sequence[int], weights: Sequence[float], share: float,
            most: float) -> list[float]:
    """Shares of ``share * sum(sizes)`` in proportion to the weights, none above ``most``
    times its source; what exceeds that goes to the others, again by weight."""
    found, left, open_ = [0.0] * len(sizes), min(share, most) * sum(sizes), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= most * sizes[i]}
        for i in full or open_:
            found[i] = most * sizes[i] if full else unit * weights[i]
            left -= found[i]
        open_ = open_ - full if full else set()
    return found


def length_rank(size: Column) -> Column:
    """How long a document is, from 0 to 999; whole numbers, so that sums never depend on row order."""
    return F.floor(size * 1000 / (size + HALF_LONG)).cast("long")


def inclusion(size: Column) -> Column:
    """Probability of one more copy: ``mean_chance`` on average, 0 to 1 for every document."""
    spread = F.least(F.col("mean_chance"), 1 - F.col("mean_chance"))
    return F.col("mean_chance") + spread * (F.col("mean_rank") - length_rank(size)) / 1000


def mix_sources(docs: DataFrame, size: Column, *, key: str = "doc_id", source: str = "source",
                weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 7) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` (times a document is taken).

    Sources are ordered by code point, null last, and take the weights in turn. Documents
    of size 0 and those of a source of size 0 are taken 0 times. Rows with the same key
    share their random number; a null key has one too. Columns of these names are replaced.
    The number of sources must be one that the driver can list.
    """
    spark = docs.sparkSession
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    thin = docs.select(F.col(source).alias("source"), F.coalesce(F.col(key), F.lit(-1 << 63)).alias("key"),
                       size.cast("long").alias("size"), u.alias("u")).where("size > 0").checkpoint()
    sources = sorted(thin.groupBy("source").agg(
        F.sum("size").alias("size"), F.sum(F.col("size") * length_rank(F.col("size"))).alias("ranks")).collect(),
                     key=lambda r: (r.source is None, r.source or ""))
    goal = targets([r["size"] for r in sources], [weights[i % len(weights)] for i in range(len(sources))],
                   share, most)

    def per_source(rows: list[tuple], columns: str) -> DataFrame:
        return F.broadcast(spark.createDataFrame(rows, f"source_ string, {columns}"))

    plan = [(r.source, r["size"], t, int(t / r["size"]), t / r["size"] % 1, r["ranks"] / r["size"]) for r, t in zip(sources, goal)]
    columns = "source_size long, target double, certain long, mean_chance double, mean_rank double"
    same = F.col("source").eqNullSafe(F.col("source_"))
    # Odds of u over odds of the inclusion probability, mapped to 0..1 in the same order.
    order = (F.col("u") * (1 - F.col("chance"))
             / (F.col("u") * (1 - F.col("chance")) + (1 - F.col("u")) * F.col("chance")))
    ranked = (thin.join(per_source(plan, columns), same).drop("source_").where("mean_chance > 0")
              .withColumn("chance", inclusion(F.col("size")))
              .withColumn("order", order).withColumn("cell", F.floor(F.col("order") * CELLS))
              .withColumn("wanted", F.col("target") - F.col("certain") * F.col("source_size")))
    cells = ranked.groupBy("source", "wanted", "cell").agg(F.sum("size").alias("words"))
    sofar = F.sum("words").over(Window.partitionBy("source").orderBy("cell"))
    cut = (cells.withColumn("before", sofar - F.col("words"))
           .where("before <= wanted and before + words > wanted").collect())
    cut = per_source([(r.source, r.cell, r.before) for r in cut], "cell_ long, before long")
    inside = Window.partitionBy("source").orderBy("order", "key")
    last = (ranked.join(cut, same & (F.col("cell") == F.col("cell_")))
            .withColumn("upto", F.col("before") + F.sum("size").over(inside))
            .groupBy("source", "wanted", "before")
            .agg(F.max(F.when(F.col("upto") <= F.col("wanted"), F.struct("order", "key", "upto"))).alias("last"),
                 F.min("cell").alias("cell")).collect())
    ends = [(r.source, r.last.order if r.last else r.cell / CELLS, r.last.key if r.last else -1 << 63,
             r.wanted - (r.last.upto if r.last else r.before)) for r in last]
    end_columns = "end_order double, end_key long, gap double"
    beyond = F.struct("order", "key") > F.struct("end_order", "end_key")
    fits = F.abs(F.col("size") - F.col("gap"))
    fill = {r.source: r.best.key for r in
            ranked.join(per_source(ends, end_columns), same).where(beyond & (fits < F.col("gap")))
            .groupBy("source").agg(F.min(F.struct(fits.alias("fits"), "key")).alias("best")).collect()}
    ended = {r[0]: r[1:3] for r in ends}
    plan = [(*p, *ended.get(p[0], (1.0 if p[4] else 0.0, (1 << 63) - 1)), fill.get(p[0])) for p in plan]
    added = ["source_size", "target", "certain", "mean_chance", "mean_rank", "chance", "end_order", "end_key", "fill_key"]
    everything = (docs.drop("size", "copies", *added).withColumn("size", size.cast("long"))
                  .join(per_source(plan, columns + ", end_order double, end_key long, fill_key long"),
                        F.col(source).eqNullSafe(F.col("source_")), "left")
                  .withColumn("chance", inclusion(F.col("size"))).withColumn("u", u).withColumn("key_", F.coalesce(F.col(key), F.lit(-1 << 63))))
    taken = ((F.col("mean_chance") > 0) & ((F.struct(order.alias("o"), F.col("key_").alias("k"))
                                       <= F.struct(F.col("end_order").alias("o"), F.col("end_key").alias("k")))
                                      | F.col("key_").eqNullSafe(F.col("fill_key"))))
    copies = F.when(F.col("size") > 0, F.col("certain") + taken.cast("int")).otherwise(0)
    return (everything.withColumn("copies", copies.cast("int"))
            .withColumn("source_size", F.coalesce("source_size", F.lit(0)).cast("long"))
            .withColumn("target", F.coalesce("target", F.lit(0.0)))
            .drop("source_", "u", "key_", "certain", "mean_chance", "mean_rank", "chance", "end_order", "end_key", "fill_key"))
