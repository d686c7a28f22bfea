"""Group documents whose sets of word n-grams overlap, with signature trees.

Documents with equal sets are taken as one. Short combinations of minimum hashes then tell
which sets may belong together, and connected ones form a cluster: a pair at the threshold
is missed with a chance of one in a million. Every cluster is a tree. Its upper nodes are
ranges of set sizes, of which only neighbours can hold similar sets; below them are blocks of
bounded size, then leaves. A leaf holds its sets' bitmaps, their OR and smallest size. Two
nodes are traversed together only while some set of one could overlap the other enough; what
is left is compared exactly, unless it is known to be connected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from historymart.llm.groups import components, in_blocks
from historymart.llm.text import WORDS, Words, mix, span_hashes, word_chunks

LEAF = 32
BITMAP_WORDS = 32


def ngram_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of every text, one after the other, and their bounds.
    A text of fewer words has one n-gram, the whole; one without words none."""
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < size))
    whole = span_hashes(words.hash, words.first[short], words.first[short + 1], WORDS)
    start = words.windows(size)
    grams, at = span_hashes(words.hash, start, start + size, WORDS), np.searchsorted(start, words.first)
    sets = [np.unique(grams[a:b]) for a, b in zip(at[:-1], at[1:])]
    for i, value in zip(short, whole):
        sets[i] = value[None]
    return np.concatenate(sets), np.append(0, np.cumsum([len(s) for s in sets]))


def signatures(grams: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """``bands`` hashes of ``rows`` minimum hashes each, for every set that is not empty."""
    seeds = mix(np.arange(1, 2 * bands * rows + 1)).reshape(bands, rows, 2) | np.uint64(1)
    out = np.zeros((len(bounds), bands), np.uint64)
    for band in range(bands):
        for a, b in seeds[band]:
            out[:, band] = mix(out[:, band] + np.minimum.reduceat((grams ^ a) * b, bounds))
        out[:, band] += np.uint64(band)
    return out.view(np.int64)


def described(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """Set size, a hash of the whole set and its signatures for every document."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in word_chunks(batch.column("text"), lower=True):
                grams, bounds = ngram_sets(words, size)
                count = np.diff(bounds)
                full = np.flatnonzero(count)
                whole = np.zeros(len(count), np.uint64)
                keys = np.zeros((len(count), bands), np.int64)
                if len(full):
                    whole[full] = mix(np.add.reduceat(mix(grams + np.uint64(77)), bounds[full]))
                    keys[full] = signatures(grams, bounds[full], bands, rows)
                part = batch.slice(row, len(count))
                yield pa.RecordBatch.from_pydict({
                    "doc": part.column("doc"), "row": part.column("row"), "n_shingles": count,
                    "node": whole.view(np.int64),
                    "keys": pa.ListArray.from_arrays(np.arange(len(count) + 1, dtype=np.int32) * bands,
                                                     keys.reshape(-1))})

    return docs.mapInArrow(found, "doc long, row long, n_shingles long, node long, keys array<long>")


def with_sets(docs: DataFrame, size: int) -> DataFrame:
    """The sets themselves, for documents that have a cluster."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in word_chunks(batch.column("text"), lower=True):
                grams, bounds = ngram_sets(words, size)
                part = batch.slice(row, len(bounds) - 1)
                yield pa.RecordBatch.from_pydict({
                    "cluster": part.column("cluster"), "node": part.column("node"),
                    "grams": pa.ListArray.from_arrays(bounds.astype(np.int32), grams.view(np.int64))})

    return docs.mapInArrow(found, "cluster long, node long, grams array<long>")


class Leaves:
    """Sets in leaves of up to LEAF, with their bitmaps and each leaf's OR and sizes."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets, self.size = sets, np.array([len(s) for s in sets])
        self.bits = np.zeros((len(sets), BITMAP_WORDS), np.uint64)
        flat = np.concatenate(sets).view(np.uint64)
        owner, bit = np.repeat(np.arange(len(sets)), self.size), flat % np.uint64(64 * BITMAP_WORDS)
        np.bitwise_or.at(self.bits, (owner, (bit >> np.uint64(6)).astype(int)),
                         np.uint64(1) << (bit & np.uint64(63)))
        self.first = np.arange(0, len(sets), LEAF)
        self.any = np.bitwise_or.reduceat(self.bits, self.first)
        self.least = np.minimum.reduceat(self.size, self.first)


def could_overlap(bits: np.ndarray, size: int, others: np.ndarray, least: np.ndarray,
                  threshold: float) -> np.ndarray:
    """Whether a set may be similar to one below each node: the bits that the node lacks
    are elements that no set below it shares."""
    most = size - np.bitwise_count(bits & ~others).sum(1)
    return most * (1 + threshold) >= threshold * (size + least) - 1e-6


def similar(one: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Exact test of one sorted set against several."""
    flat = np.concatenate(others)
    size = np.array([len(o) for o in others])
    at = np.minimum(np.searchsorted(one, flat), len(one) - 1)
    both = np.add.reduceat((one[at] == flat).astype(np.int64), np.cumsum(size) - size)
    return 100 * both >= percent * (len(one) + size - both)


def linked(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Traverse the leaves of sets ``a`` and ``b`` together; return for every set the
    smallest number of a set that it is connected to."""
    tree, root = Leaves([sets[i] for i in b]), np.arange(len(sets))
    threshold = percent / 100
    single = Leaves([sets[i] for i in a])
    for i, number in enumerate(a):
        leaves = np.flatnonzero(could_overlap(single.bits[i], single.size[i], tree.any, tree.least, threshold))
        below = (leaves[:, None] * LEAF + np.arange(LEAF)).reshape(-1)
        below = below[below < len(b)]
        below = below[root[b[below]] != root[number]]
        below = below[could_overlap(single.bits[i], single.size[i], tree.bits[below], tree.size[below], threshold)]
        for at in range(0, len(below), 64):
            some = below[at: at + 64]
            some = some[root[b[some]] != root[number]]
            if len(some):
                hit = b[some[similar(single.sets[i], [tree.sets[j] for j in some], percent)]]
                joined = np.append(root[hit], root[number])
                root[np.isin(root, joined)] = joined.min()
    return root


def group_documents(docs: DataFrame, *, size: int = 5, percent: int = 80, key: str = "doc_id",
                    text: str = "text", block_rows: int = 1500) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` (the smallest key reachable by links),
    ``row_hash`` (the xxhash64 of key and text) and ``group`` (equal for rows connected by
    links) for every row. Two documents link when their sets of ``size``-word n-grams (A-Z
    lower-cased) have at least ``percent`` hundredths of their union in common.

    Documents without words link with nothing, nor do rows without a key, whose component is
    null. Rows that share a key are compared like any others, so groups that do not link can
    have the same component.
    """
    threshold = percent / 100
    rows = max(1, math.ceil(math.log(0.55) / math.log(threshold))) if percent < 100 else 1
    bands = math.ceil(math.log(1e-6) / math.log(1 - threshold ** rows)) if percent < 100 else 1
    thin = docs.select(F.col(key).cast("long").alias("doc"), F.xxhash64(key, text).alias("row"),
                       F.col(text).alias("text"))
    all_ = described(thin, size, bands, rows).checkpoint()
    distinct = (all_.where("n_shingles > 0 and doc is not null").groupBy("node")
                .agg(F.min(F.struct("doc", "row")).alias("first"), F.first("keys").alias("keys")).checkpoint())
    shared = distinct.select("node", F.explode("keys").alias("cell"))
    lowest = (shared.groupBy("cell").agg(F.min("node").alias("low"), F.max("node").alias("top"))
              .where("low < top").drop("top"))
    clusters = components(shared.join(lowest, "cell").where("node != low")
                          .select(F.col("node").alias("a"), F.col("low").alias("b")))
    wanted = (distinct.join(clusters.withColumnRenamed("id", "node"), "node")
              .select("node", F.col("root").alias("cluster"), F.col("first.row").alias("row")))
    sets = with_sets(thin.join(wanted, "row"), size)
    # Sets whose sizes differ by more than one step cannot be similar.
    step = F.floor(F.log(F.size("grams")) / -math.log(min(threshold, 0.99)) + 1e-9)
    sets = (sets.withColumn("own", step).withColumn("range", F.explode(F.array(F.col("own"), F.col("own") + 1))))
    blocks = in_blocks(sets, ["cluster", "range"], "node", block_rows)

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("node")
        node, block, own = (table[c].to_numpy() for c in ("node", "block", "own"))
        low, high, range_ = (table[c][0].as_py() for c in ("low", "high", "range"))
        flat, bounds = table["grams"].combine_chunks().flatten().to_numpy().view(np.uint64), table["grams"].combine_chunks()
        ends = np.append(0, np.cumsum(bounds.value_lengths().to_numpy()))
        sets = [flat[x:y] for x, y in zip(ends[:-1], ends[1:])]
        # Pairs with both sets in the smaller size range meet in that range's own group.
        one = np.flatnonzero((block == low) & (own == range_))
        two = np.flatnonzero(block == high)
        root = linked(sets, one, two, percent) if len(one) and len(two) else np.arange(len(node))
        if low != high:
            one, two = np.flatnonzero((block == high) & (own == range_)), np.flatnonzero((block == low) & (own < range_))
            if len(one) and len(two):
                more = linked(sets, one, two, percent)
                return pa.table({"a": np.append(node, node), "b": np.append(node[root], node[more])})
        return pa.table({"a": node, "b": node[root]})

    links = blocks.groupBy("cluster", "range", "low", "high").applyInArrow(compare, "a long, b long").where("a != b")
    nodes = distinct.select("node", F.col("first.doc").alias("doc")).join(
        components(links).withColumnRenamed("id", "node"), "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    found = nodes.join(nodes.groupBy("root").agg(F.min("doc").alias("component_id")), "root").select(
        "node", "component_id", "root", F.lit(True).alias("whole"))
    return (all_.withColumn("whole", F.expr("n_shingles > 0 and doc is not null"))
            .join(found, ["node", "whole"], "left")
            .select(F.col("doc").alias(key), "n_shingles", F.coalesce("component_id", "doc").alias("component_id"),
                    F.col("row").alias("row_hash"), F.coalesce("root", "row").alias("group")))
