"""A text quality classifier: hashed word n-grams, logistic regression, FTRL updates.

The features of a text are its words, pairs of neighbouring words, the words' shapes
(which kinds of characters a word holds and how it ends), pairs of shapes, and whether a
word repeats the one before. Each is hashed to one of ``2**BITS`` weights; a text's score is
the logistic function of the mean weight of its features times a fixed scale, a sparse dot
product. Nothing but the text enters a score. Null and empty texts have no feature but the
constant one.

Models are fitted on a bounded sample of labelled rows: parts of it are learned side by
side, each by follow-the-regularised-leader steps, and their weights averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from historymart.llm.text import Words, mix, schema_with, with_columns, word_chunks

BITS = 18
SCALE = 30.0
# Steps of the learner: rate, its offset, and the two penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1e-4, 1e-4

# One bit for each kind of byte: lower case, upper case, digit, punctuation, beyond ASCII.
KIND = np.zeros(256, dtype=np.uint8)
KIND[33:127] = 8
KIND[97:123], KIND[65:91], KIND[48:58], KIND[128:] = 1, 2, 4, 16


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers of all features of the texts, and where each text's begin."""
    n = len(words.hash)
    if not n:
        return np.zeros(0, np.int64), np.zeros(len(words.first), np.int64)
    kind = KIND[words.data]
    shape = np.bitwise_or.reduceat(kind, words.start).astype(np.uint64)
    before_last = np.maximum(words.end - 2, words.start)
    shape |= kind[words.end - 1].astype(np.uint64) << np.uint64(8)
    shape |= kind[before_last].astype(np.uint64) << np.uint64(16)
    opens = np.zeros(n + 1, dtype=bool)
    opens[words.first] = True
    before = np.roll(words.hash, 1)
    before[opens[:n]] = 0
    shape_before = np.roll(shape, 1)
    shape_before[opens[:n]] = 0
    of_word = np.stack([
        mix(words.hash), mix(words.hash + mix(before)), mix(shape + np.uint64(1 << 32)),
        mix((shape << np.uint64(24)) + shape_before + np.uint64(1 << 60)),
        mix((words.hash == before).astype(np.uint64) + np.uint64(1 << 61))], axis=1)
    return (of_word.reshape(-1) >> np.uint64(64 - BITS)).astype(np.int64), words.first * 5


def learn(texts: pa.Array, labels: np.ndarray, epochs: int) -> np.ndarray:
    """Weights (the constant last) after ``epochs`` passes over the rows in their order."""
    rows = []
    for _, words in word_chunks(texts):
        index, first = features(words)
        for a, b in zip(first[:-1], first[1:]):
            at, count = np.unique(index[a:b], return_counts=True)
            rows.append((np.append(at, 1 << BITS), np.append(count * (SCALE / max(1, b - a)), 1.0)))
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(z, n):
        return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    for _ in range(epochs):
        for (at, value), label in zip(rows, labels):
            w = weights(z[at], n[at])
            step = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
            z[at] += step - (np.sqrt(n[at] + step * step) - np.sqrt(n[at])) / ALPHA * w
            n[at] += step * step
    return weights(z, n)


def fit(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text",
        label: str = "quality", max_rows: int = 16_000, part_rows: int = 2_000, epochs: int = 5) -> np.ndarray:
    """Learn from at most ``max_rows`` labelled rows, those of smallest key hash, in parts of
    about ``part_rows``.

    Rows without a key or label are left out; of several labels for one key the largest
    counts. Without any row all weights are 0 and every score 0.5. The sample of keys is
    bounded, so it is broadcast and only its texts are shuffled.
    """
    sample = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(key).alias("_key")).agg(F.max(label).cast("double").alias("_label"))
              .orderBy(F.xxhash64("_key"), "_key").limit(max_rows).checkpoint())
    parts = max(1, -(-sample.count() // part_rows))
    rows = (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
            .join(F.broadcast(sample), "_key")
            .withColumn("_part", F.pmod(F.xxhash64("_key", F.lit(1)), F.lit(parts))))

    def one_part(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("_key")
        found = learn(table["_text"].combine_chunks(), table["_label"].to_numpy(), epochs)
        at = np.flatnonzero(found)
        return pa.table({"at": at, "weight": found[at]})

    learned = rows.groupBy("_part").applyInArrow(one_part, "at long, weight double")
    weights = np.zeros((1 << BITS) + 1)
    for at, weight in learned.groupBy("at").agg(F.sum("weight")).toPandas().itertuples(index=False):
        weights[at] = weight / parts
    return weights


def score(docs: DataFrame, weights: np.ndarray, text: str = "text",
          into: str = "quality_score") -> DataFrame:
    """Add the probability of label 1 to every row, in one pass without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in batches:
            for row, words in word_chunks(batch.column(text)):
                index, first = features(words)
                total = np.append(0, np.cumsum(w[index]))
                logit = w[-1] + SCALE * (total[first[1:]] - total[first[:-1]]) / np.maximum(1, np.diff(first))
                yield with_columns(batch.slice(row, len(logit)), {into: pa.array(1 / (1 + np.exp(-logit)))})

    return docs.mapInArrow(scored, schema_with(docs.schema, [T.StructField(into, T.DoubleType())]))
