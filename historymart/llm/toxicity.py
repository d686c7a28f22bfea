"""Find toxic words with a linear-chain conditional random field, and score whole texts.

Labels tell which texts are toxic, not which words. So the words to learn from are labelled first:
in a toxic text, those whose form or first bytes occur in toxic texts far more often than chance
allows; in other texts, none. The field then learns a weight for every hashed form and beginning
of a word, and for the steps between clean and toxic words.

Forward and backward messages give each word its marginal chance to be toxic, given the whole
text. A step of the messages is a fractional linear function; such functions compose, so all
messages of a chunk of texts are found by a blocked scan. A text's score rests on its expected
number of toxic words and its length, weighed by labelled texts that the field never saw.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from historymart.llm.groups import stored
from historymart.llm.text import BYTES, BYTE_VALUE, Words, mix, schema_with, span_hashes, with_columns, word_chunks

BITS = 18
BEGINNINGS = (4, 5, 6, 7)  # bytes
# A form is a sign of toxic text if it is so many times more frequent there, and its
# log-likelihood ratio shows that this is no accident among 2**BITS forms.
RATIO, EVIDENCE = 4.0, 25.0
RATE = 0.5
SPAN = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def forms(words: Words) -> np.ndarray:
    """Weight numbers of every word: its whole form and its beginnings."""
    found = [mix(words.hash)]
    for n in BEGINNINGS:
        end = np.minimum(words.start + n, words.end)
        found.append(mix(span_hashes(BYTE_VALUE[words.data], words.start, end, BYTES) + np.uint64(n)))
    return (np.stack(found, axis=1) >> np.uint64(64 - BITS)).astype(np.int32)


def messages(a: np.ndarray, b: np.ndarray, c: np.ndarray, block: int = 256) -> np.ndarray:
    """All r[i] = (a[i] + b[i] r[i-1]) / (1 + c[i] r[i-1]), from r[-1] = 0.

    Blocks run side by side: once to compose each block's steps into one, then, with what
    enters each block known, for the values."""
    rows = -(-len(a) // block)
    steps = np.zeros((3, rows * block))
    steps[1, len(a):] = 1
    steps[:, : len(a)] = a, b, c
    a, b, c = np.ascontiguousarray(steps.reshape(3, rows, block).transpose(0, 2, 1))
    # (p r + q) / (s r + t), scaled so that the largest is 1
    p, q, s, t = np.ones(rows), np.zeros(rows), np.zeros(rows), np.ones(rows)
    for i in range(block):
        p, q, s, t = b[i] * p + a[i] * s, b[i] * q + a[i] * t, c[i] * p + s, c[i] * q + t
        most = np.maximum(np.maximum(p, q), np.maximum(s, t))
        p, q, s, t = p / most, q / most, s / most, t / most
    enters, r = np.zeros(rows), 0.0
    for i, (w, x, y, z) in enumerate(zip(p.tolist(), q.tolist(), s.tolist(), t.tolist())):
        enters[i] = r
        r = (w * r + x) / (y * r + z)
    out = np.empty((block, rows))
    for i in range(block):
        enters = out[i] = (a[i] + b[i] * enters) / (1 + c[i] * enters)
    return out.T.reshape(-1)


def marginals(signs: np.ndarray, first: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's chance to be toxic, and the expected numbers of the three ``steps``: into,
    out of and between toxic words. ``signs`` are the words' own scores; ``first`` marks
    the first words of texts, which follow a clean word."""
    gain = np.exp(np.clip(signs, -30, 30))
    into, out, stay = np.exp(steps)
    a, b, c = gain * into, np.where(first, gain * into, gain * stay), np.where(first, 1.0, out)
    ahead = messages(a, b, c)[: len(signs)]
    later = [np.append(x[1:], end)[::-1] for x, end in ((c, 1.0), (b, 0.0), (a, 0.0))]
    behind = messages(*later)[: len(signs)][::-1]
    before = np.where(first, 0, np.append(0, ahead[:-1]))
    ways = np.stack([a * behind, before * c, before * b * behind])
    return ahead * behind / (1 + ahead * behind), (ways / (1 + ways.sum(0))).sum(1)


def toxic_forms(chunks: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """Which forms are signs of toxic text, judged by the numbers of texts that have them.
    ``chunks`` hold forms, the text of each word, and the texts' labels."""
    has, texts = np.zeros((2, 1 << BITS)), np.zeros(2)
    for form, text, label in chunks:
        pairs = np.unique(text[:, None].astype(np.int64) << BITS | form)
        toxic = label[pairs >> BITS] > 0
        for i, some in enumerate((~toxic, toxic)):
            has[i] += np.bincount(pairs[some] & ((1 << BITS) - 1), minlength=1 << BITS)
            texts[i] += (label > 0).sum() if i else (label <= 0).sum()
    if not texts.all():
        return np.zeros(1 << BITS, bool)
    expected = has.sum(0) * (texts / texts.sum())[:, None]
    evidence = 2 * (has * np.log(np.maximum(has, 1e-9) / np.maximum(expected, 1e-9))).sum(0)
    return (evidence >= EVIDENCE) & (has[1] / texts[1] >= RATIO * has[0] / texts[0])


def learn(texts: pa.Array, labels: np.ndarray, epochs: int) -> np.ndarray:
    """Weights of all forms, then of a word as such and of the three steps."""
    chunks = []
    for row, words in word_chunks(texts, lower=True):
        if len(words.hash):
            chunks.append((forms(words), words.text_of(), labels[row: row + len(words.first) - 1]))
    signs = toxic_forms(chunks)
    weights, squares = np.zeros((1 << BITS) + 4), np.full((1 << BITS) + 4, 1e-3)
    weights[1 << BITS] = -4.0
    for _ in range(epochs):
        for form, text, label in chunks:
            toxic = signs[form].any(1) & (label[text] > 0)
            first = np.append(True, text[1:] != text[:-1])
            chance, expected = marginals(weights[form].sum(1) + weights[1 << BITS], first, weights[-3:])
            before = np.append(False, toxic[:-1]) & ~first
            seen = [(toxic & ~before).sum(), (~toxic & before).sum(), (toxic & before).sum()]
            off = chance - toxic
            slope = np.append(np.bincount(form.reshape(-1), np.repeat(off, form.shape[1]), 1 << BITS),
                              [off.sum(), *(expected - seen)]) + 1e-2 * weights
            squares += slope * slope
            weights -= RATE * slope / np.sqrt(squares)
    return weights


@dataclass
class Model:
    """Weights of the field, and of a text's constant, expected toxic words and length."""

    weights: np.ndarray
    of_text: np.ndarray


def evidence(toxic_words: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(words)), np.log(toxic_words + 1e-3), np.log1p(words)], axis=1)


def weigh(toxic_words: np.ndarray, words: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression of the labels on a text's evidence, by Newton's steps."""
    x, found = evidence(toxic_words, words), np.array([0.0, 1.0, 0.0])
    if not len(labels):
        return np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        slope = x.T @ (p - labels) + 0.1 * (found - [0, 1, 0])
        found = found - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    return found


def with_spans(docs: DataFrame, weights: np.ndarray, text: str, names: list[str], values) -> DataFrame:
    """Add ``toxic_spans`` and the columns ``names`` to every row, in one pass; ``values`` makes them
    of the texts' expected numbers of toxic words and numbers of words."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    added = [T.StructField("toxic_spans", SPAN), *(T.StructField(n, T.DoubleType()) for n in names)]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in batches:
            for row, words in word_chunks(batch.column(text), lower=True):
                n = len(words.first) - 1
                of, chance = words.text_of(), np.zeros(0)
                if len(of):
                    first = np.append(True, of[1:] != of[:-1])
                    chance, _ = marginals(w[forms(words)].sum(1) + w[1 << BITS], first, w[-3:])
                total = np.append(0, np.cumsum(chance))[words.first]
                toxic = np.flatnonzero(chance >= 0.5)
                new = np.append(True, (np.diff(toxic) > 1) | (np.diff(of[toxic]) > 0))[: len(toxic)]
                opens, closes = toxic[new], toxic[np.append(new[1:], True)[: len(toxic)]]
                part = batch.slice(row, n)
                starts = np.append(0, np.cumsum(pa.compute.binary_length(part.column(text)).fill_null(0).to_numpy(
                    zero_copy_only=False)))[of[opens]]
                spans = pa.ListArray.from_arrays(
                    np.searchsorted(of[opens], np.arange(n + 1)).astype(np.int32),
                    pa.StructArray.from_arrays([pa.array((words.start[opens] - starts).astype(np.int32)),
                                                pa.array((words.end[closes] - starts).astype(np.int32))], ["start", "end"]))
                made = values(np.diff(total), np.diff(words.first))
                yield with_columns(part, {"toxic_spans": spans, **{n: pa.array(x.astype(float)) for n, x in zip(names, made)}})

    return docs.mapInArrow(found, schema_with(docs.schema, added))


def fit(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic",
        max_rows: int = 16_000, part_rows: int = 3_200, epochs: int = 12) -> Model:
    """Learn from at most ``max_rows`` labelled rows, those of smallest key hash. Four fifths, in
    parts of about ``part_rows``, teach the field; the rest weighs the evidence of a text.

    Rows without a key or label are left out; of several labels for one key the largest
    counts. Without any row every score is 0.5. The sample of keys is bounded, so it is
    broadcast and only its texts are shuffled.
    """
    sample = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(key).alias("_key")).agg(F.max(label).cast("double").alias("_label"))
              .orderBy(F.xxhash64("_key"), "_key").limit(max_rows).checkpoint())
    parts = max(1, -(-sample.count() * 4 // (5 * part_rows)))
    spread = F.pmod(F.xxhash64("_key", F.lit(1)), F.lit(5 * parts))
    rows = stored(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
                  .join(F.broadcast(sample), "_key").withColumn("_part", spread), "labelled_texts")

    def one_part(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("_key")
        found = learn(table["_text"].combine_chunks(), table["_label"].to_numpy(), epochs)
        at = np.flatnonzero(found)
        return pa.table({"at": at, "weight": found[at]})

    learned = (rows.where(F.col("_part") >= parts).withColumn("_part", F.col("_part") % parts)
               .groupBy("_part").applyInArrow(one_part, "at long, weight double"))
    weights = np.zeros((1 << BITS) + 4)
    for at, weight in learned.groupBy("at").agg(F.sum("weight")).toPandas().itertuples(index=False):
        weights[at] = weight / parts
    names = ["toxic_words", "words"]
    kept = with_spans(rows.where(F.col("_part") < parts), weights, "_text", names, lambda *counts: counts).select(
        *names, "_label").toPandas()
    return Model(weights, weigh(*(kept[c].to_numpy() for c in kept)))


def score(docs: DataFrame, model: Model, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add the probability that a text is toxic, and ``toxic_spans``, the byte offsets (start and
    end in UTF-8) of its runs of toxic words. Nothing but the text enters a score. Null and
    empty texts have no span and the score of a text without words. Columns named like an
    added one are replaced."""
    def chance(toxic_words: np.ndarray, words: np.ndarray) -> list[np.ndarray]:
        return [1 / (1 + np.exp(-np.clip(evidence(toxic_words, words) @ model.of_text, -700, 700)))]

    return with_spans(docs, model.weights, text, [into], chance)
