"""Remove long word spans that already occur in an earlier document.

Every run of ``span`` consecutive words is an edge of a de Bruijn graph: it joins the words
without the last to the words without the first. Edges are not handled one by one. Each
belongs to an anchor, the smallest-hashed short word run inside it, which depends on the
edge's words alone; consecutive edges with one anchor form a path of a few dozen edges.

1. Paths are joined with a summary of their anchor. Where all paths of an anchor are the same
   words, nothing branches: the path stands for all its edges at once.
2. Where paths of an anchor differ, equal ones are still compacted to the earliest document
   that has them. Only those go back, by document and position, to their source text, where
   their edges are compared one by one.

So every repeated span is found, whatever surrounds it, while unique text costs one row for
about twenty words. Words are compared by 64-bit hashes, spans by two more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from historymart.llm.groups import stored
from historymart.llm.text import (
    WORDS, Powers, Words, packed, schema_with, span_hashes, unpacked, with_columns, word_chunks)

ANCHOR_WORDS = 10
POSITION_BITS = 24
SECOND = Powers(0xA0761D6478BD642F)


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of every ``size`` neighbouring values."""
    reach = 1
    while 2 * reach <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = size - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def paths(words: Words, span: int) -> dict[str, np.ndarray]:
    """Anchor, content hash, text number, first word and number of edges of every path."""
    edge = words.windows(span)
    if not len(edge):
        return {k: np.zeros(0, np.int64) for k in ("anchor", "content", "text", "start", "edges")}
    at = np.arange(len(words.hash) - ANCHOR_WORDS + 1)
    short = span_hashes(words.hash, at, at + ANCHOR_WORDS, WORDS)
    # Hashes are ranked with the last bits of their positions. An anchor lies less than a span
    # after its edge begins, so these bits tell where, however many words there are.
    low = (1 << POSITION_BITS) - 1
    ranked = (short & ~np.uint64(low)) | (at & low).astype(np.uint64)
    anchor = (sliding_min(ranked, span - ANCHOR_WORDS + 1)[edge] & np.uint64(low)).astype(np.int64)
    anchor = edge + (anchor - edge & low)
    text = words.text_of()[edge]
    opens = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(text) != 0)))
    edges = np.diff(np.append(opens, len(edge)))
    start = edge[opens]
    return {"anchor": short[anchor[opens]].view(np.int64),
            "content": span_hashes(words.hash, start, start + edges + span - 1, SECOND).view(np.int64),
            "text": text[opens], "start": start - words.first[text[opens]], "edges": edges}


def all_paths(docs: DataFrame, span: int) -> DataFrame:
    """The paths of all documents (columns doc, row, text), each once with all its starts."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in word_chunks(batch.column("text")):
                p = paths(words, span)
                order = np.lexsort((p["start"], p["content"], p["anchor"], p["text"]))
                p = {name: values[order] for name, values in p.items()}
                new = np.ones(len(order), bool)
                new[1:] = np.any([np.diff(p[k]) != 0 for k in ("text", "anchor", "content")], axis=0)
                first = np.flatnonzero(new)
                starts = pa.ListArray.from_arrays(np.append(first, len(order)).astype(np.int32),
                                                  p["start"].astype(np.int32))
                p = {name: values[first] for name, values in p.items()}
                of = pa.array(p["text"] + row)
                yield pa.RecordBatch.from_pydict({
                    "anchor": p["anchor"], "content": p["content"], "doc": batch.column("doc").take(of),
                    "row": batch.column("row").take(of), "starts": starts,
                    "edges": p["edges"].astype(np.int32)})

    return docs.mapInArrow(found, "anchor long, content long, doc long, row long, starts array<int>, edges int")


def single_edges(docs: DataFrame, span: int) -> DataFrame:
    """The edges within the ``ranges`` of each document, with two hashes of their words."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in word_chunks(unpacked(batch.column("text"))):
                part = batch.slice(row, len(words.first) - 1)
                start, text = ranges_of(part.column("ranges"))[::2]
                at = start + words.first[text]
                yield pa.RecordBatch.from_pydict({
                    "one": span_hashes(words.hash, at, at + span, WORDS).view(np.int64),
                    "two": span_hashes(words.hash, at, at + span, SECOND).view(np.int64),
                    "doc": part.column("doc").take(pa.array(text)),
                    "row": part.column("row").take(pa.array(text)), "start": start.astype(np.int32)})

    return docs.mapInArrow(found, "one long, two long, doc long, row long, start int")


def ranges_of(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every single edge of a column of ranges: its start, its range and its text."""
    flat = column.flatten()
    starts, edges = flat.field(0), flat.field(1).to_numpy().astype(np.int64)
    times = starts.value_lengths().to_numpy()
    start, edges = starts.flatten().to_numpy().astype(np.int64), np.repeat(edges, times)
    text = np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy())
    text = np.repeat(text, times)
    before = np.cumsum(edges) - edges
    number = np.repeat(np.arange(len(edges)), edges)
    return np.arange(int(edges.sum())) - before[number] + start[number], number, text[number]


def gathered(found: DataFrame) -> DataFrame:
    """One row for each document, with all its ranges."""
    return found.groupBy("doc", "row").agg(F.collect_list(F.struct("starts", "edges")).alias("ranges"))


def remove_repeats(docs: DataFrame, *, span: int = 50, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Add ``kept`` (the remaining words joined by one space), ``n_words`` and ``n_removed``.

    A word goes if it is covered by ``span`` words that also start, unchanged, in a document
    with a smaller key. Null texts have no words. Documents without a key are compared with
    nothing and keep all; rows that share a key do not remove each other's words. Columns
    named like an added one are replaced.
    """
    row = F.xxhash64(key, text)
    thin = docs.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("doc"), row.alias("row"), F.col(text).alias("text"))
    found = all_paths(thin, span)
    anchors = (found.groupBy("anchor").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last"),
        (F.min("content") != F.max("content")).alias("branches")).where("first < last").drop("last"))
    shared = stored(found.join(anchors, "anchor"), "shared_paths")
    repeated = shared.where("not branches and doc > first").select("doc", "row", "starts", "edges")
    branching = shared.where("branches").drop("first", "branches")
    earliest = branching.groupBy("anchor", "content").agg(F.min("doc").alias("first"))
    branching = branching.join(earliest, ["anchor", "content"])
    copied = branching.where("doc > first").select("doc", "row", "starts", "edges")
    unsettled = gathered(branching.where("doc = first").select("doc", "row", "starts", "edges"))
    edges = stored(single_edges(packed(thin, "text").join(unsettled, ["doc", "row"]), span), "single_edges")
    known = (edges.groupBy("one", "two").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
             .where("first < last").drop("last"))
    single = (edges.join(known, ["one", "two"]).where("doc > first")
              .select("doc", "row", F.array("start").alias("starts"), F.lit(1).alias("edges")))
    ranges = gathered(repeated.union(copied).union(single))
    added = [T.StructField("kept", T.StringType()), T.StructField("n_words", T.LongType()),
             T.StructField("n_removed", T.LongType())]
    schema = schema_with(docs.schema, added)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = unpacked(batch.column(text))
            for first_row, words in word_chunks(texts):
                part = batch.slice(first_row, len(words.first) - 1)
                start, _, of = ranges_of(part.column("_ranges"))
                change = np.zeros(len(words.hash) + span + 1, np.int32)
                np.add.at(change, start + words.first[of], 1)
                np.add.at(change, start + words.first[of] + span, -1)
                keep = np.cumsum(change)[: len(words.hash)] == 0
                count = np.append(0, np.cumsum(keep))[words.first]
                yield with_columns(part, {
                    text: texts.slice(first_row, len(part)).cast(pa.string()),
                    "kept": joined(words, np.flatnonzero(keep), count),
                    "n_words": pa.array(np.diff(words.first)),
                    "n_removed": pa.array(np.diff(words.first) - np.diff(count))}).select(schema.names)

    marked = (packed(docs.withColumn("_doc", F.col(key).cast("long")).withColumn("_row", row), text)
              .join(ranges.select(F.col("doc").alias("_doc"), F.col("row").alias("_row"),
                                  F.col("ranges").alias("_ranges")), ["_doc", "_row"], "left"))
    return marked.mapInArrow(cut, schema)


def joined(words: Words, keep: np.ndarray, count: np.ndarray) -> pa.Array:
    """The kept words of every text, joined by one space."""
    start, length = words.start[keep], words.end[keep] - words.start[keep] + 1
    before = np.append(0, np.cumsum(length))
    source = np.arange(before[-1]) + np.repeat(start - before[:-1], length)
    data = np.append(words.data, np.uint8(32))[source]
    data[before[1:] - 1] = 32
    ends = before[count]
    texts = [data[a:max(a, b - 1)].tobytes().decode() for a, b in zip(ends[:-1], ends[1:])]
    return pa.array(texts, pa.string())
