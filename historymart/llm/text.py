"""Words of whole Arrow text columns, located and hashed with numpy.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return. Those six bytes never occur inside a longer UTF-8 character, so words
can be found on the raw bytes of a column without decoding it. A null text has no words.
A text is held whole by one task, in about 50 bytes of memory for each of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

# Texts are gathered into chunks of about this many bytes, which bounds the arrays below.
CHUNK_BYTES = 1 << 20

WORD_BYTE = np.ones(256, dtype=bool)
WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over their whole range (one-to-one)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUE = mix(np.arange(1, 257))


class Powers:
    """Powers of an odd number modulo 2**64 and their inverses, extended as needed."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(max(n, CHUNK_BYTES), base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


BYTES = Powers(0x9E3779B97F4A7C15)
WORDS = Powers(0xD6E8FEB86659FD93)


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray,
                powers: Powers) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for every span, whatever its position."""
    up, down = powers.upto(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """The words of a chunk of texts: byte spans in ``data``, hashes, and for text ``i``
    the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> np.ndarray:
        """Starts of all runs of ``size`` words that lie within one text."""
        starts = np.arange(max(0, len(self.hash) - size + 1))
        last = np.repeat(self.first[1:], np.diff(self.first))[: len(starts)]
        return starts[starts + size <= last]


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``; ``lower`` folds A-Z."""
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = WORD_BYTE[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    starts[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, start, end, span_hashes(BYTE_VALUE[data], start, end, BYTES),
                 np.searchsorted(start, offsets))


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of texts of about ``size`` bytes each."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, data[offsets[row]: offsets[stop]], offsets[row: stop + 1] - offsets[row]
        row = stop


def word_chunks(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, Words]]:
    """Yield (first row, words) for runs of texts of about CHUNK_BYTES each."""
    for row, data, offsets in text_chunks(column):
        yield row, find_words(data, offsets, lower)


def packed(docs: DataFrame, text: str) -> DataFrame:
    """The rows with compressed texts, a third smaller in a shuffle than as they are."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 1)
        for batch in batches:
            texts = batch.column(text).cast(pa.large_binary())
            values = [None if (x := t.as_buffer()) is None else
                      x.size.to_bytes(8, "little") + codec.compress(x, asbytes=True) for t in texts]
            yield with_columns(batch, {text: pa.array(values, pa.binary())})

    return docs.mapInArrow(pack, schema_with(docs.schema, [StructField(text, BinaryType())]))


def unpacked(column: pa.Array) -> pa.Array:
    """The texts of a column that ``packed`` compressed."""
    codec = pa.Codec("zstd")
    return pa.array([None if t is None else codec.decompress(t[8:], int.from_bytes(t[:8], "little"), asbytes=True)
                     for t in column.to_pylist()], pa.large_binary()).cast(pa.large_string())


def with_columns(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch with the columns added last; columns of the same names are replaced."""
    kept = {n: batch.column(i) for i, n in enumerate(batch.schema.names) if n not in columns}
    return pa.RecordBatch.from_pydict(kept | columns)


def schema_with(schema: StructType, fields: list[StructField]) -> StructType:
    """The schema that ``with_columns`` gives."""
    names = {f.name for f in fields}
    return StructType([f for f in schema.fields if f.name not in names] + fields)
