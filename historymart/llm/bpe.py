"""Byte-level BPE encoding and decoding of whole text columns.

Texts are split into pieces without a regular expression. Every code point gets a symbol
(letter, number, space, ...); a symbol is a transition function over a few states of the
splitter; composing functions is associative, so all states are found by a blocked prefix
scan over numpy arrays. The pieces tile the text, so their start offsets are an Arrow
column without copying; each distinct piece is merged once per worker and then cached.

The splitter gives the pieces of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Letters and numbers are those of Python's Unicode tables. Null and empty texts have no
tokens. Columns named like an added one are replaced.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from historymart.llm.text import schema_with, text_chunks, with_columns

Batches = Iterable[pa.RecordBatch]

# Merged pieces that a worker remembers, about 250 bytes each.
CACHED_PIECES = 200_000
# Pieces of up to so many bytes are merged many at a time, longer ones alone.
SHORT_PIECE = 40
NO_TOKEN = 1 << 40

LETTER, NUMBER, OTHER, SPACE_RUN, LAST_SPACE, LAST_BLANK, SHORT, LONG, TEXT_START = range(9)
DONE, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACES, AFTER_SPACE, ONE_LEFT, TWO_LEFT = range(8)

# The state after a symbol that starts a piece, by symbol.
OPENED = (IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACES, AFTER_SPACE, DONE, ONE_LEFT, TWO_LEFT)
# The state after a symbol that goes on with the open piece, by (state, symbol).
GOES_ON = {
    (IN_LETTERS, LETTER): IN_LETTERS, (AFTER_SPACE, LETTER): IN_LETTERS,
    (TWO_LEFT, LETTER): ONE_LEFT, (ONE_LEFT, LETTER): DONE,
    (IN_NUMBERS, NUMBER): IN_NUMBERS, (AFTER_SPACE, NUMBER): IN_NUMBERS,
    (IN_SPACES, SPACE_RUN): IN_SPACES,
    **{(s, x): IN_OTHER for s in (IN_OTHER, AFTER_SPACE) for x in (OTHER, SHORT, LONG)},
}
# White space as the pattern's \s has it.
BLANKS = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
          0x202F, 0x205F, 0x3000]


@cache
def code_point_kinds() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACE_RUN for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER)
                         for c in range(0x110000)), np.uint8, 0x110000)
    table[BLANKS] = SPACE_RUN
    return table


@cache
def transitions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All compositions of the symbols' transition functions.

    Returns the composition table (first, then), each function's state when it begins at
    DONE, and whether a symbol starts a piece in a state. Functions 0 to 15 are those of
    the symbols, first within a text, then (plus 8) at its start; 16 changes nothing.
    """
    within = [tuple(GOES_ON.get((s, x), OPENED[x]) for s in range(8)) for x in range(8)]
    functions = [*within, *((OPENED[x],) * 8 for x in range(8)), tuple(range(8))]
    index = {f: i for i, f in reversed(list(enumerate(functions)))}
    done = 0
    while done < len(functions):
        for g in within + functions[8:16]:
            both = tuple(g[s] for s in functions[done])
            if both not in index:
                index[both] = len(functions)
                functions.append(both)
        done += 1
    table = np.array([[index[tuple(g[s] for s in f)] for g in functions] for f in functions],
                     dtype=np.uint16)
    starts = np.array([[x >= 8 or (s, x) not in GOES_ON for x in range(16)] for s in range(8)])
    return table, np.array([f[DONE] for f in functions], np.uint8), starts


def scan(functions: np.ndarray, table: np.ndarray, block: int = 128) -> np.ndarray:
    """Compositions of all prefixes: blocks side by side, then the blocks' totals."""
    n = len(functions)
    if n <= block:
        out, so_far = np.empty(n, np.uint16), 16
        for i, f in enumerate(functions):
            out[i] = so_far = table[so_far, f]
        return out
    rows = -(-n // block)
    padded = np.full(rows * block, 16, np.uint16)
    padded[:n] = functions
    across = np.ascontiguousarray(padded.reshape(rows, block).T)
    for i in range(1, block):
        across[i] = table[across[i - 1], across[i]]
    before = np.full(rows, 16, np.uint16)
    before[1:] = scan(across[-1], table, block)[:-1]
    return table[before[None, :], across].T.reshape(-1)[:n]


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte offsets at which the pieces of the texts begin."""
    if not len(data):
        return np.zeros(0, np.int64)
    byte_of = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    symbols = code_point_kinds()[points]
    first = np.zeros(len(points) + 3, dtype=bool)
    first[np.searchsorted(byte_of, offsets)] = True  # also marks the end of the last text
    blank = symbols == SPACE_RUN
    followed = ~first[1: len(points) + 1]
    followed[:-1] &= ~blank[1:]
    last = blank & followed
    symbols[last] = np.where(points[last] == 0x20, LAST_SPACE, LAST_BLANK)
    for quote in np.flatnonzero(points == 0x27):
        rest = "".join(map(chr, points[quote + 1: quote + 3]))
        if not first[quote + 1]:
            if rest[:1] in ("s", "t", "m", "d"):
                symbols[quote] = SHORT
            elif not first[quote + 2] and rest in ("re", "ve", "ll"):
                symbols[quote] = LONG
    symbols[first[: len(points)]] += 8
    table, from_done, starts = transitions()
    state = np.zeros(len(points), np.uint8)
    state[1:] = from_done[scan(symbols, table)[:-1]]
    return byte_of[starts[state, symbols]]


def merge(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Token ids of one long piece: join the neighbours of lowest rank, leftmost first."""
    if piece in ranks:
        return (ranks[piece],)
    after = list(range(1, len(piece) + 1))
    before = list(range(-1, len(piece) - 1))
    n = len(piece)
    waiting = [(ranks[piece[i: i + 2]], i, i + 2) for i in range(n - 1) if piece[i: i + 2] in ranks]
    heapq.heapify(waiting)
    while waiting:
        _, i, end = heapq.heappop(waiting)
        middle = after[i]
        if middle < 0 or middle >= n or after[middle] != end:
            continue
        after[i], after[middle] = end, -1
        if end < n:
            before[end] = i
            if (joined := ranks.get(piece[i: after[end]])) is not None:
                heapq.heappush(waiting, (joined, i, after[end]))
        if (left := before[i]) >= 0 and (joined := ranks.get(piece[left: end])) is not None:
            heapq.heappush(waiting, (joined, left, end))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i: after[i]]])
        i = after[i]
    return tuple(ids)


def read_ranks(path: str) -> bytes:
    """A rank file (lines of a base64 token and its id) read on the driver."""
    with open(path, "rb") as f:
        return f.read()


class Vocabulary:
    """Tokens by id as one byte array with offsets, and the pieces merged so far.

    ``pairs`` holds two ids in one number for every way to split a token into two tokens,
    sorted, and ``joined`` the whole token's id, which is also its rank.
    """

    def __init__(self, lines: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, i in self.ranks.items():
            tokens[i] = token
        self.tokens = pa.array(tokens, pa.binary())
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        splits = sorted((self.ranks[t[:k]] << 32 | self.ranks[t[k:]], i)
                        for t, i in self.ranks.items() for k in range(1, len(t))
                        if t[:k] in self.ranks and t[k:] in self.ranks)
        self.pairs, self.joined = np.array(splits, np.int64).reshape(-1, 2).T.copy()
        self.cached: dict[bytes, tuple[int, ...]] = {}

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair of ids joins to, or NO_TOKEN."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (right >= 0), self.joined[at], NO_TOKEN)

    def merge_short(self, pieces: list[bytes]) -> None:
        """Merge pieces of similar length side by side, one merge each per step, and cache
        them. Row ``r`` holds a piece's ids, then -1; ``rank`` those of its neighbours."""
        width = max(map(len, pieces)) + 1
        column = np.arange(width)
        ids = self.byte_ids[np.frombuffer(b"".join(p.ljust(width) for p in pieces), np.uint8)]
        ids = ids.reshape(-1, width)
        ids[column >= np.fromiter(map(len, pieces), np.int64, len(pieces))[:, None]] = -1
        rank = np.full(ids.shape, NO_TOKEN)
        rank[:, :-1] = self.join(ids[:, :-1], ids[:, 1:])
        owner = np.arange(len(pieces))
        while len(owner):
            at = rank.argmin(1)
            best = rank[np.arange(len(owner)), at]
            over = best == NO_TOKEN
            for i, row, n in zip(owner[over].tolist(), ids[over].tolist(), (ids[over] >= 0).sum(1).tolist()):
                self.cached[pieces[i]] = tuple(row[:n])
            ids, rank, owner, at, best = (x[~over] for x in (ids, rank, owner, at, best))
            if not len(owner):
                break
            moved = np.minimum(column + (column > at[:, None]), width - 1)
            ids, rank = np.take_along_axis(ids, moved, 1), np.take_along_axis(rank, moved, 1)
            row = np.arange(len(owner))
            ids[row, at] = best
            rank[row, at] = self.join(best, ids[row, at + 1])
            row, at = row[at > 0], at[at > 0]
            rank[row, at - 1] = self.join(ids[row, at - 1], ids[row, at])

    def merge_all(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Token ids of every piece, from the cache where it was met before."""
        if len(self.cached) > CACHED_PIECES:
            self.cached.clear()
        new = sorted((p for p in pieces if p not in self.cached and len(p) <= SHORT_PIECE), key=len)
        whole = {p: (self.ranks[p],) for p in new if p in self.ranks}
        self.cached |= whole
        new = [p for p in new if p not in whole]
        for i in range(0, len(new), 8192):
            self.merge_short(new[i: i + 8192])
        return [self.cached[p] if len(p) <= SHORT_PIECE else merge(p, self.ranks) for p in pieces]


LOADED: dict[int, Vocabulary] = {}


def vocabulary(shared) -> Vocabulary:
    """The vocabulary of a broadcast rank file, kept by the worker between tasks."""
    key = hash(shared.value)
    if key not in LOADED:
        LOADED.clear()
        LOADED[key] = Vocabulary(shared.value)
    return LOADED[key]


def expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def encode_batches(batches: Batches, shared, text: str) -> Iterator[pa.RecordBatch]:
    """Add ``token_ids`` and ``token_starts`` (each token's byte offset in its text)."""
    words = vocabulary(shared)
    widths = np.diff(np.frombuffer(words.tokens.buffers()[1], np.int32)[: len(words.tokens) + 1])
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column(text)):
            starts = piece_starts(data, offsets)
            pieces = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(starts),
                [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]).dictionary_encode()
            merged = words.merge_all(pieces.dictionary.to_pylist())
            size = np.fromiter(map(len, merged), np.int64, len(merged))
            flat = np.fromiter(chain.from_iterable(merged), np.int32, int(size.sum()))
            code = pieces.indices.to_numpy(zero_copy_only=False)
            ids = flat[expand((np.cumsum(size) - size)[code], size[code])]
            ends = np.append(0, np.cumsum(widths[ids], dtype=np.int64))
            bounds = np.searchsorted(ends, offsets)
            at = (ends[:-1] - np.repeat(offsets[:-1], np.diff(bounds))).astype(np.int32)
            bounds = pa.array(bounds, pa.int32())
            yield with_columns(batch.slice(row, len(offsets) - 1), {
                "token_ids": pa.ListArray.from_arrays(bounds, pa.array(ids)),
                "token_starts": pa.ListArray.from_arrays(bounds, pa.array(at))})


def decode_batches(batches: Batches, shared) -> Iterator[pa.RecordBatch]:
    """Add ``decoded``: the bytes of ``token_ids``, each token put at its start."""
    words = vocabulary(shared).tokens
    for batch in batches:
        ids, starts = batch.column("token_ids"), batch.column("token_starts")
        tokens = words.take(ids.flatten())
        ends = np.frombuffer(tokens.buffers()[1], np.int32)[: len(tokens) + 1]
        bounds = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
        at = ends[:-1] - np.repeat(ends[bounds[:-1]], np.diff(bounds))
        if not np.array_equal(at, starts.flatten().to_numpy()):
            raise ValueError("token_starts do not belong to token_ids")
        yield with_columns(batch, {"decoded": pa.BinaryArray.from_buffers(
            pa.binary(), len(batch), [None, pa.py_buffer(ends[bounds].copy()), tokens.buffers()[2]])})


ENCODED = [T.StructField("token_ids", T.ArrayType(T.IntegerType())),
           T.StructField("token_starts", T.ArrayType(T.IntegerType()))]


def encode(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``token_starts`` to every row, in one pass without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    return docs.mapInArrow(lambda batches: encode_batches(batches, shared, text),
                           schema_with(docs.schema, ENCODED))


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded`` (binary) to rows that ``encode`` made."""
    shared = tokens.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    return tokens.mapInArrow(lambda batches: decode_batches(batches, shared),
                             schema_with(tokens.schema, [T.StructField("decoded", T.BinaryType())]))
