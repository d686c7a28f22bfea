"""Align the tokens that two tokenizers give for the same texts.

One tokenizer is a byte-level BPE (a ``tokenizers`` JSON file without a normaliser, whose ids follow
the order of its merges), the other a piece model with byte fallback (a ``sentencepiece`` file). Both
see a text after one space, which the piece model adds by itself. Dictionaries lead from the byte offsets at which tokens end to the tokens; offsets that
both have, in order, cut the two id lists into groups over the same bytes. In each group, the
tokens that end it are linked.

Linked tokens end with the same bytes, so there are at most as many different linked pairs as the
vocabularies' tokens have bytes. Counts of pairs are therefore small, however large the corpus.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from sentencepiece import SentencePieceProcessor

from historymart.llm.text import schema_with, text_chunks, with_columns

ADDED = ["a_ids", "b_ids", "a_sizes", "b_sizes", "a_linked", "b_linked"]
# How byte-level tokenizers split a text before they merge.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters for themselves, all others by characters from U+0100 on, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def piece_bytes(piece: str) -> bytes:
    if len(piece) == 6 and piece.startswith("<0x") and piece.endswith(">"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


def byte_level_tokens(lines: bytes) -> list[bytes]:
    """The bytes of all tokens, by id; special tokens, which no text can give, are empty."""
    model, symbols = json.loads(lines)["model"], byte_symbols()
    tokens = [b""] * (max(model["vocab"].values()) + 1)
    for token, i in model["vocab"].items():
        if symbols.keys() >= set(token):
            tokens[i] = bytes(map(symbols.__getitem__, token))
    joined = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if joined != sorted(joined):
        raise ValueError("the ids of the byte-level vocabulary are not in the order of its merges")
    made = {*joined, *(i for i, t in enumerate(tokens) if len(t) == 1)}
    return [t if i in made else b"" for i, t in enumerate(tokens)]


@lru_cache(maxsize=2)
def loaded(byte_level: bytes, pieces: bytes):
    """Both tokenizers and their tokens' bytes by id, kept by the worker between tasks."""
    of_a, b = byte_level_tokens(byte_level), SentencePieceProcessor(model_proto=pieces)
    a = tiktoken.Encoding("byte level", pat_str=PIECES, special_tokens={},
                          mergeable_ranks={t: i for i, t in enumerate(of_a) if t})
    of_b = [piece_bytes(b.id_to_piece(i)) for i in range(b.vocab_size())]
    return a, b, pa.array(of_a, pa.binary()), pa.array(of_b, pa.binary())


def token_ends(tokens: pa.Array, ids: list[list[int]], texts: list[bytes]) -> Iterator[list[int]]:
    """For every text, the byte offsets at which its tokens end; none if the tokens joined are not
    the text after one space."""
    flat = np.fromiter(chain.from_iterable(ids), np.int32, sum(map(len, ids)))
    _, offsets, data = tokens.take(pa.array(flat)).buffers()
    ends = np.frombuffer(offsets, np.int32)
    first = 0
    for own, text in zip(ids, texts):
        start, stop = ends[first], ends[first + len(own)]
        same = len(own) and stop - start == len(text) + 1 and data[start:stop].to_pybytes() == b" " + text
        yield (ends[first + 1: first + len(own) + 1] - start).tolist() if same else []
        first += len(own)


def group_sizes(a_ends: list[int], b_ends: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of tokens of both lists in every group."""
    a_at, b_at = (dict(zip(ends, range(1, len(ends) + 1))) for ends in (a_ends, b_ends))
    common = sorted(a_at.keys() & b_at.keys())
    at = np.zeros((2, len(common) + 1), np.int32)
    at[0, 1:], at[1, 1:] = list(map(a_at.__getitem__, common)), list(map(b_at.__getitem__, common))
    return tuple(at[:, 1:] - at[:, :-1])


def lists(rows: list) -> pa.Array:
    """A column of the rows, lists or arrays of small whole numbers."""
    bounds = np.append(0, np.cumsum([len(r) for r in rows])).astype(np.int32)
    flat = (np.concatenate(rows) if isinstance(rows[0], np.ndarray) else
            np.fromiter(chain.from_iterable(rows), np.int32, int(bounds[-1])))
    return pa.ListArray.from_arrays(bounds, pa.array(flat, pa.int32()))


def ends_of_groups(ids: pa.ListArray, sizes: pa.ListArray) -> pa.ListArray:
    """The last id of every group."""
    last = np.cumsum(sizes.flatten().to_numpy(), dtype=np.int64) - 1
    return pa.ListArray.from_arrays(sizes.offsets, ids.flatten().take(pa.array(last)))


def align_batches(batches: Iterable[pa.RecordBatch], shared, text: str) -> Iterator[pa.RecordBatch]:
    """Add the columns of ``align``; ``shared`` comes from ``read_files``."""
    a, b, a_tokens, b_tokens = loaded(*shared.value)
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column(text), 1 << 18):
            texts = [data[x:y].tobytes() for x, y in zip(offsets[:-1], offsets[1:])]
            plain = [t.decode() for t in texts]
            a_ids = [a.encode_ordinary(" " + t) if t else [] for t in plain]
            b_ids = b.encode(plain, num_threads=1)
            sizes = [group_sizes(*e) for e in zip(token_ends(a_tokens, a_ids, texts), token_ends(b_tokens, b_ids, texts))]
            for i, (groups, _) in enumerate(sizes):
                if not len(groups):
                    a_ids[i], b_ids[i] = [], []
            found = [*map(lists, (a_ids, b_ids, *zip(*sizes)))]
            found += [ends_of_groups(found[i], found[i + 2]) for i in (0, 1)]
            yield with_columns(batch.slice(row, len(texts)), dict(zip(ADDED, found)))


def read_files(spark: SparkSession, *paths: str):
    """The tokenizers' files, a few megabytes, sent to all workers."""
    files = []
    for path in paths:
        with open(path, "rb") as file:
            files.append(file.read())
    return spark.sparkContext.broadcast(files)


def align(docs: DataFrame, byte_level_path: str, pieces_path: str, text: str = "text") -> DataFrame:
    """Add ``a_ids`` and ``b_ids``, the ids of both tokenizers; ``a_sizes`` and ``b_sizes``, how many of
    them each group holds; ``a_linked`` and ``b_linked``, the linked ids of each group. It takes
    one pass without a shuffle.

    All six are empty for null and empty texts, and for texts that the tokens of one tokenizer
    do not give back byte for byte. Names of special tokens within a text are plain text. Columns
    named like an added one are replaced."""
    shared = read_files(docs.sparkSession, byte_level_path, pieces_path)
    return docs.mapInArrow(lambda batches: align_batches(batches, shared, text), schema_with(
        docs.schema, [T.StructField(c, T.ArrayType(T.IntegerType())) for c in ADDED]))


def linked_pairs(batch: pa.RecordBatch) -> np.ndarray:
    """All linked pairs of ids, each as one number."""
    return batch["a_linked"].flatten().to_numpy().astype(np.int64) << 32 | batch["b_linked"].flatten().to_numpy()


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids (``a_id``, ``b_id``) is linked in all rows: ``links``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, int] = {}
        for batch in batches:
            for pair, n in zip(*(x.tolist() for x in np.unique(linked_pairs(batch), return_counts=True))):
                total[pair] = total.get(pair, 0) + n
        pairs = np.fromiter(total, np.int64, len(total))
        yield pa.RecordBatch.from_pydict({"a_id": (pairs >> 32).astype(np.int32), "b_id": (pairs & 0xFFFFFFFF).astype(np.int32),
                                          "links": np.fromiter(total.values(), np.int64, len(total))})

    found = aligned.select("a_linked", "b_linked").mapInArrow(counted, "a_id int, b_id int, links long")
    return found.groupBy("a_id", "b_id").agg(F.sum("links").alias("links"))


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_links``, ``n_best`` (links whose count is the highest of their second id, ties
    included) and ``count_sum`` (over all links) to every row. ``counts``, from ``link_counts``, is
    bounded by the vocabularies and is broadcast. Every linked pair must be in it."""
    table = counts.toPandas()
    pairs = table.a_id.to_numpy(np.int64) << 32 | table.b_id.to_numpy(np.int64)
    best = (table.links == table.groupby("b_id").links.transform("max")).to_numpy()
    order = np.argsort(pairs)
    shared = aligned.sparkSession.sparkContext.broadcast((pairs[order], table.links.to_numpy()[order], best[order]))
    names = ["n_links", "n_best", "count_sum"]

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times, best = shared.value
        for batch in batches:
            at = np.searchsorted(pairs, linked_pairs(batch))
            first = np.append(0, np.cumsum(batch["a_linked"].value_lengths().to_numpy()))
            sums = [np.append(0, np.cumsum(x, dtype=np.int64))[first] for x in (np.ones(len(at)), best[at], times[at])]
            yield with_columns(batch, {name: pa.array(np.diff(x)) for name, x in zip(names, sums)})

    return aligned.mapInArrow(rated, schema_with(aligned.schema, [T.StructField(c, T.LongType()) for c in names]))


def marked_numbers(size: int) -> pa.Array:
    """Every number below ``size`` followed by each of the characters of ``written_groups``."""
    return pa.array([f"{i}{mark}" for i in range(size) for mark in ",|;"], pa.large_string())


def written_groups(batch: pa.RecordBatch, numbers: pa.Array) -> list[bytes]:
    """Every row's groups as text: ids with commas, ``|`` between the tokenizers, ``;`` between
    groups. ``numbers`` comes from ``marked_numbers`` and must reach the largest id."""
    a_sizes, b_sizes = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("a_sizes", "b_sizes"))
    sizes = np.stack([a_sizes, b_sizes], axis=1).reshape(-1)
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    of_a = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
    ids = np.empty(total, np.int64)
    ids[of_a], ids[~of_a] = batch["a_ids"].flatten().to_numpy(), batch["b_ids"].flatten().to_numpy()
    mark = np.zeros(total, np.int64)
    mark[ends[::2] - 1], mark[ends[1::2] - 1] = 1, 2
    written = numbers.take(pa.array(ids * 3 + mark))
    _, offsets, data = written.buffers()
    at = np.append(0, np.cumsum(batch["a_ids"].value_lengths().to_numpy().astype(np.int64)
                                + batch["b_ids"].value_lengths().to_numpy()))
    bounds = np.frombuffer(offsets, np.int64)[at].tolist()
    return [data[x: y - 1].to_pybytes() if y > x else b"" for x, y in zip(bounds[:-1], bounds[1:])]
