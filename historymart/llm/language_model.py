"""An interpolated Kneser-Ney model of word pairs with modified discounts.

Words and pairs are counted over all training texts. A task sends sorted keys with their
counts, cut into buckets by key range, so what is shuffled is a few large arrays; a bucket is
merged into one sorted array and stored as a file in a shared folder. Workers map these
files into memory and look words and pairs up by binary search; nothing is broadcast.

    p(w | u) = max(c(u,w) - D, 0) / c(u) + g(u) * q(w)
    q(w)     = max(n(w) - D', 0) / n + g' / (V + 1)

n(w) is the number of different words before w, and the discounts D and D' follow from how
many pairs and words occur once, twice, three and four times. g(u) is what the discounts take
from the pairs of u, so probabilities add up to one. A text is its words (A-Z lower-cased),
then an end; unknown words share one place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F, types as T

from historymart.llm.text import Words, mix, schema_with, with_columns, word_chunks

END = mix(np.array([2 ** 63 + 11], np.uint64))[0]
GATHERED = 4_000_000
BLOBS = "bucket int, keys binary, counts binary"
# What is counted for a word: words before it; then, of its pairs as the first word, those
# seen once, twice, and three times or more. A pair seen n times is counted at min(n, MORE).
BEFORE, ONCE, TWICE, MORE = range(4)


def save(folder: str, name: str, *arrays: np.ndarray) -> None:
    """Write arrays of equal length one after the other, under their name once complete."""
    store, top = fs.FileSystem.from_uri(folder)
    store.create_dir(top, recursive=True)
    temporary = f"{top}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(temporary) as out:
        for array in arrays:
            out.write(np.ascontiguousarray(array).view(np.uint8).data)
    store.move(temporary, f"{top}/{name}")


def load(folder: str, name: str, size: int, *before: type) -> list[np.ndarray]:
    """The arrays of a file, mapped into memory if the folder is mounted: those of the types
    ``before``, then counts."""
    if not size:
        return [np.zeros(0, t) for t in (*before, np.uint32)]
    store, top = fs.FileSystem.from_uri(folder)
    if isinstance(store, fs.LocalFileSystem):
        data = np.memmap(f"{top}/{name}", np.uint8, "r")
    else:
        with store.open_input_file(f"{top}/{name}") as file:
            data = np.frombuffer(file.read_buffer(), np.uint8)
    rest = len(data) // size - sum(np.dtype(t).itemsize for t in before)
    types = [*before, np.uint64 if rest == 8 else np.uint32]
    ends = np.cumsum([0] + [size * np.dtype(t).itemsize for t in types])
    return [data[a:b].view(t) for a, b, t in zip(ends[:-1], ends[1:], types)]


def unmix(x: np.ndarray) -> np.ndarray:
    """The number that ``mix`` scattered."""
    x = x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))
    x = x * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))
    x = x * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Equal ranges of 64-bit keys."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts[order].astype(np.int64), first) if len(first) else counts[:0]


def narrow(counts: np.ndarray) -> np.ndarray:
    """Counts in 32 bits each if all fit, else in 64. Readers tell which from the size."""
    return counts.astype(np.uint32 if counts.max(initial=0) < 1 << 32 else np.uint64)


def blobs(keys: np.ndarray, counts: np.ndarray, bucket: np.ndarray) -> dict[str, list]:
    """Sorted keys and their counts as one row for each bucket."""
    first = np.flatnonzero(np.append(True, np.diff(bucket) != 0)[: len(bucket)])
    ends = np.append(first[1:], len(bucket))
    return {"bucket": pa.array(bucket[first], pa.int32()),
            "keys": [keys[a:b].tobytes() for a, b in zip(first, ends)],
            "counts": [narrow(counts[a:b]).tobytes() for a, b in zip(first, ends)]}


def merged(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    keys = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["keys"]]
    counts = [np.frombuffer(x.as_buffer(), np.uint8) for x in table["counts"]]
    counts = [c.view(np.uint64 if len(c) == 8 * len(k) else np.uint32) for k, c in zip(keys, counts)]
    return table["bucket"][0].as_py(), *summed(np.concatenate(keys), np.concatenate(counts))


def counted(texts: DataFrame, keys_of, buckets: int) -> DataFrame:
    """Count the keys that ``keys_of`` finds in chunks of texts."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            keys, counts = summed(np.concatenate(held), np.ones(size, np.uint32))
            return pa.RecordBatch.from_pydict(blobs(keys, counts, bucket_of(keys, buckets)))

        for batch in batches:
            for _, words in word_chunks(batch.column("text"), lower=True):
                held.append(keys_of(words))
                size += len(held[-1])
                if size >= GATHERED:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    return texts.mapInArrow(found, BLOBS).groupBy("bucket")


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's words and end, and where each text begins."""
    first = words.first + np.arange(len(words.first))
    out = np.full(first[-1], END)
    is_word = np.ones(len(out), bool)
    is_word[first[1:] - 1] = False
    out[is_word] = words.hash
    return out, first


class Arrays:
    """Sorted keys of all buckets, each a mapped file, looked up together."""

    def __init__(self, folder: str, name: str, sizes: tuple[int, ...]):
        self.parts = [load(folder, f"{name}-{i:05d}", n, np.uint64) for i, n in enumerate(sizes)]
        self.base = np.append(0, np.cumsum(sizes))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of every key in the whole order, or -1, and its count, or 0."""
        keys, back = np.unique(keys, return_inverse=True)
        at, count = np.full(len(keys), -1), np.zeros(len(keys), np.int64)
        ends = np.searchsorted(bucket_of(keys, len(self.parts)), np.arange(len(self.parts) + 1))
        for (stored, counts), base, a, b in zip(self.parts, self.base, ends[:-1], ends[1:]):
            if b > a and len(stored):
                place = np.minimum(np.searchsorted(stored, keys[a:b]), len(stored) - 1)
                known = stored[place] == keys[a:b]
                at[a:b] = np.where(known, place + base, -1)
                count[a:b] = np.where(known, counts[place], 0)
        return at[back], count[back]


@lru_cache(maxsize=4)
def arrays(folder: str, name: str, sizes: tuple[int, ...]) -> Arrays:
    """Mapped arrays, which stay open in a worker between tasks."""
    return Arrays(folder, name, sizes)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64))


def before(ids: np.ndarray, first: np.ndarray, start: int) -> np.ndarray:
    """The word before every token, ``start`` for a text's first."""
    out = np.roll(ids, 1)
    out[first[:-1]] = start
    return out


def discounts(seen: list[int]) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and more, given how many things occur once to
    four times."""
    one, two, three, four = (max(1, n) for n in seen)
    y = one / (one + 2 * two)
    return np.clip([0, 1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three], 0, [0, 1, 2, 3])


class Model:
    """Where the arrays are, and the few numbers that go with them."""

    def __init__(self, folder: str, words: tuple[int, ...], total: int, texts: int):
        self.folder, self.words, self.total, self.texts = folder, words, total, texts
        self.size = sum(words)

    def statistics(self) -> np.ndarray:
        """The four counts of every word and of the text start, mapped by row."""
        return statistics(self.folder, self.rows)


@lru_cache(maxsize=4)
def statistics(folder: str, rows: tuple[int, ...]) -> list[np.ndarray]:
    return [load(folder, f"statistics-{i:05d}", n * 4)[0].reshape(-1, 4) for i, n in enumerate(rows)]


def train(docs: DataFrame, folder: str, *, text: str = "text") -> Model:
    """Count the texts and store the model in a new ``folder`` that all workers reach.

    Null and empty texts are an end alone. Without any row every word is unknown.
    """
    texts = docs.select(F.col(text).alias("text"))
    buckets = max(1, texts.rdd.getNumPartitions())

    def store_words(table: pa.Table) -> pa.Table:
        bucket, keys, counts = merged(table)
        save(folder, f"words-{bucket:05d}", keys, narrow(counts))
        ends = counts[keys == END].sum()
        return pa.table({"bucket": [bucket], "size": [len(keys)], "total": [int(counts.sum())], "ends": [int(ends)]})

    found = {r.bucket: r for r in counted(texts, lambda words: tokens(words)[0], buckets).applyInArrow(
        store_words, "bucket long, size long, total long, ends long").collect()}
    sizes = tuple(found[i]["size"] if i in found else 0 for i in range(buckets))
    model = Model(folder, sizes, sum(r.total for r in found.values()), sum(r.ends for r in found.values()))
    start = model.size
    if start + 1 >= 1 << 32:
        raise ValueError(f"{start} different words: pairs hold word numbers of 32 bits")

    def pairs(words: Words) -> np.ndarray:
        hashes, first = tokens(words)
        ids, _ = arrays(folder, "words", sizes).find(hashes)
        return pair_keys(before(ids, first, start), ids)

    span = -(-(start + 1) // buckets)

    def store_pairs(table: pa.Table) -> pa.Table:
        bucket, keys, counts = merged(table)
        save(folder, f"pairs-{bucket:05d}", keys, narrow(counts))
        plain = unmix(keys)
        first, second = plain >> np.uint64(32), plain & np.uint64(0xFFFFFFFF)
        four = np.uint64(4)
        facts = np.concatenate([second * four + np.uint64(BEFORE),
                                first * four + np.minimum(counts, MORE).astype(np.uint64)])
        facts, more = summed(facts, np.ones(len(facts), np.uint32))
        out = blobs(facts, more, (facts // np.uint64(4 * span)).astype(np.int64))
        # One more row tells how many pairs occur once to four times, and how many there are.
        told = np.append(np.bincount(np.minimum(counts, 5), minlength=6)[1:5], len(keys))
        return pa.table({"bucket": pa.concat_arrays([out["bucket"], pa.array([-1 - bucket], pa.int32())]),
                         "keys": out["keys"] + [b""], "counts": out["counts"] + [told.astype(np.uint64).tobytes()]})

    def store_statistics(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        if bucket < 0:
            return pa.table({"bucket": [bucket], "told": [np.frombuffer(table["counts"][0].as_py(), np.uint64).tolist()]})
        bucket, keys, counts = merged(table)
        rows = np.zeros(4 * span, np.int64)
        rows[(keys - np.uint64(4 * span * bucket)).astype(np.int64)] = counts
        save(folder, f"statistics-{bucket:05d}", narrow(rows))
        return pa.table({"bucket": [bucket], "told": [np.bincount(np.minimum(rows[BEFORE::4], 5), minlength=6)[1:5].tolist()
                                                     + [int(rows[BEFORE::4].sum())]]})

    facts = counted(texts, pairs, buckets).applyInArrow(store_pairs, BLOBS).groupBy("bucket").applyInArrow(
        store_statistics, "bucket long, told array<long>").collect()
    told = {r.bucket: np.array(r.told) for r in facts}
    none = np.zeros(5, np.int64)
    model.pairs = tuple(int(told.get(-1 - i, none)[4]) for i in range(buckets))
    model.rows = tuple(span if i in told else 0 for i in range(buckets))
    model.span = span
    of_pairs, of_words = (sum((told.get(i, none) for i in numbers), none)
                          for numbers in (range(-buckets, 0), range(buckets)))
    model.pair_discounts, model.word_discounts = discounts(of_pairs[:4]), discounts(of_words[:4])
    model.before_total = int(of_words[4])
    once, twice = of_words[:2]
    taken = model.word_discounts[1:] @ [once, twice, model.size - once - twice]
    model.spread = float(taken) / model.before_total if model.before_total else 1.0
    return model


def probabilities(model: Model, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every token's probability after the word before it, and its training count."""
    ids, counts = arrays(model.folder, "words", model.words).find(hashes)
    context = before(ids, first, model.size)
    times = before(counts, first, model.texts)

    def facts(words: np.ndarray) -> np.ndarray:
        out = np.zeros((len(words), 4), np.int64)
        known = np.flatnonzero(words >= 0)
        known = known[np.argsort(words[known], kind="stable")]
        ends = np.searchsorted(words[known], np.arange(len(model.rows) + 1) * model.span)
        for part, (a, b) in zip(model.statistics(), zip(ends[:-1], ends[1:])):
            if b > a and len(part):
                out[known[a:b]] = part[words[known[a:b]] % model.span]
        return out

    words_before = facts(ids)[:, BEFORE]
    lower = np.maximum(words_before - model.word_discounts[np.minimum(words_before, 3)], 0) / max(1, model.before_total)
    lower += model.spread / (model.size + 1)
    of = facts(context)
    both = np.flatnonzero((ids >= 0) & (context >= 0))
    seen = np.zeros(len(ids), np.int64)
    seen[both] = arrays(model.folder, "pairs", model.pairs).find(pair_keys(context[both], ids[both]))[1]
    taken = np.where(times > 0, of[:, ONCE:] @ model.pair_discounts[ONCE:], 1)
    times = np.maximum(times, 1)
    direct = np.maximum(seen - model.pair_discounts[np.minimum(seen, 3)], 0) / times
    return direct + taken / times * lower, counts


def score(docs: DataFrame, model: Model, text: str = "text", smoothing: float = 0.1) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` (tokens met in training), ``score`` (log10 probability of
    the text) and ``base_score`` (the same by word frequencies alone, with ``smoothing``)."""
    added = [T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
             T.StructField("score", T.DoubleType()), T.StructField("base_score", T.DoubleType())]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in word_chunks(batch.column(text), lower=True):
                hashes, first = tokens(words)
                chance, counts = probabilities(model, hashes, first)
                base = (counts + smoothing) / (model.total + smoothing * (model.size + 1))
                at = first[:-1]
                yield with_columns(batch.slice(row, len(at)), {
                    "n_tokens": pa.array(np.diff(first)),
                    "n_known": pa.array(np.add.reduceat((counts > 0).astype(np.int64), at)),
                    "score": pa.array(np.add.reduceat(np.log10(chance), at)),
                    "base_score": pa.array(np.add.reduceat(np.log10(base), at))})

    return docs.mapInArrow(scored, schema_with(docs.schema, added))
