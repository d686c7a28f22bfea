"""Token alignment against plain Python with the tokenizers' own libraries."""

import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from historymart.llm import alignment


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def texts():
    """Invented texts, among them odd characters, a token's name, and one of over a megabyte."""
    return [None, "", " ", "one", "one", "It's  été 中文🙂\r\n\t▁x <0x41> 12½", "<|endoftext|> is plain text", "x" * 3000,
            "\x00\x1c a", "a word and another, " * 60_000]


def test_groups_equal_those_of_plain_python(spark, texts, files):
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "id int, text string, a_ids string")
    found = alignment.align(table.repartition(2), *files).cache()
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    symbols = alignment.byte_symbols()
    numbers, linked = alignment.marked_numbers(1 << 16), Counter()
    rows = sorted(found.collect(), key=lambda r: r.id)
    written = {i: w for batch in found.toArrow().to_batches() for i, w in
               zip(batch["id"].to_pylist(), alignment.written_groups(batch, numbers))}
    for r, text in zip(rows, texts):
        cut = []
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            ends = [[0], [0]]
            for i in ids[0]:
                ends[0].append(ends[0][-1] + sum(1 for c in a.id_to_token(i) if c in symbols))
            for i in ids[1]:
                ends[1].append(ends[1][-1] + len(alignment.piece_bytes(b.id_to_piece(i))))
            if ends[0][-1] == ends[1][-1] == len(text.encode()) + 1:
                places = [{end: k for k, end in enumerate(e)} for e in ends]
                common = sorted(set(ends[0]) & set(ends[1]))
                cut = [[ids[n][places[n][x]: places[n][y]] for n in (0, 1)] for x, y in zip(common, common[1:])]
                assert [r.a_ids, r.b_ids] == [*ids]
        assert list(zip(r.a_sizes, r.b_sizes)) == [(len(x), len(y)) for x, y in cut]
        assert written[r.id].decode() == ";".join("|".join(",".join(map(str, x)) for x in g) for g in cut)
        linked.update((x[-1], y[-1]) for x, y in cut)
    counts = alignment.link_counts(found)
    assert {(r.a_id, r.b_id): r.links for r in counts.collect()} == linked
    best = {}
    for (_, y), n in linked.items():
        best[y] = max(n, best.get(y, 0))
    for r in alignment.rate_links(found, counts).collect():
        ends = zip(*([ids[sum(sizes[: k + 1]) - 1] for k in range(min(50, len(sizes)))]
                     for ids, sizes in ((r.a_ids, r.a_sizes), (r.b_ids, r.b_sizes))))
        pairs = list(ends)
        if len(r.a_sizes) <= 50:
            assert (r.n_links, r.n_best, r.count_sum) == (
                len(pairs), sum(linked[p] == best[p[1]] for p in pairs), sum(linked[p] for p in pairs))


def test_an_empty_table_gives_no_rows(spark, files):
    found = alignment.align(spark.createDataFrame([], "text string"), *files)
    assert alignment.rate_links(found, alignment.link_counts(found)).count() == 0
