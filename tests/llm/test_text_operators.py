"""Text operators against plain Python on small made-up documents, odd rows included."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

import corpus_pipeline
from historymart.llm import bpe, language_model, mixing, quality, repeats, sharding, shingles
from historymart.llm.text import find_words
from historymart.session import job_dir
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, token_ids string"


def words(start, count):
    return " ".join(f"w{i}" for i in range(start, start + count))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: copies, near copies, shared passages, nulls, and columns whose names
    clash with those the operators add."""
    texts = [
        (1, words(0, 200)), (2, words(0, 200)), (3, words(0, 200).replace("w150 ", "x ")),
        (4, words(900, 70) + "\n" + words(20, 60)), (5, words(1000, 49)), (6, words(1000, 49)),
        (7, None), (8, ""), (9, " \t\n"), (10, "one"), (10, "one"), (10, "other text"), (None, words(0, 200)),
        (11, "It's we'll  o'clock\r\n\r\n 12½ ''s été 中文🙂 \x1c x"), (12, "same " * 300),
        (13, "same " * 120), (14, "x" * 5000), (15, "ONE"), (16, words(0, 200).upper())]
    rows = [(i, t, "en", None if i == 4 else f"s{(i or 0) % 3}", None, "size", "ids") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_tokens_equal_those_of_the_pattern_and_decode(docs, ranks):
    known = bpe.Vocabulary(bpe.read_ranks(ranks)).ranks
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})
    rows = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.token_ids == plain.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def repeated(rows, span):
    """Count of removed words and the kept ones, window by window."""
    first = {}
    split = [(i, WORD.findall(t or "")) for i, t in rows]
    for i, ws in split:
        for k in range(len(ws) - span + 1) if i is not None else ():
            key = tuple(ws[k: k + span])
            first[key] = min(i, first.get(key, i))
    for i, ws in split:
        gone = {j for k in range(len(ws) - span + 1) if i is not None and first[tuple(ws[k: k + span])] < i
                for j in range(k, k + span)}
        yield i, len(ws), len(gone), " ".join(w for j, w in enumerate(ws) if j not in gone)


@pytest.mark.parametrize("span", [12, 50])
def test_repeated_spans_equal_a_window_by_window_search(docs, span):
    found = repeats.remove_repeats(docs, span=span).select("doc_id", "n_words", "n_removed", "kept")
    wanted = repeated([(r.doc_id, r.text) for r in docs.collect()], span)
    assert Counter(map(tuple, found.collect())) == Counter(wanted)


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (1, 100)])
def test_groups_equal_a_comparison_of_all_pairs(docs, size, percent):
    rows, sets = [r for r in docs.collect() if r.doc_id is not None], []
    for r in rows:
        ws = WORD.findall((r.text or "").lower())
        sets.append({tuple(ws[k: k + size]) for k in range(max(1, len(ws) - size + 1))} if ws else set())
    root = list(range(len(rows)))
    for _ in rows:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    lowest = {k: min(r.doc_id for r, x in zip(rows, root) if x == k) for k in set(root)}
    wanted = Counter((r.doc_id, len(s), lowest[k]) for r, s, k in zip(rows, sets, root))
    found = shingles.group_documents(docs, size=size, percent=percent).where("doc_id is not null")
    assert Counter(map(tuple, found.drop("row_hash", "group").collect())) == wanted


def test_mix_meets_its_targets_and_repeats_itself(spark):
    docs = spark.range(3000).selectExpr(
        "id as doc_id", "case when id % 10 = 0 then null else concat('s', id % 3) end as source",
        "id % 97 + id % 13 * 20 as words")
    first, again = (mixing.mix_sources(docs.repartition(n), F.col("words")).toPandas() for n in (2, 5))
    assert (first.copies <= 2).all() and (first.copies >= 0).all()
    got = first.assign(taken=first["size"] * first.copies).groupby("source", dropna=False)
    assert (got.taken.sum() / got.target.first() - 1).abs().max() < 0.01
    assert got.target.first().sum() == pytest.approx(1.5 * first["size"].sum())
    assert first.sort_values("doc_id").copies.tolist() == again.sort_values("doc_id").copies.tolist()


def test_long_documents_are_repeated_less_often(spark):
    docs = spark.range(20000).selectExpr("id as doc_id", "'s' as source", "if(id % 2 = 0, 20, 2000) as words")
    mixed = mixing.mix_sources(docs, F.col("words"), weights=[1]).toPandas()
    twice = (mixed.copies == 2).groupby(mixed.words).mean()
    assert (mixed["size"] * mixed.copies).sum() == pytest.approx(mixed.target.iloc[0], rel=1e-3)
    # Ranks 38 and 800, half a copy on average by size.
    mean = (20 * 38 + 2000 * 800) / 2020
    assert twice[20] == pytest.approx(0.5 + 0.5 * (mean - 38) / 1000, abs=0.03)
    assert twice[2000] == pytest.approx(0.5 + 0.5 * (mean - 800) / 1000, abs=0.03)


def test_the_mix_keeps_columns_of_any_name(spark, small_tables):
    rows = [(i, f"w{i} " * 9, "s", i, -i, str(i)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies long, chance long, size string")
    mixed = corpus_pipeline.mix_to_weights(spark, docs, small_tables)
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} == set(rows)


def test_shards_are_near_equal_and_keep_small_groups(spark):
    docs = spark.range(5000).selectExpr("id as doc_id", "if(id < 1500, 7, id div 3) as g", "id % 50 + 16 as bytes")
    out = sharding.shard_by_bytes(docs, 8, F.col("bytes"), group=F.xxhash64("g"), range_rows=200).toPandas()
    totals = out.groupby("shard")["size"].sum()
    assert len(out) == 5000 and len(totals) == 8 and totals.max() < 1.06 * totals.min()
    assert all(sorted(s) == list(range(len(s))) for _, s in out.groupby("shard").slot)
    assert (out[out.g != 7].groupby("g").shard.nunique() == 1).all()


def test_probabilities_of_all_words_add_up_to_one(spark, docs):
    model = language_model.train(docs, job_dir(spark, "model"))
    vocabulary = sorted({w for r in docs.collect() for w in WORD.findall((r.text or "").lower())})
    for context in ("w5 ", "same ", "never-seen ", ""):
        texts = [(context + w,) for w in vocabulary + ["unknown-word"]] + [(context,)]
        scored = language_model.score(spark.createDataFrame(texts, "text string"), model).collect()
        total = 0.0
        for (text,) in texts:
            data = np.frombuffer(text.encode(), np.uint8)
            hashes, first = language_model.tokens(find_words(data, np.array([0, len(data)]), lower=True))
            total += language_model.probabilities(model, hashes, first)[0][1 if context else 0]
        assert total == pytest.approx(1, abs=1e-6)
        assert all(r.score < 0 and r.n_tokens >= 1 for r in scored)


def test_word_pairs_seen_once_count(spark):
    texts = ["a b", "a c", "d b", "d c", "e b", "e f", "e f", "g f", "g f", "g f"]
    pairs = Counter(p for t in texts for p in zip(["", *t.split()], [*t.split(), "."]))
    once, twice, three, four = (max(1, sum(n == k for n in pairs.values())) for k in (1, 2, 3, 4))
    y = once / (once + 2 * twice)
    taken = [0, 1 - 2 * y * twice / once, 2 - 3 * y * three / twice, 3 - 4 * y * four / three]
    assert 0 < taken[1] < 1
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"), job_dir(spark, "model"))
    assert model.pair_discounts[1] == pytest.approx(taken[1])

    def chance(text):
        data = np.frombuffer(text.encode(), np.uint8)
        hashes, first = language_model.tokens(find_words(data, np.array([0, len(data)]), lower=True))
        return language_model.probabilities(model, hashes, first)[0][1]

    # "b" and "c" follow "a" once each; "b" never follows "g", whose pairs all are "g f".
    lower = chance("unknown b")
    assert chance("a b") == pytest.approx((1 - taken[1]) / 2 + 2 * taken[1] / 2 * lower)


def test_classifier_tells_noise_from_text_it_has_not_seen(spark):
    # Made-up texts: every third one is noise.
    docs = spark.range(900).selectExpr("id as doc_id", """if(id % 3 = 0, repeat(concat('zz%% q', id, '## '), 30),
        repeat(concat('a fine word', id, ' of the text '), 20)) as text""")
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 > 0) as quality")
    weights = quality.fit(docs, labels.where("doc_id % 5 > 0"))
    scored = quality.score(docs, weights).where("doc_id % 5 = 0")
    assert scored.where("(quality_score >= 0.3) != (doc_id % 3 > 0)").count() == 0
    assert quality.score(docs, quality.fit(docs, labels.limit(0))).where("quality_score != 0.5").count() == 0


def test_operators_accept_an_empty_table(spark, docs, ranks):
    none = docs.limit(0)
    assert bpe.encode(none, ranks).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert shingles.group_documents(none).count() == 0
    assert mixing.mix_sources(none, mixing.word_count("text")).count() == 0
    assert sharding.shard_by_bytes(none, 4, F.lit(1), group=F.xxhash64("text")).count() == 0
    assert language_model.score(none, language_model.train(none, job_dir(spark, "model"))).count() == 0


def test_pipeline_stages_keep_the_columns_of_documents(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs, before = stage(spark, docs, small_tables).checkpoint(), docs
        assert docs.columns == before.columns and docs.count() > 0, name
    assert corpus_pipeline.encode_tokens(spark, docs, small_tables).where("size(token_ids) = 0").count() == 0


def test_near_copies_lose_no_text_that_shares_an_id(spark, small_tables):
    one, two, three = words(0, 200), words(500, 200), words(900, 200)
    rows = [(3, one), (3, two), (3, three), (7, one + " x"), (8, two + " x"), (8, three + " x"), (9, three),
            (9, ""), (3, one)]
    docs = spark.createDataFrame([(i, t, "en", "s", None, "size", "ids") for i, t in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, small_tables).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([(3, one), (3, two), (3, three), (9, "")])


def test_a_group_wider_than_a_range_stays_in_one_shard(spark):
    group = F.when(F.col("doc_id").between(4000, 6499), 4000).otherwise(F.col("doc_id")) * (1 << 20)
    docs = spark.range(10_000).select(F.col("id").alias("doc_id"))
    out = sharding.shard_by_bytes(docs, 2, F.lit(10), group=group, range_rows=200, whole_group=0.6)
    found = out.groupBy("shard").agg(
        F.count("*").alias("rows"), F.count_if(F.col("doc_id").between(4000, 6499)).alias("copies"),
        F.countDistinct("slot").alias("slots"), F.max("slot").alias("last")).orderBy("shard").collect()
    assert sorted(r.copies for r in found) == [0, 2500]
    assert sum(r.rows for r in found) == 10_000
    assert all(r.slots == r.rows == r.last + 1 for r in found)


def test_anchors_of_spans_are_found_at_any_position(monkeypatch):
    text = words(0, 5000).encode()
    found = find_words(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    wanted = repeats.paths(found, 50)
    monkeypatch.setattr(repeats, "POSITION_BITS", 9)  # as a text of many million words is to 24 bits
    again = repeats.paths(found, 50)
    assert len(wanted["anchor"]) > 100 and all((wanted[k] == again[k]).all() for k in wanted)


def test_counts_may_exceed_32_bits(spark):
    keys, counts = np.arange(3, dtype=np.uint64), np.array([1, 1 << 33, 5])
    rows = language_model.blobs(keys, counts, np.array([0, 0, 0]))
    small = language_model.blobs(keys, np.array([1, 2, 3]), np.array([0, 0, 0]))
    both = pa.concat_tables([pa.table(rows), pa.table(small)])
    bucket, known, total = language_model.merged(both)
    assert (bucket, known.tolist(), total.tolist()) == (0, [0, 1, 2], [2, (1 << 33) + 2, 8])
    folder = job_dir(spark, "counts")
    for name, values in (("wide", total), ("narrow", counts % 7)):
        language_model.save(folder, name, known, language_model.narrow(values))
        stored = language_model.load(folder, name, 3, np.uint64)
        assert stored[0].tolist() == [0, 1, 2] and stored[1].tolist() == values.tolist()


def test_groups_that_fill_a_good_part_of_a_shard_stay_whole(spark):
    # Made up: 8 shards of 1000 rows; groups of a third and two thirds of a shard, and one of two shards.
    docs = spark.range(8000).selectExpr("id as doc_id", """case when id < 2000 then 'two shards' when id < 4000 then
        concat('third ', id div 333) when id < 5200 then concat('more ', id div 600) else concat('own ', id) end as g""")
    out = sharding.shard_by_bytes(docs, 8, F.lit(10), group=F.xxhash64("g"), range_rows=300).toPandas()
    parts = out.groupby("g").shard.nunique()
    assert parts.drop("two shards").max() == 1 and parts["two shards"] > 1
    totals = out.groupby("shard").size()
    assert len(out) == 8000 and totals.max() < 1.02 * totals.min()
    assert all(sorted(s) == list(range(len(s))) for _, s in out.groupby("shard").slot)
