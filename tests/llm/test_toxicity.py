"""The toxic word tagger against enumeration and on made-up texts it has not seen."""

from itertools import product

import numpy as np
import pytest

from historymart.llm import toxicity


def test_marginals_equal_an_enumeration_of_all_labellings():
    random = np.random.default_rng(5)
    signs, steps = random.normal(size=12), np.array([-0.5, 0.3, 0.8])
    first = np.isin(np.arange(12), (0, 5, 6))
    total, toxic, moves = 0.0, np.zeros(12), np.zeros(3)
    for labels in product((0, 1), repeat=12):
        seen = np.zeros(3)
        for i, label in enumerate(labels):
            before = 0 if first[i] else labels[i - 1]
            if before or label:
                seen[{(0, 1): 0, (1, 0): 1, (1, 1): 2}[before, label]] += 1
        weight = np.exp(signs @ labels + steps @ seen)
        total, toxic, moves = total + weight, toxic + weight * np.array(labels), moves + weight * seen
    chance, expected = toxicity.marginals(signs, first, steps)
    assert chance == pytest.approx(toxic / total)
    assert expected == pytest.approx(moves / total)
    long = np.tile(signs, 500)
    starts = np.arange(6000) % 12 == 0
    assert toxicity.marginals(long, starts, steps)[0] == pytest.approx(
        np.tile(toxicity.marginals(signs, np.arange(12) == 0, steps)[0], 500))


def test_texts_with_invented_insults_are_found_and_others_left_alone(spark):
    # Made-up texts: every fifth one holds words that begin with "grumbl", an invented insult.
    docs = spark.range(1500).selectExpr("id as doc_id", """concat_ws(' ', transform(sequence(1, 60), i ->
        if(id % 5 = 0 and i % 20 = 7, concat('Grumbl', substr('abcdefgh', int(id % 6) + 1, 2), '!'),
        concat('w', pmod(xxhash64(id, i), 400))))) as text""", "'clash' as toxic_spans", "'clash' as _words")
    labels = docs.selectExpr("doc_id", "int(doc_id % 5 = 0) as toxic")
    model = toxicity.fit(docs, labels.where("doc_id % 4 != 2"))
    scored = toxicity.score(docs, model).where("doc_id % 4 = 2").collect()
    for r in scored:
        assert (r.toxicity >= 0.3) == (r.doc_id % 5 == 0) and r._words == "clash"
        data = r.text.encode()
        if r.doc_id % 5 == 0:
            assert [data[s.start: s.end][:6] for s in r.toxic_spans] == [b"Grumbl"] * 3
    # Odd texts: null, empty, white space, repeated rows, and one of over a megabyte with an insult late.
    odd = [None, "", " \n", "w1", "w1", "é " * 400_000 + "Grumblab! w3 Grumblcd! Grumblef"]
    found = toxicity.score(spark.createDataFrame([(t,) for t in odd], "text string").coalesce(1), model).collect()
    assert [len(r.toxic_spans) for r in found] == [0, 0, 0, 0, 0, 2]
    start = found[-1].toxic_spans[0].start
    assert odd[-1].encode()[start: start + 9] == b"Grumblab!"
    assert all(0 <= r.toxicity <= 1 for r in found) and found[0].toxicity < 0.3
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_without_labels_every_score_is_a_half(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    model = toxicity.fit(docs, docs.selectExpr("doc_id", "1 as toxic").limit(0))
    assert [r.toxicity for r in toxicity.score(docs, model).collect()] == [0.5, 0.5]
