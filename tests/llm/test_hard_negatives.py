"""Hard negatives against a comparison of all rows, odd rows included."""

import numpy as np
from pyspark.sql import functions as F

from historymart.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, zone string, width string, point string"


def wanted(rows, positives, negatives):
    """Plain search over all rows of the same length."""
    found = set()
    for i, v, label in rows:
        if i % 50:
            continue
        scores = sorted((-int(v @ w), j, other) for j, w, other in rows if j != i and len(w) == len(v))
        for p, j, _ in [s for s in scores if s[2] == label][:positives]:
            inside = [s for s in scores if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p]
            found |= {(i, j, r, k, -p, -s) for r, (s, k, _) in enumerate(inside[:negatives], 1)}
    return found


def test_negatives_equal_a_search_of_all_rows(spark):
    """Made-up vectors: clusters, ties, two lengths, and rows that cannot take part."""
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 12)) * 0.3
    points = centres[np.arange(1500) % 6] + random.normal(size=(1500, 12)) * 0.1
    points[700:760] = points[700]
    rows = [(i, p.tolist() if i % 9 else p[:5].tolist(), int(random.integers(4))) for i, p in enumerate(points)]
    odd = [(2000, None, 1), (2050, [0.1] * 12, None), (None, [0.1] * 12, 1), (2100, [None] * 12, 1),
           (2150, [float("nan")] * 12, 1), (2200, [float("inf")] * 12, 1)]
    table = spark.createDataFrame([(*r, "z", "w", "p") for r in rows + odd], SCHEMA).repartition(3)
    whole = [(i, np.floor(256 * np.array(v)).astype(int), label) for i, v, label in rows]
    for settings in ({"block_rows": 60, "sample_rows": 200}, {"sample_rows": 3}):
        found = hard_negatives.mine(table, "vec_id % 50 = 0", positives=3, negatives=4, **settings)
        assert {tuple(r) for r in found.collect()} == wanted(whole, 3, 4)
    assert hard_negatives.mine(table.limit(0), "vec_id % 50 = 0").count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    place = hard_negatives.hilbert(cells, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(1) == 1).all()


def test_only_blocks_that_can_hold_a_result_are_read(spark):
    # Made up: ten far clusters of one label each, so an anchor's positives lie in few blocks.
    rows = spark.range(4000).selectExpr(
        "id as vec_id", "transform(sequence(0, 9), i -> if(i = id % 10, 3.0, 0.001 * (id % 7))) as embedding", "1 as label")
    points = hard_negatives.whole_points(rows, "vec_id", "embedding", "label", 256)
    blocks = hard_negatives.in_blocks_along_curve(points, 50)
    zones = hard_negatives.zone_maps(blocks).collect()
    spread = [max(h - low for low, h in zip(z.low, z.high)) for z in zones]
    assert len(zones) >= 80 and np.mean(np.array(spread) < 600) > 0.7
    assert blocks.groupBy(*hard_negatives.BLOCK).count().agg(F.max("count")).first()[0] <= 50
