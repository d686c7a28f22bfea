"""Vector search, vector links and page archives against plain Python, odd rows included."""

import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from historymart.llm import near_vectors, nearest, sharding, warc
from historymart.session import job_dir


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors, some with near and exact copies, and some that cannot be compared."""
    random = np.random.default_rng(1)
    points = random.normal(size=(600, 16))
    points[300:420] = points[:120] + random.normal(size=(120, 16)) * 0.12
    points[420:440] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    return spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)] + [(None, rows[0][1])],
                                 "vec_id long, embedding array<double>").repartition(3).checkpoint(), points


def test_links_equal_a_comparison_of_all_pairs(vectors):
    table, points = vectors
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    root = np.arange(len(points))
    for _ in range(50):
        root = np.where(near, root[None], len(points)).min(1)
    found = {r.vec_id: r for r in near_vectors.link_vectors(table, block_rows=40).collect()}
    assert len(found) == len(points) + 8
    assert [found[i].n_links for i in range(len(points))] == (near.sum(1) - 1).tolist()
    assert [found[i].component_id for i in range(len(points))] == root.tolist()
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(7))


def test_nearest_reach_the_wanted_recall(vectors):
    table, points = vectors
    found = nearest.nearest(table, table.where("vec_id % 20 = 0"), k=10, block_rows=50).toPandas()
    hits = 0
    for i in range(0, len(points), 20):
        scores = points @ points[i]
        wanted = [j for j in np.lexsort((np.arange(len(points)), -scores)) if j != i][:10]
        rows = found[found.query_id == i].sort_values("rank")
        assert rows["rank"].tolist() == list(range(1, 11))
        assert np.allclose(rows.score, scores[rows.vec_id])
        hits += len(set(wanted) & set(rows.vec_id))
    assert hits >= 0.9 * 300
    assert nearest.nearest(table.limit(0), table).count() == 0


def test_archives_return_every_page_and_are_written_alike(spark):
    pages = [(i, f"http://a.example/{i}?q=é\r\n", None if i % 7 == 0 else f"<p>{i % 5}</p>" * 50) for i in range(60)]
    pages += [(3, "http://a.example/3", "<p>3</p>" * 50), (None, None, "alone"), (61, None, "x" * 200_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folders = [job_dir(spark, "archives") for _ in range(2)]
    for folder, parts in zip(folders, (1, 4)):
        warc.write_archives(table.repartition(parts), folder, range_bytes=20_000, file_bytes=500)
    rows = warc.read_archives(spark, folders[0]).collect()
    assert len(rows) == len(pages)
    response = {}
    for r in rows:
        if r.record_type == "response":
            assert r.payload_digest not in response
            assert base64.b32encode(hashlib.sha1(r.payload).digest()).decode() == r.payload_digest
            response[r.payload_digest] = r.page_id
    largest = {}
    for i, _, html in pages:
        digest = base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
        largest[digest] = i if largest.get(digest) is None else max(largest[digest], i)
    assert response == largest
    assert all(r.refers_to == response[r.payload_digest] for r in rows if r.record_type == "revisit")
    one, two = (sorted(map(tuple, spark.read.parquet(f"{f}/manifest").collect())) for f in folders)
    assert one == two and len(one) > 3
    warc.write_archives(table.limit(0), (empty := job_dir(spark, "archives")))
    assert warc.read_archives(spark, empty).count() == 0


def test_splitters_divide_evenly_and_inside_a_frequent_key(spark):
    rows = spark.range(8000).select(
        F.when(F.col("id") % 2 == 0, 500).otherwise(F.col("id") % 1000).alias("key"), "id", F.lit(10).alias("size"))
    bounds = sharding.sampled_splitters(rows, 16, 80_000)
    ranges = rows.groupBy(sharding.range_number(bounds)("key", "id").alias("range"), "key").count().collect()
    held = {}
    for r in ranges:
        held[r.range] = held.get(r.range, 0) + r["count"]
    assert len(held) >= 15 and max(held.values()) <= 2 * 8000 / 16
    assert len([r for r in ranges if r.key == 500]) >= 7


def test_archives_of_several_ranges_refer_to_one_response(spark, tmp_path):
    # Made up: half of the pages are equal and fill several ranges.
    pages = spark.range(600).select(
        F.col("id").alias("page_id"), F.lit("http://a.example/").alias("url"),
        F.when(F.col("id") % 2 == 0, F.lit("same")).otherwise(F.concat(F.lit("page "), "id")).alias("html"))
    warc.write_archives(pages, f"file://{tmp_path}/pages", range_bytes=30_000)
    assert spark.read.parquet(f"file://{tmp_path}/pages/manifest").count() >= 8
    found = {r.page_id: r.refers_to for r in warc.read_archives(spark, f"file://{tmp_path}/pages").collect()}
    assert found == {i: 598 if i % 2 == 0 and i != 598 else None for i in range(600)}


def test_vectors_of_every_length_link_among_themselves(spark):
    # Made up: two lengths, the rarer one with one pair of near copies and one of equal vectors.
    random = np.random.default_rng(4)
    rows = [(i, random.normal(size=8).tolist()) for i in range(40)]
    rare = random.normal(size=5)
    rows += [(100, rare.tolist()), (101, (rare * 3).tolist()), (102, (-rare).tolist()), (103, (-rare).tolist())]
    found = {r.vec_id: r for r in near_vectors.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [(found[i].n_links, found[i].component_id) for i in range(100, 104)] == [(1, 100), (1, 100), (1, 102), (1, 102)]


@pytest.mark.parametrize("rows", [2, 12, 21])
def test_small_tables_and_rare_lengths_return_all_candidates(spark, rows):
    # Made-up vectors of two lengths.
    random = np.random.default_rng(rows)
    points = [(i, random.normal(size=16 if i < rows else 3).tolist()) for i in range(rows + 4)]
    table = spark.createDataFrame(points, "vec_id long, embedding array<double>")
    found = nearest.nearest(table, table).toPandas()
    assert len(found) == sum(min(20, n - 1) * n for n in (rows, 4))
    for i, v in points:
        of_length = [(-float(np.dot(v, w)), j) for j, w in points if j != i and len(w) == len(v)]
        assert found[found.query_id == i].sort_values("rank").vec_id.tolist() == [j for _, j in sorted(of_length)[:20]]
