"""The operators applied to whole tables, each result reduced to compact columns.

Every function takes (spark, sf_dir), where ``sf_dir`` holds ``<table>.parquet`` files, and
returns one row per document, page, vector or found neighbour.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from historymart.llm import (
    alignment, bpe, language_model, mixing, near_vectors, nearest, quality, repeats, sharding, shingles, toxicity,
    warc)
from historymart.llm.groups import stored
from historymart.session import job_dir, shared_dir


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    shared_dir(spark)  # checkpoints go to the cluster's shared folder
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text decoded from
    them. Encoding, decoding and hashing share one pass over the texts."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    shared = spark.sparkContext.broadcast(
        bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))

    def digests(batches):
        numbers = pa.array([f"{i} " for i in range(len(bpe.vocabulary(shared).tokens))])
        for b in bpe.decode_batches(bpe.encode_batches(batches, shared, "text"), shared):
            ids = b.column("token_ids")
            written = numbers.take(ids.flatten())
            ends = pa.Array.from_buffers(pa.int32(), len(written) + 1, [None, written.buffers()[1]]).to_numpy()
            text, bounds = written.buffers()[2], ends[ids.offsets.to_numpy() - ids.offsets[0].as_py()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": b.column("doc_id"), "n_tokens": ids.value_lengths().cast(pa.int64()),
                "ids_sha256": [hashlib.sha256(text[x:max(x, y - 1)] if text else b"").hexdigest()
                               for x, y in zip(bounds[:-1].tolist(), bounds[1:].tolist())],
                "decoded_sha256": [hashlib.sha256(x).hexdigest() for x in b.column("decoded").to_pylist()]})

    return docs.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, mixing.word_count("text"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard (of 40, near equal in bytes) and slot of every document. Copies of a text
    stay together unless they fill more than a shard."""
    docs = table(spark, sf_dir, "documents")
    thin = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("bytes"),
                       F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                       F.xxhash64("text").alias("text_hash"))
    out = sharding.shard_by_bytes(thin, 40, F.col("bytes"), group=F.col("text_hash"))
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                      F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document from a model that never saw a fifth of the labels."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    weights = quality.fit(docs, table(spark, sf_dir, "labels").where(~held_out))
    return quality.score(docs, weights).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back."""
    pages, folder = table(spark, sf_dir, "pages"), job_dir(spark, "page_archives")
    warc.write_archives(pages, folder)
    return warc.read_archives(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts and a digest of what is left of every document once spans of 50 words
    that an earlier document has are gone."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def linked_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near copies among all vectors: links, component, and whether a vector is kept."""
    return near_vectors.link_vectors(table(spark, sf_dir, "embeddings").select("vec_id", "embedding"))


def grouped_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near copies among all documents, by sets of three words that overlap by 90%."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return shingles.group_documents(docs, size=3, percent=90).drop("row_hash", "group")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 largest inner products found for every twentieth vector among all vectors."""
    vectors = table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    return nearest.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def modelled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability of every document under a word model of nine tenths of them."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    model = language_model.train(docs.where(~held_out), job_dir(spark, "language_model"))
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).alias("train_tokens"),
        "base_score", "score")


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers fall together in every document: numbers of tokens, groups
    and links, how frequent the linked pairs are in the corpus, and a digest of the groups."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    shared = alignment.read_files(spark, os.path.join(folder, "byte_bpe_50k.json"),
                                  os.path.join(folder, "piece_bpe_32k.model"))

    def digests(batches):
        numbers = alignment.marked_numbers(1 << 16)
        for b in alignment.align_batches(batches, shared, "text"):
            yield pa.RecordBatch.from_pydict({
                **{c: b[c] for c in ("doc_id", "a_linked", "b_linked")},
                **{n: b[c].value_lengths().cast(pa.int64())
                   for n, c in (("n_a", "a_ids"), ("n_b", "b_ids"), ("n_groups", "a_sizes"))},
                "groups_sha256": [hashlib.sha256(x).hexdigest() if x else ""
                                  for x in alignment.written_groups(b, numbers)]})

    found = stored(docs.mapInArrow(digests, "doc_id long, a_linked array<int>, b_linked array<int>, n_a long, "
                                            "n_b long, n_groups long, groups_sha256 string"), "aligned_documents")
    return alignment.rate_links(found, alignment.link_counts(found)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document from a model that never saw a quarter of the labels."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = toxicity.fit(docs, table(spark, sf_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "toxic_spans")
