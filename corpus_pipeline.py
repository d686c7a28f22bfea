"""Prepare a corpus for training: filter, de-duplicate, mix and tokenise ``documents``.

``run(spark, tables_dir)`` applies the stages in order. Each works on all that the one
before it kept and is stored, so a stage that is lost is repeated from stored rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from historymart.llm import bpe, mixing, quality, repeats, shingles
from historymart.session import job_dir, shared_dir

# Documents whose probability of being good text is lower are rejected.
LEAST_QUALITY = 0.3


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier fitted on ``labels`` takes for good text."""
    shared_dir(spark)
    weights = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score(docs, weights, into="_score").where(F.col("_score") >= LEAST_QUALITY).drop("_score")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id of each group of near copies (five words, 80%), and all
    documents without an id. Rows that share an id but are no near copies all stay."""
    shared_dir(spark)
    groups = shingles.group_documents(docs)
    kept = groups.where("doc_id = component_id").groupBy("doc_id", "group").agg(F.min("row_hash").alias("_row"))
    copy = F.row_number().over(Window.partitionBy("doc_id", "_row").orderBy("source"))
    found = (docs.withColumn("_row", F.xxhash64("doc_id", "text")).join(kept.drop("group"), ["doc_id", "_row"])
             .withColumn("_copy", copy).where("_copy = 1"))
    return found.select(docs.columns).union(docs.where("doc_id is null"))


def remove_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the spans of 50 words that an earlier one has; those of which
    nothing is left go."""
    shared_dir(spark)
    found = repeats.remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return found.withColumn("text", text).withColumn(
        "n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of a mix of all sources, each as often as the mix takes it; those without
    words are never taken. Columns keep their values whatever their names."""
    shared_dir(spark)
    rows = docs.select("doc_id", "source", F.struct("*").alias("document"))
    mixed = mixing.mix_sources(rows, mixing.word_count("document.text")).where("copies > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and where each token starts in its text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return bpe.encode(docs, ranks).select("doc_id", "lang", "source", "token_ids", "token_starts")


STAGES = [
    ("quality", drop_poor_text),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_spans", remove_repeated_spans),
    ("mix", mix_to_weights),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each one returns."""
    folder = job_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
