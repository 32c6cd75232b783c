"""Prepare a corpus for training: the stages from raw documents to token ids.

``STAGES`` lists (name, function). A function takes ``(spark, docs, tables_dir)`` and
returns what the next stage works on. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm import byte_bpe, near_duplicates, quality_rules, secret_scan, source_mix
from txnwatch.llm.tables import kept


def set_aside(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with its own column ``name``, if any, under a free name, so that a stage can use ``name``."""
    taken, free = {column.lower() for column in docs.columns}, name
    while free in taken:
        free = f"_{free}"
    return docs.withColumnRenamed(name, free)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out the documents that the quality rules reject."""
    trees = quality_rules.fit_rules(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    judged = quality_rules.judge_quality(set_aside(docs, "quality_rules"), trees)
    return judged.where("quality_rules.kept").drop("quality_rules").toDF(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put a mark in the place of every secret; ``n_chars`` follows the text."""
    text = secret_scan.mask_secrets(F.col("text"), F.col("secrets"))
    own = set_aside(docs, "secrets")
    masked = secret_scan.scan_secrets(own).withColumn("text", text).drop("secrets")
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*own.columns).toDF(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return source_mix.repeat_mixed(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts by the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    coder = byte_bpe.read_coder(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY))
    return byte_bpe.encode_texts(docs, coder).select("doc_id", "lang", "source", "bpe.n_tokens", "bpe.ids")


STAGES = [
    ("quality_rules", good_quality),
    ("near_duplicates", one_of_each),
    ("secrets", without_secrets),
    ("source_mix", mixed),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes its result for the next one to read."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
