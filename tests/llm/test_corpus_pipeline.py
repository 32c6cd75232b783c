"""Stages of the corpus pipeline on documents with further columns."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_named_like_their_results(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(200)
    docs = docs.withColumns({"secrets": F.lit("own"), "Quality_Rules": F.col("doc_id")})
    for stage in (corpus_pipeline.good_quality, corpus_pipeline.without_secrets):
        found = stage(spark, docs, sf001)
        assert found.columns == docs.columns
        assert 0 < found.count() == found.where("secrets = 'own' and quality_rules = doc_id").count()
