"""The stages of the pipeline pass on columns that they don't know."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from starmart.session import stored


def test_columns_named_like_results_stay(spark, sf0001):
    names = ["score", "matches", "n_words", "secrets", "component"]
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").withColumns({c: F.concat(F.lit(c), "doc_id") for c in names})
    kept = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, kept, sf0001), "stage")
        assert kept.schema == documents.schema
    assert 0 < kept.count() < documents.count()
    assert kept.filter(" OR ".join(f"{c} != concat('{c}', doc_id)" for c in names)).count() == 0
