"""From raw documents to packed training sequences, in five stages.

Every stage reads what the one before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm import contamination, packing, quality, secrets, simhash
from starmart.llm.queries import held_out, table
from starmart.llm.tokens import tokenizer_file
from starmart.session import stored


def shielded(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, and all other columns in one, so that none is taken for a result of an operator."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")], F.lit(0).alias("_")).alias("_others"))


def unshielded(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[F.col(c) if c in ("doc_id", "text") else F.col("_others")[c].alias(c) for c in columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = table(spark, sf_dir, "labels").filter(~held_out("doc_id", 5, 0))
    model = quality.fit_quality(quality.training_sample(docs, labels, "doc_id", "text", "quality"), "_text", "_label", "_key")
    return unshielded(quality.score_quality(shielded(docs), "text", model).filter("score >= 0.3"), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates, one without an id only if none has one.

    Rows are told apart by id and text, so that different documents that share an id, or lack one, all count.
    """
    rows = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(rows, "_key", "text", words=3, distance=2).groupBy("_key").agg(F.min("component_id").alias("component"))
    ids = rows.groupBy("_key").agg(F.min("doc_id").alias("doc_id"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_key")
    first = groups.join(ids, "_key").groupBy("component").agg(F.min(order).alias("first")).select("first._key")
    of_key = Window.partitionBy("_key").orderBy("_key")
    return (rows.join(first, "_key", "left_semi").withColumn("_row", F.row_number().over(of_key))
            .filter("_row = 1").select(docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents of which a twentieth or more repeats benchmark items."""
    found = contamination.match_benchmark(shielded(docs), "text", table(spark, sf_dir, "benchmark"), "item_id", "text", window=13)
    return unshielded(found.filter(~contamination.is_contaminated()), docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mask; documents without secrets stay as they are."""
    found = secrets.with_secrets(shielded(docs), "text")
    masked = found.withColumn("text", secrets.redacted(F.col("text"), F.col("secrets")))
    n_chars = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("_others.n_chars"))
    return unshielded(masked.withColumn("_others", F.col("_others").withField("n_chars", n_chars)), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of at most 2048."""
    return packing.pack_documents(docs, "doc_id", "text", tokenizer_file("byte_bpe_50k.json"), end=1, capacity=2048)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``; each result is stored before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
