"""Jobs over whole tables: each applies one operator and returns a digest of its output per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import contamination, language, neighbours, packing, passages, quality, secrets, simhash, suffix_tree, token_files, warc
from starmart.llm.tokens import tokenizer_file
from starmart.session import scratch_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(key: str, parts: int, part: int) -> Column:
    """Documents that no model learns from: one part in ``parts``, by a checksum of the key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of good quality, learned from a fifth less than all labelled ones."""
    documents = table(spark, root, "documents")
    labels = table(spark, root, "labels").filter(~held_out("doc_id", 5, 0))
    sample = quality.training_sample(documents, labels, "doc_id", "text", "quality")
    model = quality.fit_quality(sample, "_text", "_label", "_key")
    return quality.score_quality(documents, "text", model, ["doc_id"]).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over three-word shingles differ in at most two bits."""
    found = simhash.near_duplicates(table(spark, root, "documents"), "doc_id", "text", words=3, distance=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark passages of thirteen words or more."""
    found = contamination.match_benchmark(table(spark, root, "documents"), "text", table(spark, root, "benchmark"),
                                          "item_id", "text", window=13, keep=["doc_id"])
    items = F.array_sort(F.array_distinct(F.col("matches.item")))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
                        contamination.is_contaminated().alias("contaminated"))


def token_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token-id files in key order and describe what is read back."""
    files = token_files.write_tokens(table(spark, root, "documents"), "doc_id", "text", tokenizer_file("word_bpe_49k.json"), 2,
                                     scratch_path(spark, "token-ids"))
    return token_files.read_tokens(files).select(F.col("key").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                                 F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(table(spark, root, "documents"), "doc_id", "text", tokenizer_file("byte_bpe_50k.json"), 1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, and where all of them lie."""
    found = secrets.with_secrets(table(spark, root, "documents").select("doc_id", "text"), "text")
    kinds = [kind for kind, *_ in secrets.KNOWN_FORMS]

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    known = F.filter("secrets", lambda s: s["order"] < len(kinds))
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that name theirs."""
    documents = table(spark, root, "documents")
    learned = language.learn_languages(documents.filter(~held_out("doc_id", 4, 2)), "text", "lang")
    return language.identify(documents, "text", learned, ["doc_id"]).select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable each document is to a suffix tree learned from six sevenths of them."""
    out = held_out("doc_id", 7, 2)
    found = suffix_tree.score_texts(table(spark, root, "documents"), "doc_id", "text", ~out)
    return found.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC records, index them, and read every page back through the index."""
    pages = table(spark, root, "pages")
    captures = warc.write_archives(pages, "page_id", "url", "html", scratch_path(spark, "warc"))
    index = warc.write_index(captures, scratch_path(spark, "capture-index-files"))
    found = warc.read_records(warc.look_up(index, pages, "url"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more; the smallest id of each group is kept."""
    found = neighbours.near_duplicate_vectors(table(spark, root, "embeddings"), "vec_id", "embedding", threshold=0.9)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of twenty words or more that an earlier one already has."""
    found = passages.without_repeats(table(spark, root, "documents"), "doc_id", "text", window=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
