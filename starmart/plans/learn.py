"""Models and graph jobs over the extracts and the star, written as Spark aggregations.

* ``impute_missing_category``  multinomial naive Bayes on product-name words: training is a
  count per (word, category), scoring a join of each product's words to those counts;
* ``customer_entity_resolution``  connected components of customer codes linked through
  shared phone numbers or shared name and postal code, by min-label propagation over the
  bipartite code-link graph (no pairs are ever emitted, so a shared phone costs one group);
* ``customer_segments``  k-means (MLlib) on recency, frequency and revenue;
* ``forecast_daily_quantity``  trailing-average demand per product for the next 28 days;
* ``anomalous_order_lines``  robust per-product scores of quantity, price and discount.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import normalize_key, outside_smallint, phone_digits, squash_name
from starmart.operators.components import connected_components
from starmart.plans.facts import build_dimensions, fact_orders_load
from starmart.session import stored
from starmart.sources.extracts import distinct_lines, latest_rows, one_row_per, read_source

ALL = None


# ------------------------------------------------------------------ category imputation


def _name_features(name_col: str = "product_name"):
    """Words of a product name plus its last word and last two words as extra features."""
    words = F.filter(F.split(F.lower(F.col(name_col)), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0)
    n = F.size(words)
    last = F.element_at(words, -1)
    last2 = F.concat_ws(" ", F.slice(words, F.greatest(n - 1, F.lit(1)), 2))
    return F.when(n > 0, F.concat(words, F.array(F.concat(F.lit("last:"), last), F.concat(F.lit("last2:"), last2)))) \
        .otherwise(F.array().cast("array<string>"))


def impute_missing_category(spark: SparkSession, root: str, alpha: float = 0.1, holdout_mod: int = 5) -> DataFrame:
    """Suggest a category for products whose category is missing or unknown in their source.

    Labelled products with ``product_id % holdout_mod == 0`` are held out of training and
    scored too (``held_out``), which measures the model on rows it never saw.
    """
    latest = latest_rows(read_source(spark, root, "products", ALL), ["source_db", "product_id"])
    cats = one_row_per(read_source(spark, root, "categories", ALL), ["source_db", "category_id"]).select(
        "source_db", "category_id", F.lit(True).alias("_known"))
    rows = latest.select("source_db", "product_id", "product_name", "category_id").join(
        cats, ["source_db", "category_id"], "left")
    labelled = F.col("_known").isNotNull()
    held = labelled & (F.col("product_id") % holdout_mod == 0)
    rows = rows.withColumn("held_out", held).withColumn("_train", labelled & ~held) \
        .withColumn("_feat", _name_features())

    train = rows.filter("_train")
    feats = train.select("source_db", "category_id", F.explode("_feat").alias("feature"))
    counts = feats.groupBy("source_db", "feature", "category_id").agg(F.count(F.lit(1)).alias("c"))
    per_cat = feats.groupBy("source_db", "category_id").agg(F.count(F.lit(1)).alias("n_k"))
    docs = train.groupBy("source_db", "category_id").agg(F.count(F.lit(1)).alias("d_k"))
    vocab = counts.groupBy("source_db").agg(F.count_distinct("feature").alias("v"))
    # Per category: log prior and the per-feature normaliser; one row per source and category.
    model = docs.join(per_cat, ["source_db", "category_id"]).join(vocab, "source_db").select(
        "source_db", "category_id", F.log("d_k").alias("log_prior"),
        F.log(F.col("n_k") + F.lit(alpha) * F.col("v")).alias("log_norm"))

    targets = rows.filter(F.col("held_out") | ~labelled).select(
        "source_db", "product_id", "held_out", "_feat", F.size("_feat").alias("_nf"))
    tf = targets.select("source_db", "product_id", F.explode("_feat").alias("feature"))
    matched = tf.join(counts, ["source_db", "feature"], "inner").groupBy("source_db", "product_id", "category_id").agg(
        F.sum(F.log(F.col("c") + F.lit(alpha)) - F.lit(math.log(alpha))).alias("_gain"))
    scored = matched.join(targets.select("source_db", "product_id", "_nf"), ["source_db", "product_id"]).join(
        model, ["source_db", "category_id"]).withColumn(
        "_score", F.col("log_prior") + F.col("_gain") + F.col("_nf") * (F.lit(math.log(alpha))
                                                                         - F.col("log_norm")))
    best = scored.groupBy("source_db", "product_id").agg(
        F.max_by("category_id", F.struct("_score", F.col("category_id"))).alias("predicted_category_id"))
    # Products sharing no word with any training name get the source's most common category.
    fallback = docs.groupBy("source_db").agg(F.max_by("category_id", F.struct("d_k", "category_id")).alias("_fallback"))
    out = targets.join(best, ["source_db", "product_id"], "left").join(F.broadcast(fallback), "source_db", "left")
    return out.select("product_id", "source_db",
                      F.coalesce("predicted_category_id", "_fallback").cast("long").alias("predicted_category_id"),
                      "held_out")


# ------------------------------------------------------------------ entity resolution


def customer_links(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (customer code, link key) pairs: phone digits, or name and postal code."""
    raw = read_source(spark, root, "customers", ALL).filter(F.col("customer_id").isNotNull())
    digits = phone_digits("phone")
    phone_link = F.when(F.length(digits) >= 7, F.concat(F.lit("p:"), digits))
    name_link = F.when(F.col("company_name").isNotNull() & F.col("postal_code").isNotNull(),
                       F.concat(F.lit("n:"), squash_name("company_name"), F.lit("\u0000"), F.col("postal_code")))
    links = raw.select(normalize_key("customer_id").alias("code"), F.explode(F.array(phone_link, name_link)).alias("link"))
    return links.filter(F.col("link").isNotNull()).distinct()


def customer_entity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Cluster customer codes transitively linked by phone or by name and postal code.

    Codes and links are the nodes of one graph; codes sort before links, so the smallest node of
    a component is its smallest code.
    """
    raw = read_source(spark, root, "customers", ALL).filter(F.col("customer_id").isNotNull())
    codes = raw.select(normalize_key("customer_id").alias("code")).distinct()
    links = customer_links(spark, root).select(F.concat(F.lit("c:"), "code").alias("node"), "link")
    found = connected_components(links, "node", "link").filter(F.col("node").startswith("c:")).select(
        F.substring("node", 3, 1 << 30).alias("code"), F.substring("component", 3, 1 << 30).alias("component"))
    labels = codes.join(found, "code", "left").select("code", F.coalesce("component", "code").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(F.col("code").alias("customer_id"), F.col("label").alias("cluster_id"),
                                              F.col("cluster_size").cast("long"))


# ------------------------------------------------------------------ star models


def _facts(spark: SparkSession, root: str):
    """The star and its facts, of which the columns used here are stored as they are read more than once.

    Orders dated after the latest extract are mistyped and left out: one of them would move the end of all history.
    """
    star = build_dimensions(spark, root)
    latest = read_source(spark, root, "orders").agg(F.date_format(F.max("extracted_at"), "yyyyMMdd").cast("int")).first()[0]
    facts = fact_orders_load(spark, root, star).table.filter(F.col("order_date_key") <= F.lit(latest))
    return star, stored(facts.select("customer_key", "product_key", "order_date_key", "order_id", "quantity", "total_price"), "facts")


def _last_order_key(facts: DataFrame) -> int | None:
    """The last order day as a yyyyMMdd key: one number reaches the driver."""
    return facts.agg(F.max("order_date_key").alias("m")).first()["m"]


def _key_date(col: str):
    return F.to_date(F.col(col).cast("string"), "yyyyMMdd")


def customer_segments(spark: SparkSession, root: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Customers clustered by recency, frequency and revenue (k-means on scaled log features)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    star, facts = _facts(spark, root)
    per = facts.groupBy("customer_key").agg(
        F.max("order_date_key").alias("_last"), F.count_distinct("order_id").alias("frequency"),
        F.sum("total_price").cast("decimal(38,4)").alias("revenue"))
    per = per.withColumn("_end", F.lit(_last_order_key(facts)))
    per = per.withColumn("recency_days", F.datediff(_key_date("_end"), _key_date("_last")))
    feats = per.select("customer_key", "recency_days", "frequency", "revenue",
                       F.log1p(F.col("recency_days").cast("double")).alias("_r"),
                       F.log1p(F.col("frequency").cast("double")).alias("_f"),
                       F.log1p(F.greatest(F.col("revenue").cast("double"), F.lit(0.0))).alias("_m"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="segment", k=k, seed=seed),
    ])
    scored = pipe.fit(feats).transform(feats)
    return scored.join(star.dim_customers.select("customer_key", "customer_id"), "customer_key").select(
        "customer_key", "customer_id", "recency_days", F.col("frequency").cast("long").alias("frequency"), "revenue",
        F.col("segment").cast("int").alias("segment"))


def forecast_daily_quantity(spark: SparkSession, root: str, horizon: int = 28, history: int = 91) -> DataFrame:
    """Next-``horizon``-day ordered quantity per product from its trailing daily average.

    The forecast starts the day after the star's last order day; the average covers the
    ``history`` days up to that day, counting days without orders as zero.
    """
    star, facts = _facts(spark, root)
    f = facts.withColumn("_end", F.lit(_last_order_key(facts)))
    f = f.withColumn("_age", F.datediff(_key_date("_end"), _key_date("order_date_key")))
    per = f.groupBy("product_key", "_end").agg(
        F.sum(F.when(F.col("_age") < history, F.col("quantity")).otherwise(0)).cast("long").alias("recent_quantity"),
        F.count_distinct("order_date_key").alias("order_days"),
        F.max("order_date_key").alias("last_order_date_key"))
    start = F.date_add(_key_date("_end"), 1)
    out = per.join(star.dim_products.select("product_key", "product_id"), "product_key")
    return out.select(
        "product_key", "product_id", F.col("order_days").cast("long").alias("order_days"), "last_order_date_key",
        start.alias("forecast_start"), F.date_add(start, horizon - 1).alias("forecast_end"),
        (F.col("recent_quantity").cast("double") / F.lit(history) * F.lit(horizon)).alias("forecast_quantity"))


def anomalous_order_lines(spark: SparkSession, root: str, threshold: float = 5.0) -> DataFrame:
    """Score each distinct order line against its product's usual quantity, price and discount.

    Per (source, product): median and median absolute deviation of quantity (approximate
    percentiles, a bounded sketch per group) and the current list price. A line scores by
    its largest robust deviation; it is flagged when the quantity cannot be stored or is
    not positive, the price is far from the list price, or the score passes ``threshold``.
    """
    lines = distinct_lines(read_source(spark, root, "order_details", ALL))
    listed = latest_rows(read_source(spark, root, "products", ALL).select(
        "source_db", "product_id", "unit_price", "extracted_at"), ["source_db", "product_id"]).select(
        "source_db", "product_id", F.col("unit_price").alias("list_price"))
    med = lines.groupBy("source_db", "product_id").agg(
        F.percentile_approx("quantity", 0.5, 1000).alias("_qmed"),
        F.percentile_approx(F.col("discount").cast("double"), 0.5, 1000).alias("_dmed"),
        F.count(F.lit(1)).alias("_n"))
    # One row per quantity before the join, so that a product on many lines is no more work than others.
    quantities = lines.groupBy("source_db", "product_id", "quantity").agg(F.count(F.lit(1)).alias("_times"))
    dev = quantities.join(med, ["source_db", "product_id"]).groupBy("source_db", "product_id").agg(
        F.percentile(F.abs(F.col("quantity") - F.col("_qmed")), 0.5, F.col("_times")).alias("_qmad"))
    stats = med.join(dev, ["source_db", "product_id"]).join(listed, ["source_db", "product_id"], "left")
    t = lines.join(stats, ["source_db", "product_id"], "left")
    qz = F.abs(F.col("quantity") - F.col("_qmed")) / F.greatest(F.col("_qmad").cast("double") * 1.4826, F.lit(1.0))
    ratio = F.try_divide(F.col("unit_price").cast("double"), F.col("list_price").cast("double"))
    pz = F.abs(F.log(ratio)) / F.lit(0.05)
    dz = F.abs(F.col("discount").cast("double") - F.col("_dmed")) / F.lit(0.05)
    score = F.greatest(qz, F.coalesce(pz, F.lit(0.0)), dz)
    reason = F.coalesce(
        F.when(outside_smallint("quantity"), F.lit("quantity_out_of_range")),
        F.when(F.col("quantity") <= 0, F.lit("nonpositive_quantity")),
        F.when(F.col("list_price").isNull(), F.lit("unknown_product")),
        F.when((ratio < 0.5) | (ratio > 1.5), F.lit("price_far_from_list")),
        F.when(score > threshold, F.lit("unusual_for_product")),
    )
    return t.select("order_id", "source_db", "product_id", "unit_price", "quantity", "discount", "extracted_at",
                    "list_price", qz.alias("quantity_score"), ratio.alias("price_ratio"), score.alias("score"),
                    reason.isNotNull().alias("flagged"), reason.alias("reason"))


__all__ = ["anomalous_order_lines", "customer_entity_resolution", "customer_segments", "forecast_daily_quantity",
           "impute_missing_category"]
