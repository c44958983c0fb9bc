"""Company names that differ by a typing error or two."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import normalize_key, squash_name
from starmart.session import stored
from starmart.sources.extracts import read_source


def deletions(text: str) -> Column:
    """Codes of a text and of everything left of it without one or two of its characters."""
    n = F.length(text)

    def part(first: Column, last: Column) -> Column:
        """Characters ``first`` to ``last``, counted from 1."""
        return F.substring(text, first.cast("int"), F.greatest(last - first + 1, F.lit(0)).cast("int"))

    places = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    one = F.transform(places, lambda i: F.xxhash64(F.concat(part(F.lit(1), i - 1), part(i + 1, n))))
    two = F.flatten(F.transform(places, lambda i: F.transform(
        F.filter(places, lambda j: j > i), lambda j: F.xxhash64(F.concat(part(F.lit(1), i - 1), part(i + 1, j - 1), part(j + 1, n))))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), one, two))


def near_spelled(names: DataFrame, name: str) -> DataFrame:
    """(name_a, name_b, distance) for all pairs of different names at an edit distance of 1 or 2.

    Two such names become equal when each loses at most two characters. They are joined on what is left of them then, which only
    few names share, and verified; none is missed. ``names`` holds each name once.
    """
    left = stored(names.withColumn("rest", F.explode(deletions(name))).select(name, "rest"), "shortened-names")
    pairs = left.toDF("name_a", "rest").join(left.toDF("name_b", "rest"), "rest").filter("name_a < name_b").select("name_a", "name_b").distinct()
    return pairs.withColumn("distance", F.levenshtein("name_a", "name_b", 2)).filter("distance > 0")


def near_spelled_customer_names(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of company names one or two letters apart, with the number of customers that carry each.

    Case, outer spaces and repeated spaces don't count.
    """
    customers = read_source(spark, root, "customers", None).select(squash_name("company_name").alias("name"), normalize_key("customer_id").alias("customer_id"))
    carried = stored(customers.dropna(subset=["name"]).groupBy("name").agg(F.count_distinct("customer_id").alias("customers")), "company-names")
    pairs = near_spelled(carried, "name")
    for side in ("a", "b"):
        pairs = pairs.join(carried.toDF(f"name_{side}", f"customers_{side}"), f"name_{side}")
    return pairs.select("name_a", "name_b", "distance", "customers_a", "customers_b")
