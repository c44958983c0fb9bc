"""Structured Streaming versions of the incremental loads.

Extract files arriving under a source folder are read with ``readStream`` and their
declared schema. Progress and state live in checkpoint folders, so a restarted query
neither loses nor repeats rows; sinks are Parquet folders whose commit log makes each
micro-batch land exactly once.

* ``stream_order_line_dedupe``  streaming deduplication on the whole row (stateful);
* ``stream_line_quarantine``    deduplicated lines flagged against the product extract
                                (a stream-static join);
* ``stream_customer_upsert``    ``foreachBatch`` upsert of the customer dimension: per batch
                                the latest-extract state is merged and written as a new
                                version named by the batch id, so a replayed batch rewrites
                                the same version; surrogate keys, once given, are kept.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import normalize_key, outside_smallint
from starmart.operators.keys import assign_keys, max_key
from starmart.operators.merge import FIRST_RANK, merge_sources, rank_sources
from starmart.operators.quarantine import passed
from starmart.plans.dims import _CUSTOMER_VALUES, _conform, stage_customers
from starmart.session import scratch_path
from starmart.sources.extracts import latest_rows, read_source
from starmart.spec import DIM_CUSTOMERS, SOURCE_SCHEMAS, SOURCES


def source_stream(spark: SparkSession, root: str, table: str, max_files: int | None = None) -> DataFrame:
    """A stream of the extract files of one table (the table's file or folder, and any
    later files named like it)."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{root.rstrip('/')}/src_{table}.parq*")


def _run(query_df: DataFrame, sink: str, checkpoint: str) -> None:
    q = (query_df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start(sink))
    q.awaitTermination()


def stream_order_line_dedupe(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Every distinct order line exactly once, replayed copies dropped, across restarts."""
    work = (work or scratch_path(spark, "line-dedupe")).rstrip("/")
    lines = source_stream(spark, root, "order_details").dropDuplicates()
    _run(lines, f"{work}/lines", f"{work}/_checkpoint")
    return spark.read.schema(SOURCE_SCHEMAS["order_details"]).parquet(f"{work}/lines")


def stream_line_quarantine(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Distinct incoming lines whose quantity cannot be stored or whose product is unknown."""
    work = (work or scratch_path(spark, "line-quarantine")).rstrip("/")
    known = read_source(spark, root, "products", None).select(
        "source_db", "product_id", F.lit(True).alias("_known")).distinct()
    lines = source_stream(spark, root, "order_details").dropDuplicates()
    flagged = lines.join(known, ["source_db", "product_id"], "left").withColumn("reason", F.coalesce(
        F.when(outside_smallint("quantity"), F.lit("quantity_out_of_range")),
        F.when(F.col("_known").isNull(), F.lit("unknown_product"))))
    out = flagged.filter(F.col("reason").isNotNull()).select(*SOURCE_SCHEMAS["order_details"].names, "reason")
    _run(out, f"{work}/quarantine", f"{work}/_checkpoint")
    return spark.read.parquet(f"{work}/quarantine").select(*SOURCE_SCHEMAS["order_details"].names, "reason")


class _CustomerUpsert:
    """foreachBatch handler keeping the latest-extract state and the keyed dimension."""

    def __init__(self, spark: SparkSession, work: str, sources=SOURCES):
        self.spark, self.work, self.sources = spark, work, sources

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            return None

    def committed(self, before: int | None = None) -> int | None:
        commits = self._read(f"{self.work}/_commits")
        if commits is None:
            return None
        if before is not None:
            commits = commits.filter(F.col("batch_id") < before)
        row = commits.agg(F.max("batch_id").alias("b")).first()
        return None if row is None or row["b"] is None else int(row["b"])

    def batches(self, before: int) -> list[int]:
        """The finished batches before ``before``, ascending."""
        commits = self._read(f"{self.work}/_commits")
        if commits is None:
            return []
        return sorted(r["batch_id"] for r in commits.filter(F.col("batch_id") < before).distinct().collect())

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        prev = self.committed(before=batch_id)
        rows = batch.filter(F.col("source_db").isin(list(self.sources))).withColumn(
            "customer_id", normalize_key("customer_id"))
        if prev is not None:
            rows = self.spark.read.parquet(f"{self.work}/state/v={prev}").unionByName(rows)
        state = latest_rows(rows, ["source_db", "customer_id"])
        state_path = f"{self.work}/state/v={batch_id}"
        state.write.mode("overwrite").parquet(state_path)
        state = self.spark.read.parquet(state_path)

        good = rank_sources(passed(stage_customers(self.spark, "", self.sources, df=state)), self.sources)
        merged = merge_sources(good.select("customer_id", "_source_rank", *_CUSTOMER_VALUES), ["customer_id"],
                               ["company_name"])
        # Keys are only ever added: a customer set aside for a while finds its own again.
        earlier = self.spark.read.schema("customer_id string, customer_key long")
        given = [f"{self.work}/keys/v={b}" for b in self.batches(before=batch_id)]
        old = earlier.parquet(*given) if given else self.spark.createDataFrame([], "customer_id string, customer_key long")
        fresh = merged.select("customer_id", FIRST_RANK).join(old, "customer_id", "left_anti")
        new = assign_keys(fresh, "customer_key", [FIRST_RANK, "customer_id"], start=max_key(old, "customer_key"))
        new_path = f"{self.work}/keys/v={batch_id}"
        new.select("customer_id", "customer_key").write.mode("overwrite").parquet(new_path)
        dim = merged.join(earlier.parquet(*given, new_path), "customer_id")
        _conform(dim.drop(FIRST_RANK), DIM_CUSTOMERS).write.mode("overwrite").parquet(f"{self.work}/dim/v={batch_id}")
        self.spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(f"{self.work}/_commits")

    def current(self) -> DataFrame:
        last = self.committed()
        if last is None:
            return self.spark.createDataFrame([], DIM_CUSTOMERS.schema)
        return self.spark.read.parquet(f"{self.work}/dim/v={last}").select(*DIM_CUSTOMERS.names)


def stream_customer_upsert(spark: SparkSession, root: str, work: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Maintain the customer dimension from a stream of customer extract rows."""
    work = (work or scratch_path(spark, "customer-upsert")).rstrip("/")
    handler = _CustomerUpsert(spark, work)
    q = (source_stream(spark, root, "customers", max_files).writeStream.foreachBatch(handler)
         .option("checkpointLocation", f"{work}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return handler.current()
