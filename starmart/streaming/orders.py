"""Streaming loads over order headers and order lines arriving in any order.

``stream_order_header_join`` joins what each micro-batch brings with all that arrived before, bounded by extract time.

``stream_fact_load`` and ``stream_daily_order_counts`` keep a result that must equal the
batch answer over everything received so far, whatever the arrival order. Lines and
headers of one order can arrive in different triggers and a later header extract can move
an order to another day, so each micro-batch (``foreachBatch``):

1. lands its rows under ``input/<kind>/batch=<id>`` (overwrite: a replayed batch rewrites
   the same folder, so nothing is counted twice);
2. finds the order years it touches: the years of the touched orders' latest header
   before and after the batch (a bounded list, at most one per calendar year);
3. recomputes the result for those years only, with the batch operators, over all landed
   rows of the orders dated in them -- every fact key and every day lies in one year, so a
   year is complete on its own;
4. writes each touched year as a new version ``out/<table>/v=<id>/order_year=<y>`` and then
   appends one manifest row per touched year: the commit. Readers take, per year, the
   latest committed version, so they never see a half-applied batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.calendar import build_dim_time
from starmart.plans.dims import dim_customers_load, dim_products_load, dim_suppliers_load
from starmart.plans.facts import Star, fact_orders_load
from starmart.session import scratch_path
from starmart.sources.extracts import latest_rows
from starmart.spec import FACT_ORDERS, SOURCE_SCHEMAS, SOURCES
from starmart.streaming.streams import source_stream

LINE_COLS = SOURCE_SCHEMAS["order_details"].names
HEADER_COLS = SOURCE_SCHEMAS["orders"].names


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def distinct_lines_of(lines: DataFrame) -> DataFrame:
    return lines.select(*LINE_COLS).repartition("source_db", "order_id").distinct()


def latest_headers_of(headers: DataFrame) -> DataFrame:
    return latest_rows(headers.select(*HEADER_COLS), ["source_db", "order_id"])


# ------------------------------------------------------------------ daily counts (batch form)


def daily_order_counts(lines: DataFrame, headers: DataFrame, lateness_days: int = 30) -> DataFrame:
    """Counted lines, quantity and late lines per source and order day.

    A line counts when its order's latest header has an order date and the line was
    extracted at most ``lateness_days`` x 24 hours after the end of that calendar day.
    """
    heads = latest_headers_of(headers).filter(F.col("order_date").isNotNull()).select(
        "source_db", "order_id", F.col("order_date").cast("date").alias("order_day"))
    joined = distinct_lines_of(lines).join(heads, ["source_db", "order_id"], "inner")
    limit = F.timestamp_add("DAY", F.lit(lateness_days + 1), F.col("order_day").cast("timestamp_ntz"))
    late = F.col("extracted_at") > limit
    per_day = joined.groupBy("source_db", "order_day").agg(
        F.count_if(~late).cast("long").alias("lines"),
        F.sum(F.when(~late, F.col("quantity"))).cast("long").alias("quantity"),
        F.count_if(late).cast("long").alias("late_lines"))
    return per_day.filter(F.col("lines") > 0)


# ------------------------------------------------------------------ year-partitioned refresh


def _order_year(col: Column) -> Column:
    return F.year(col).cast("int")


class YearRefresh:
    """``foreachBatch`` handler maintaining year-partitioned results over lines and headers.

    ``compute(lines, latest_headers)`` returns named DataFrames, each with an ``order_year``
    column, computed from the distinct lines and latest headers of the orders of the
    touched years.
    """

    def __init__(self, spark: SparkSession, work: str,
                 compute: Callable[[DataFrame, DataFrame], dict[str, DataFrame]], outputs: dict[str, list[str]]):
        self.spark, self.work, self.compute, self.outputs = spark, work.rstrip("/"), compute, outputs

    # -- landing
    def _land(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.filter(F.col("_kind") == "line").select(*LINE_COLS)
        heads = batch.filter(F.col("_kind") == "header").select(*HEADER_COLS)
        lines.write.mode("overwrite").parquet(f"{self.work}/input/lines/batch={batch_id}")
        heads.write.mode("overwrite").parquet(f"{self.work}/input/headers/batch={batch_id}")

    def _inputs(self, kind: str, up_to: int) -> DataFrame:
        cols = LINE_COLS if kind == "lines" else HEADER_COLS
        df = self.spark.read.parquet(f"{self.work}/input/{kind}")
        return df.filter(F.col("batch") <= up_to).select(*cols)

    # -- the batch
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._land(batch, batch_id)
        mine_l = self.spark.read.parquet(f"{self.work}/input/lines/batch={batch_id}")
        mine_h = self.spark.read.parquet(f"{self.work}/input/headers/batch={batch_id}")
        touched = mine_l.select("source_db", "order_id").unionByName(mine_h.select("source_db", "order_id")).distinct()
        heads_all = self._inputs("headers", batch_id)
        heads_before = self.spark.read.parquet(f"{self.work}/input/headers").filter(F.col("batch") < batch_id) \
            .select(*HEADER_COLS)
        now = latest_headers_of(heads_all)
        before = latest_headers_of(heads_before)
        years_df = (now.join(touched, ["source_db", "order_id"], "left_semi").select(_order_year(F.col("order_date")).alias("y"))
                    .unionByName(before.join(touched, ["source_db", "order_id"], "left_semi")
                                 .select(_order_year(F.col("order_date")).alias("y")))
                    .filter(F.col("y").isNotNull()).distinct())
        # At most one row per calendar year present in the data.
        years = sorted(r["y"] for r in years_df.collect())
        if not years:
            return
        heads_sel = now.filter(_order_year(F.col("order_date")).isin(years))
        lines_sel = distinct_lines_of(self._inputs("lines", batch_id)).join(
            heads_sel.select("source_db", "order_id"), ["source_db", "order_id"], "left_semi")
        for name, df in self.compute(lines_sel, heads_sel).items():
            df.filter(F.col("order_year").isin(years)).write.mode("overwrite").partitionBy("order_year").parquet(
                f"{self.work}/out/{name}/v={batch_id}")
        rows = [(batch_id, y) for y in years]
        self.spark.createDataFrame(rows, "batch_id long, order_year int").coalesce(1).write.mode("append").parquet(
            f"{self.work}/out/_manifest")

    # -- reading the committed state
    def current(self, name: str) -> DataFrame:
        cols = self.outputs[name]
        manifest = _read(self.spark, f"{self.work}/out/_manifest")
        data = _read(self.spark, f"{self.work}/out/{name}")
        if manifest is None or data is None:
            return None
        latest = manifest.groupBy("order_year").agg(F.max("batch_id").alias("v"))
        # One row per calendar year: a bounded side.
        return data.join(F.broadcast(latest), ["order_year", "v"], "inner").select(*cols)


def _lines_and_headers(spark: SparkSession, root: str, max_files: int | None) -> DataFrame:
    lines = source_stream(spark, root, "order_details", max_files).withColumn("_kind", F.lit("line"))
    heads = source_stream(spark, root, "orders", max_files).withColumn("_kind", F.lit("header"))
    return lines.unionByName(heads, allowMissingColumns=True)


def _run(spark: SparkSession, root: str, work: str, handler: Callable[[DataFrame, int], None], max_files: int | None) -> None:
    q = (_lines_and_headers(spark, root, max_files).writeStream.foreachBatch(handler)
         .option("checkpointLocation", f"{work}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


DAILY_COLUMNS = ["source_db", "order_day", "lines", "quantity", "late_lines"]


def stream_daily_order_counts(spark: SparkSession, root: str, work: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Order lines per order day and source from streams, excluding lines over 30 days late."""
    work = (work or scratch_path(spark, "daily-counts")).rstrip("/")

    def compute(lines: DataFrame, heads: DataFrame) -> dict[str, DataFrame]:
        counts = daily_order_counts(lines, heads).withColumn("order_year", _order_year(F.col("order_day")))
        return {"daily": counts}

    handler = YearRefresh(spark, work, compute, {"daily": DAILY_COLUMNS})
    _run(spark, root, work, handler, max_files)
    out = handler.current("daily")
    if out is None:
        return spark.createDataFrame([], "source_db string, order_day date, lines long, quantity long, late_lines long")
    return out


# ------------------------------------------------------------------ streaming fact load


def _reference_star(spark: SparkSession, root: str, work: str, sources: Sequence[str]) -> Star:
    """Dimensions as of the start of the stream, stored once so a restart reuses them."""
    loaders = {"dim_products": dim_products_load, "dim_customers": dim_customers_load,
               "dim_suppliers": dim_suppliers_load}
    tables = {"dim_time": build_dim_time(spark)}
    for name, loader in loaders.items():
        path = f"{work}/dims/{name}"
        stored = _read(spark, path)
        if stored is None:
            loader(spark, root, sources).table.write.mode("overwrite").parquet(path)
            stored = spark.read.parquet(path)
        tables[name] = stored
    return Star(tables["dim_time"], tables["dim_products"], tables["dim_customers"], tables["dim_suppliers"], None)


QUARANTINE_COLUMNS = ["source_db", "product_key", "customer_key", "order_date_key", "order_id", "reason"]


def stream_fact_load(spark: SparkSession, root: str, work: str | None = None, max_files: int | None = None,
                     sources: Sequence[str] = SOURCES) -> DataFrame:
    """Keep ``fact_orders`` current while headers and lines arrive as streams.

    Dimensions, products and shippers are reference data as of the start. Once every row
    has been processed the table equals the batch fact load over the same input.
    """
    work = (work or scratch_path(spark, "fact-stream")).rstrip("/")
    star = _reference_star(spark, root, work, sources)

    def compute(lines: DataFrame, heads: DataFrame) -> dict[str, DataFrame]:
        load = fact_orders_load(spark, root, star, sources, lines=lines, orders=heads)
        year = (F.col("order_date_key") / 10000).cast("int")
        quarantine = load.flagged.filter(F.col("_reason").isNotNull()).select(
            "source_db", "product_key", "customer_key", "order_date_key", "order_id", F.col("_reason").alias("reason"))
        return {"facts": load.table.withColumn("order_year", year),
                "quarantine": quarantine.withColumn("order_year", year)}

    handler = YearRefresh(spark, work, compute, {"facts": FACT_ORDERS.names, "quarantine": QUARANTINE_COLUMNS})
    _run(spark, root, work, handler, max_files)
    out = handler.current("facts")
    return out if out is not None else spark.createDataFrame([], FACT_ORDERS.schema)


# ------------------------------------------------------------------ stream-stream join


JOIN_COLUMNS = ["order_id", "source_db", "product_id", "unit_price", "quantity", "discount", "line_extracted_at",
                "customer_id", "order_date", "required_date", "ship_via", "header_extracted_at"]


class HeaderJoin:
    """``foreachBatch`` handler that writes each pair in the batch in which the later of its two rows arrives.

    Rows that arrived stay on disk and are joined again only with what is new, so nothing is held in
    memory between batches. A replayed batch rewrites its own folders.
    """

    def __init__(self, spark: SparkSession, work: str, window_days: int):
        self.spark, self.work, self.window_days = spark, work, window_days

    def _arrived(self, kind: str, batches: Column) -> DataFrame:
        columns = LINE_COLS if kind == "line" else HEADER_COLS
        rows = self.spark.read.schema(self.schema).option("basePath", f"{self.work}/arrived").parquet(f"{self.work}/arrived")
        return rows.filter((F.col("_kind") == kind) & batches).select(*columns)

    def _pairs(self, lines: DataFrame, headers: DataFrame) -> DataFrame:
        heads = headers.withColumnRenamed("extracted_at", "header_extracted_at")
        near = [F.timestamp_add("DAY", F.lit(days), F.col("line_extracted_at")) for days in (-self.window_days, self.window_days)]
        return (lines.withColumnRenamed("extracted_at", "line_extracted_at").join(heads, ["source_db", "order_id"])
                .filter(F.col("header_extracted_at").between(*near)).select(*JOIN_COLUMNS))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.schema = batch.withColumn("_batch", F.lit(0)).schema
        batch.write.mode("overwrite").partitionBy("_kind").parquet(f"{self.work}/arrived/_batch={batch_id}")
        now, before = F.col("_batch") == batch_id, F.col("_batch") < batch_id
        lines = distinct_lines_of(self._arrived("line", now))
        if batch_id:
            earlier = distinct_lines_of(self._arrived("line", before))
            pairs = self._pairs(lines.subtract(earlier), self._arrived("header", now | before)).unionByName(
                self._pairs(earlier, self._arrived("header", now)))
        else:
            pairs = self._pairs(lines, self._arrived("header", now))
        pairs.write.mode("overwrite").parquet(f"{self.work}/pairs/batch={batch_id}")


def stream_order_header_join(spark: SparkSession, root: str, work: str | None = None, window_days: int = 120,
                             max_files: int | None = None) -> DataFrame:
    """Pair each distinct order line with every header of its order extracted within
    ``window_days`` of it, both arriving as streams.

    All rows that arrived take part, so any arrival order gives the same pairs.
    """
    work = (work or scratch_path(spark, "header-join")).rstrip("/")
    _run(spark, root, work, HeaderJoin(spark, work, window_days), max_files)
    return spark.read.parquet(f"{work}/pairs").select(*JOIN_COLUMNS)
