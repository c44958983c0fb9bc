"""Building, checking and publishing the whole star.

Layout under a warehouse root (any Hadoop-compatible path):

* ``builds/<build_id>/<table>``  the tables of one build; the fact table is partitioned by
  order year, the quarantine table by the step that set rows aside;
* ``builds/<build_id>/fact_years``  which build holds each order year of the fact table, so
  an incremental load rewrites only the years it touches and shares the others;
* ``_started``    one row per build: its extracts, their latest time and the sources;
* ``_steps``      one row per finished step of a build (appended after its table committed);
* ``_published``  one row per published build (appended after every check passed).

A build writes only inside its own folder, so readers, who resolve tables through the
latest ``_published`` row, keep seeing the earlier published star until the single-row
commit of the next one: all tables are published together or none. Restarting a stopped
build reuses the steps recorded in ``_steps`` and redoes the rest in overwrite mode, so
partial files of an interrupted write never survive.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import normalize_key
from starmart.operators.calendar import build_dim_time
from starmart.operators.checks import check_table
from starmart.operators.publish import StarCheckFailed, refuse_violations
from starmart.plans.dims import dim_customers_load, dim_products_load, dim_suppliers_load
from starmart.plans.facts import Star, facts_from_staged, latest_orders, product_lookup, stage_lines
from starmart.plans.report import load_report_from
from starmart.session import scratch_path
from starmart.sources.extracts import Extracts, read_source
from starmart.spec import DIM_CUSTOMERS, DIM_PRODUCTS, DIM_SUPPLIERS, DIM_TIME, FACT_ORDERS, SOURCES, SPECS

STEPS = ("dim_time", "dim_products", "dim_customers", "dim_suppliers", "fact_orders")
STAR = (DIM_TIME, DIM_PRODUCTS, DIM_CUSTOMERS, DIM_SUPPLIERS, FACT_ORDERS)


class BuildStopped(RuntimeError):
    """A build was asked to stop after a step; it can be resumed."""


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def build_path(warehouse: str, build_id: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/builds/{build_id}/{table}"


def _append_marker(spark: SparkSession, path: str, build_id: str, step: str) -> None:
    row = [(build_id, step, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    spark.createDataFrame(row, "build_id string, step string, at timestamp_ntz").coalesce(1) \
        .write.mode("append").parquet(path)


def finished_steps(spark: SparkSession, warehouse: str, build_id: str) -> set[str]:
    steps = _read_or_none(spark, f"{warehouse.rstrip('/')}/_steps")
    if steps is None:
        return set()
    return {r["step"] for r in steps.filter(F.col("build_id") == build_id).select("step").distinct().collect()}


def published_build(spark: SparkSession, warehouse: str) -> str | None:
    """The build readers see: the most recently published one."""
    pub = _read_or_none(spark, f"{warehouse.rstrip('/')}/_published")
    if pub is None:
        return None
    row = pub.orderBy(F.col("at").desc(), F.col("build_id").desc()).select("build_id").first()
    return row["build_id"] if row else None


def _start_build(spark: SparkSession, warehouse: str, inputs: str) -> str:
    """Record a new build of the given inputs and return its id."""
    build_id = uuid.uuid4().hex
    _append_marker(spark, f"{warehouse.rstrip('/')}/_started", build_id, inputs)
    return build_id


def _inputs(root: str, as_of: str | None, sources: Sequence[str]) -> str:
    return json.dumps([str(root).rstrip("/"), as_of, list(sources)])


def unfinished_build(spark: SparkSession, warehouse: str, inputs: str) -> str | None:
    """The latest build of the same inputs, if it was started after the last published build."""
    started = _read_or_none(spark, f"{warehouse.rstrip('/')}/_started")
    if started is None:
        return None
    pending = started.filter(F.col("step") == inputs)
    published = _read_or_none(spark, f"{warehouse.rstrip('/')}/_published")
    if published is not None:
        pending = pending.filter(F.col("at") > F.lit(published.agg(F.max("at")).first()[0]))
    row = pending.orderBy(F.col("at").desc()).select("build_id").first()
    return row["build_id"] if row else None


def fact_years(spark: SparkSession, warehouse: str, build_id: str) -> list[tuple[int, str]]:
    """(order year, holding build) of a build's fact table: one row per calendar year."""
    years = spark.read.parquet(build_path(warehouse, build_id, "fact_years"))
    return sorted((int(r["order_year"]), r["build_id"]) for r in years.collect())


def read_table(spark: SparkSession, warehouse: str, table: str, build_id: str | None = None,
               years: Sequence[int] | None = None) -> DataFrame:
    """A published table (or one of a given build), with the declared columns; of facts, those of ``years`` if given."""
    bid = build_id or published_build(spark, warehouse)
    if bid is None:
        raise FileNotFoundError(f"nothing published under {warehouse}")
    spec = SPECS.get(table)
    if table == "fact_orders":
        paths = [f"{build_path(warehouse, holder, table)}/order_year={year}"
                 for year, holder in fact_years(spark, warehouse, bid) if years is None or year in years]
        if not paths:
            return spark.createDataFrame([], spec.schema)
        return spark.read.schema(spec.schema).parquet(*paths).select(*spec.names)
    df = spark.read.parquet(build_path(warehouse, bid, table))
    return df.select(*spec.names) if spec is not None else df


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _run_step(spark: SparkSession, root: str, warehouse: str, build_id: str, step: str,
              sources: Sequence[str]) -> None:
    quarantine = None
    if step == "dim_time":
        table = build_dim_time(spark)
    elif step in ("dim_products", "dim_customers", "dim_suppliers"):
        loader = {"dim_products": dim_products_load, "dim_customers": dim_customers_load,
                  "dim_suppliers": dim_suppliers_load}[step]
        loaded = loader(spark, root, sources)
        table, quarantine = loaded.table, loaded.quarantine
    else:
        star = Star(*(read_table(spark, warehouse, t, build_id) for t in STEPS[:4]), quarantine=None)
        # The staged rows feed both the fact table and the quarantine: store them once.
        staged_path = build_path(warehouse, build_id, "staged_facts")
        write_table(stage_lines(spark, root, star, sources), staged_path)
        loaded = facts_from_staged(spark.read.parquet(staged_path), sources)
        table = loaded.table.withColumn("order_year", year_of_key())
        quarantine = loaded.quarantine
    if quarantine is not None:
        write_table(quarantine, f"{build_path(warehouse, build_id, 'quarantine')}/step={step}")
    write_table(table, build_path(warehouse, build_id, step), SPECS[step].partition_by)
    if step == "fact_orders":
        record_fact_years(spark, warehouse, build_id, {})
    _append_marker(spark, f"{warehouse.rstrip('/')}/_steps", build_id, step)


def year_of_key():
    return (F.col("order_date_key") / 10000).cast("int")


def record_fact_years(spark: SparkSession, warehouse: str, build_id: str, inherited: dict[int, str]) -> None:
    """Point each order year at the build holding it: the years this build wrote, else ``inherited``."""
    written = _read_or_none(spark, build_path(warehouse, build_id, "fact_orders"))
    years = dict(inherited)
    if written is not None and "order_year" in written.columns:
        years.update({int(r["order_year"]): build_id for r in written.select("order_year").distinct().collect()})
    spark.createDataFrame(sorted(years.items()), "order_year int, build_id string").coalesce(1) \
        .write.mode("overwrite").parquet(build_path(warehouse, build_id, "fact_years"))


def star_violations(spark: SparkSession, warehouse: str, build_id: str) -> DataFrame:
    """Every key, reference, not-null and width violation of a build's stored star."""
    tables = {t: read_table(spark, warehouse, t, build_id) for t in STEPS}
    out = None
    for spec in STAR:
        v = check_table(tables[spec.name], spec, tables)
        out = v if out is None else out.unionByName(v)
    return out


def _run_build(spark: SparkSession, root: str, warehouse: str, build_id: str, sources: Sequence[str],
               until: str | None) -> DataFrame:
    done = finished_steps(spark, warehouse, build_id)
    for step in STEPS:
        if step not in done:
            _run_step(spark, root, warehouse, build_id, step, sources)
        if until == step:
            raise BuildStopped(f"build {build_id} stopped after {step}")
    violations = star_violations(spark, warehouse, build_id).cache()
    n = violations.count()
    if n:
        sample = [tuple(r) for r in violations.limit(5).collect()]
        violations.unpersist()
        raise StarCheckFailed(n, sample)
    violations.unpersist()
    _append_marker(spark, f"{warehouse.rstrip('/')}/_published", build_id, "published")
    tables = {t: read_table(spark, warehouse, t, build_id) for t in STEPS}
    return load_report_from(spark, root, tables, sources)


def build_warehouse(spark: SparkSession, root: str, warehouse: str | None = None,
                    sources: Sequence[str] = SOURCES, until: str | None = None, as_of: str | None = None) -> DataFrame:
    """Rebuild the whole star from the sources, check it, publish it, return the load report.

    Earlier contents are not reused: the build starts in a new folder and, once published,
    replaces what readers see. Raises ``StarCheckFailed`` (publishing nothing) when a check
    finds a violation. ``until`` stops after the named step, leaving the build resumable;
    ``as_of`` rebuilds from the rows extracted before that time only.
    """
    warehouse = warehouse or scratch_path(spark, "warehouse")
    build_id = _start_build(spark, warehouse, _inputs(root, as_of, sources))
    return _run_build(spark, _as_of(root, as_of), warehouse, build_id, sources, until)


def _as_of(root: str, as_of: str | None) -> str:
    return root if as_of is None else Extracts(root, before=as_of)


def resume_warehouse_build(spark: SparkSession, root: str, warehouse: str | None = None,
                           sources: Sequence[str] = SOURCES, as_of: str | None = None) -> DataFrame:
    """Finish the latest unpublished build of the same inputs under ``warehouse`` (or start one), then publish.

    Finished steps are reused as stored; unfinished ones are redone from scratch, so the
    published star equals that of an uninterrupted build, surrogate keys included.
    """
    warehouse = warehouse or scratch_path(spark, "warehouse")
    inputs = _inputs(root, as_of, sources)
    build_id = unfinished_build(spark, warehouse, inputs) or _start_build(spark, warehouse, inputs)
    return _run_build(spark, _as_of(root, as_of), warehouse, build_id, sources, None)


def published_quarantine(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "quarantine")


def _touched_years(spark: SparkSession, root: str, warehouse: str, base: str, star: Star, since: str,
                   sources: Sequence[str]) -> list[int]:
    """Order years whose facts can differ since the build ``base``.

    These are the years of orders with a new line or header, a product that is now listed otherwise, or a
    new customer; of an order that moved to another day, both years.
    """
    window = Extracts(root, since=since)
    order = ["source_db", "order_id"]
    headers = read_source(spark, root, "orders", sources).select(*order, "order_date", normalize_key("customer_id").alias("customer_id"))
    earlier = Star(*(read_table(spark, warehouse, t, base) for t in STEPS[:4]), quarantine=None)
    then = product_lookup(spark, Extracts(root, before=since), earlier, sources)
    now = product_lookup(spark, root, star, sources)
    products = now.exceptAll(then).unionByName(then.exceptAll(now)).select("source_db", "product_id").distinct()
    customers = star.dim_customers.join(earlier.dim_customers, "customer_id", "left_anti").select("customer_id")
    lines = read_source(spark, root, "order_details", sources)
    changed = (read_source(spark, window, "order_details", sources).select(*order)
               .unionByName(read_source(spark, window, "orders", sources).select(*order))
               .unionByName(lines.join(products, ["source_db", "product_id"], "left_semi").select(*order))
               .unionByName(headers.join(customers, "customer_id", "left_semi").select(*order)))
    years = headers.join(changed.distinct(), order, "left_semi").select(F.year("order_date").alias("y")).distinct()
    return sorted(r["y"] for r in years.filter("y IS NOT NULL").collect())


def incremental_warehouse_load(spark: SparkSession, root: str, warehouse: str, since: str,
                               sources: Sequence[str] = SOURCES) -> DataFrame:
    """Load the rows extracted at or after ``since`` into the published warehouse.

    Dimensions take the window's latest rows as ``MERGE`` does: existing members keep their
    surrogate key and every value but the update column, new members are numbered on. The
    facts of the order years that the window touches are loaded anew from all extracts, so
    that late headers and keys repeated across windows end as in a full load; the other
    years stay where they are and the new build points at them. The build is checked and
    published like a full one.
    Returns the report of the window's source rows beside the published counts.
    """
    base = published_build(spark, warehouse)
    if base is None:
        raise FileNotFoundError(f"nothing published under {warehouse} to load into")
    build_id = uuid.uuid4().hex
    window = Extracts(root, since=since)
    loaders = {"dim_products": dim_products_load, "dim_customers": dim_customers_load,
               "dim_suppliers": dim_suppliers_load}
    write_table(read_table(spark, warehouse, "dim_time", base), build_path(warehouse, build_id, "dim_time"))
    for step, loader in loaders.items():
        loaded = loader(spark, window, sources, target=read_table(spark, warehouse, step, base))
        write_table(loaded.quarantine, f"{build_path(warehouse, build_id, 'quarantine')}/step={step}")
        write_table(loaded.table, build_path(warehouse, build_id, step))
    star = Star(*(read_table(spark, warehouse, t, build_id) for t in STEPS[:4]), quarantine=None)

    touched = _touched_years(spark, root, warehouse, base, star, since, sources)
    headers = latest_orders(spark, root, sources).filter(F.year("order_date").isin(touched))
    staged_path = build_path(warehouse, build_id, "staged_facts")
    write_table(stage_lines(spark, root, star, sources, orders=headers), staged_path)
    loaded = facts_from_staged(spark.read.parquet(staged_path), sources)
    write_table(loaded.quarantine, f"{build_path(warehouse, build_id, 'quarantine')}/step=fact_orders")
    write_table(loaded.table.withColumn("order_year", year_of_key()), build_path(warehouse, build_id, "fact_orders"),
           ("order_year",))
    inherited = {y: holder for y, holder in fact_years(spark, warehouse, base) if y not in touched}
    record_fact_years(spark, warehouse, build_id, inherited)

    tables = publish_build(spark, warehouse, build_id, touched)
    return load_report_from(spark, window, tables, sources)


def publish_build(spark: SparkSession, warehouse: str, build_id: str, years: Sequence[int]) -> dict[str, DataFrame]:
    """Check a build of which only the facts of ``years`` are new, publish it and return its tables.

    Raises ``StarCheckFailed``, publishing nothing, if a key repeats, a reference has no row or a value breaks a rule.
    """
    tables = {t: read_table(spark, warehouse, t, build_id) for t in STEPS}
    checked = {**tables, "fact_orders": read_table(spark, warehouse, "fact_orders", build_id, years)}
    refuse_violations(reduce(DataFrame.unionByName, [check_table(checked[spec.name], spec, tables) for spec in STAR]))
    _append_marker(spark, f"{warehouse.rstrip('/')}/_published", build_id, "published")
    return tables
