"""Write small hand-made extract tables with the declared schemas."""

from __future__ import annotations

import datetime as dt
import decimal
import os

from starmart.spec import SOURCE_SCHEMAS


def write_sources(spark, root: str, tables: dict[str, list[dict]]) -> str:
    """Write ``src_<table>.parquet`` for every declared table; missing tables are empty."""
    os.makedirs(root, exist_ok=True)
    for table, schema in SOURCE_SCHEMAS.items():
        rows = [tuple(_val(r.get(f.name)) for f in schema.fields) for r in tables.get(table, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(root, f"src_{table}.parquet"))
    return root


def _val(v):
    if isinstance(v, float):
        return v
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def d(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def money(x) -> decimal.Decimal:
    return decimal.Decimal(str(x)).quantize(decimal.Decimal("0.0001"))


EXTRACT = d("2025-01-02 00:00:00")


def small_star_sources() -> dict[str, list[dict]]:
    """Two tiny order-entry sources that exercise every merge branch (made up for the tests)."""
    cats = []
    for db in ("oltp1", "oltp2"):
        cats += [{"category_id": 1, "source_db": db, "category_name": "Pantry" if db == "oltp1" else "Organic"},
                 {"category_id": 2, "source_db": db, "category_name": "Organic"}]
    def prod(pid, db, name, price, cat, sup):
        return {"product_id": pid, "source_db": db, "product_name": name, "supplier_id": sup, "category_id": cat,
                "unit_price": money(price), "units_in_stock": 5, "units_on_order": 1, "reorder_level": 0,
                "discontinued": False, "extracted_at": EXTRACT}
    products = [prod(1, "oltp1", "Tea", 10, 1, 1), prod(2, "oltp1", "Rice", 5, 1, 1), prod(4, "oltp1", "Salt", 1, None, 1),
                prod(2, "oltp2", "Brown rice", 6, 2, 2), prod(3, "oltp2", "Oil", 8, 2, 2)]
    customers = [{"customer_id": "C0001", "source_db": "oltp1", "company_name": "Alpha", "extracted_at": EXTRACT},
                 {"customer_id": "c0001 ", "source_db": "oltp2", "company_name": "Alpha Ltd", "extracted_at": EXTRACT}]
    suppliers = [{"supplier_id": s, "source_db": db, "company_name": f"Supplier {s}", "extracted_at": EXTRACT}
                 for s in (1, 2) for db in ("oltp1", "oltp2")]
    shippers = [{"shipper_id": 1, "source_db": db, "company_name": "Swift", "phone": "555-0100"} for db in ("oltp1", "oltp2")]
    def order(oid, db, cust, od, rd):
        return {"order_id": oid, "source_db": db, "customer_id": cust, "order_date": od, "required_date": rd,
                "shipped_date": None, "ship_via": 1, "extracted_at": EXTRACT}
    orders = [order(10, "oltp1", "C0001", d("1996-07-04"), d("1996-08-01")),
              order(11, "oltp1", "C0001", d("1996-07-05 09:30"), d("1996-08-02")),
              order(12, "oltp1", "C0001", d("1996-07-06"), None),
              order(13, "oltp1", "C0001", d("1996-07-08"), d("1996-08-05")),
              order(20, "oltp2", "c0001", d("1996-07-04"), d("1996-08-15"))]
    def line(oid, db, pid, price, qty, disc):
        return {"order_id": oid, "source_db": db, "product_id": pid, "unit_price": money(price), "quantity": qty,
                "discount": disc, "extracted_at": EXTRACT}
    lines = [line(10, "oltp1", 2, 5, 4, 0.25), line(11, "oltp1", 1, 10, 1, 0.0), line(12, "oltp1", 1, 10, 1, 0.0),
             line(13, "oltp1", 4, 1, 1, 0.0), line(20, "oltp2", 2, 6, 9, 0.0), line(20, "oltp2", 3, 8, 2, 0.0)]
    return {"categories": cats, "products": products, "customers": customers, "suppliers": suppliers,
            "shippers": shippers, "orders": orders, "order_details": lines}
