"""Reference SQL (DuckDB dialect) stating what each query returns, one file per query.

The SQL reads the raw extracts registered as views under their table names. Files whose
first line is ``-- include: star`` run over the star: the calendar, the three dimension
queries and the staged and merged facts are prepended as common table expressions
(``dim_time``, ``dim_products``, ``dim_customers``, ``dim_suppliers``, ``staged``,
``flagged``, ``fact_orders`` and helpers). Tests run each file beside the Spark query and
compare the results as multisets.
"""

from __future__ import annotations

from importlib import resources

_STAR_MARK = "-- include: star"


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def star_ctes() -> str:
    parts = [
        f"dim_time AS ({_read('_dim_time')})",
        f"dim_products AS ({_read('load_dim_products')})",
        f"dim_customers AS ({_read('load_dim_customers')})",
        f"dim_suppliers AS ({_read('load_dim_suppliers')})",
        _read("_facts"),
    ]
    return ",\n".join(parts)


def reference_sql(name: str) -> str:
    text = _read(name)
    if text.startswith(_STAR_MARK):
        body = text[len(_STAR_MARK):].lstrip("\n")
        lines = [ln for ln in body.splitlines() if not ln.startswith("--")]
        body = "\n".join(lines).lstrip()
        sep = "\n" if body.startswith(",") else "\n"
        return f"WITH {star_ctes()}{sep}{body}"
    return text


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
