"""starmart: build a star-schema warehouse from several order-entry databases on Spark.

The package is organised the way the work flows:

* ``sources``   read the raw extracts with declared schemas, land them, and keep the
                latest extract of each business key.
* ``functions`` column expressions (calendar parts, key normalisation, money).
* ``operators`` reusable DataFrame operators: calendar generation, multi-source merge,
                dense surrogate keys, lookups, constraint checks and reconciliation.
* ``plans``     the order-entry star built from those operators, plus audits and
                analytics over the sources and the star.
* ``streaming`` Structured Streaming versions of the incremental loads.
"""

from starmart.spec import SOURCES

__all__ = ["SOURCES"]
