"""Running NumPy code over the Arrow batches that Spark hands to a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def with_results(rows: DataFrame, inputs: Sequence[str], results: T.StructType,
                 compute: Callable[..., Sequence], keep: Sequence[str] | None = None) -> DataFrame:
    """Append to ``rows`` the columns that ``compute`` derives from the ``inputs`` columns.

    ``compute`` takes one Python list per input column and returns one sequence per field of
    ``results``. ``keep`` names the columns to carry along (default all); a carried column with
    the name of a result, in any case, gives way to the result.
    """
    taken = {name.lower() for name in results.names}
    kept = [c for c in (rows.columns if keep is None else keep) if c.lower() not in taken]
    extra = [c for c in inputs if c not in kept]
    schema = T.StructType([rows.schema[c] for c in kept] + results.fields)
    arrow = to_arrow_schema(results)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = compute(*(batch.column(batch.schema.get_field_index(c)).to_pylist() for c in inputs))
            made = [pa.array(values, type=field.type) for values, field in zip(columns, arrow, strict=True)]
            carried = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays(carried + made, names=kept + results.names)

    return rows.select(*kept, *extra).mapInArrow(run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``keys`` so that no key's rows are spread over two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changes = np.zeros(batch.num_rows, dtype=bool)
        for key in keys:
            values = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
            changes[1:] |= values[1:] != values[:-1]
            if held:
                last = held[-1].column(held[-1].schema.get_field_index(key))
                changes[0] |= values[0] != last[len(last) - 1].as_py()
        starts = np.flatnonzero(changes)
        if len(starts):
            cut = int(starts[-1])
            ready = held + ([batch.slice(0, cut)] if cut else [])
            if ready:
                yield pa.Table.from_batches(ready)
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
