"""Run a Python function over columns in Arrow batches, one row out per row in."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows whose values are Python objects at the same time.
ROWS = 1000


def whole_text(name: str) -> Column:
    """A text column with null as the empty text."""
    return F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(""))


def add_columns(df: DataFrame, inputs: list[Column], fields: list[T.StructField],
                make: Callable[[], Callable[..., list[pa.Array]]], keep: list[str] | None = None,
                rows: int = ROWS) -> DataFrame:
    """``df`` with the columns that ``make()`` computes from ``inputs``.

    ``make`` runs once per task and returns a function from one list of values per input to one Arrow array per
    field. ``keep`` names the columns of ``df`` to return (default: all); a column with the name of a new one is
    replaced. At most ``rows`` rows are computed at once.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    source = df.select(*[F.col(f"`{c}`") for c in kept], *[c.alias(f"__{i}") for i, c in enumerate(inputs)])
    schema = T.StructType([source.schema[c] for c in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                made = compute(*(c.to_pylist() for c in part.columns[len(kept):]))
                yield pa.RecordBatch.from_arrays(part.columns[:len(kept)] + made, names=schema.names)

    return source.mapInArrow(run, schema)
