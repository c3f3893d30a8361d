"""Reading the raw tables.

``read_table_safe`` turns a missing or unreadable file into a warning and an
empty table.  ``load_tables`` reads every table of one root with its declared
schema, so no schema inference runs over the data and Catalyst can prune
columns and push filters into each Parquet scan.
"""

from __future__ import annotations

import warnings
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from mergelens.functions.columns import parse_instant
from mergelens.sources.schemas import TABLES, TableSpec, spec_for


class MissingTableError(RuntimeError):
    """A table the job cannot do without is missing or unreadable."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{spec_for(name).file}.parquet"


def empty_frame(spark: SparkSession, schema: StructType | None = None) -> DataFrame:
    return spark.createDataFrame([], schema or StructType([]))


def read_table_safe(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read one Parquet table; a missing or unreadable file gives an empty one.

    The file footer is probed first (a metadata read), so a missing path, a
    file that cannot be opened or a schema that cannot be read all end in a
    warning that names the file and an empty table with no columns.  Errors
    raised later while reading rows of a readable file are not hidden.
    """
    try:
        stored = spark.read.parquet(path)
        stored.schema  # forces the footer to be read
    except (AnalysisException, Py4JJavaError) as err:
        first_line = str(err).strip().splitlines()[0] if str(err).strip() else type(err).__name__
        warnings.warn(f"could not read table {path}: {first_line}", stacklevel=2)
        return empty_frame(spark)
    if schema is None:
        return stored
    return spark.read.schema(schema).parquet(path)


def parse_dates(df: DataFrame, columns) -> DataFrame:
    """Parse each listed text column that exists into a UTC timestamp.

    Columns already stored as timestamps are left alone; malformed text
    becomes NULL without failing the job.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    out = df
    for c in columns:
        if c in types and isinstance(types[c], StringType):
            out = out.withColumn(c, parse_instant(F.col(c)))
    return out


def as_declared(stored: DataFrame, schema: StructType) -> StructType:
    """The stored columns, with the declared type where there is one."""
    declared = {f.name: f for f in schema.fields}
    return StructType([declared.get(f.name, f) for f in stored.schema.fields])


def read_table(spark: SparkSession, root: str, name: str, parse: bool = True, as_stored: bool = False) -> DataFrame:
    """One table under ``root`` with its declared column types.

    Absent columns are null and undeclared ones left out, so that jobs find
    what they need.  With ``as_stored``, and always for ``repository``, whose
    columns have several names, the table has the columns that the file has.

    A missing optional table is replaced by an empty table of the declared
    schema; a missing ``pull_request``, ``author`` or ``repository`` raises.
    """
    spec = spec_for(name)
    path = table_path(root, name)
    df = read_table_safe(spark, path)
    if df.columns:
        whole = as_stored or name == "repo"
        df = spark.read.schema(as_declared(df, spec.schema) if whole else spec.schema).parquet(path)
    else:
        if spec.required:
            raise MissingTableError(f"required table {spec.file} is missing or unreadable at {path}")
        df = empty_frame(spark, spec.schema)
    return parse_dates(df, spec.date_columns) if parse else df


def load_tables(spark: SparkSession, root: str, names=None, parse: bool = True,
                register_views: bool = False, as_stored: bool = False) -> dict[str, DataFrame]:
    """Load tables by key (``pr``, ``user``, ``repo``, ...).

    Required tables are checked first so the job fails early, by name.
    With ``register_views`` every table is also registered as a temporary
    view under its key and under its file name for SQL users.
    """
    keys = list(names) if names is not None else list(TABLES)
    missing = [TABLES[k].file for k in keys if TABLES[k].required
               and not read_table_safe(spark, table_path(root, k)).columns]
    if missing:
        raise MissingTableError(f"required tables missing or unreadable under {root}: {', '.join(missing)}")
    tables = {k: read_table(spark, root, k, parse=parse, as_stored=as_stored) for k in keys}
    if register_views:
        for k, df in tables.items():
            df.createOrReplaceTempView(k)
            df.createOrReplaceTempView(TABLES[k].file)
    return tables


def _bad_dates(df: DataFrame, spec: TableSpec):
    """Count non-NULL date text that does not parse, over all date columns."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    terms = [
        (F.col(c).isNotNull() & parse_instant(F.col(c)).isNull()).cast("long")
        for c in spec.date_columns
        if c in types and isinstance(types[c], StringType)
    ]
    if not terms:
        return F.lit(0).cast("long")
    return F.coalesce(F.sum(reduce(lambda a, b: a + b, terms)), F.lit(0)).cast("long")


def load_pr_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Load the twelve raw tables and report their sizes.

    One row per table: ``table_name``, ``row_count`` (repeats included),
    ``column_count`` (columns as stored) and ``bad_dates`` (non-NULL date
    values that did not parse).  Tables are registered as views under their
    keys and file names.
    """
    raw = load_tables(spark, root, parse=False, as_stored=True)
    rows = []
    for key, df in raw.items():
        spec = TABLES[key]
        rows.append(
            df.agg(F.count(F.lit(1)).alias("row_count"), _bad_dates(df, spec).alias("bad_dates"))
            .select(F.lit(spec.file).alias("table_name"), "row_count",
                    F.lit(len(df.columns)).cast("int").alias("column_count"), "bad_dates"))
        parsed = parse_dates(df, spec.date_columns)
        parsed.createOrReplaceTempView(key)
        parsed.createOrReplaceTempView(spec.file)
    return reduce(DataFrame.unionByName, rows)
