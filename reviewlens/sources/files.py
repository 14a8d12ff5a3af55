"""Reading and writing review files: CSV with a header, JSON in three layouts,
and CSV stages that survive a round trip exactly.

CSV fields may hold quoted line breaks and doubled quotes, so CSV is read with
``multiLine``; each file is then read by one task, which is why large inputs
should arrive as many files. JSON Lines splits across tasks; a single JSON
document (an array of records or an object of columns) is one task per file.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from reviewlens.config import NULL_MARKERS
from reviewlens.functions import parse as P

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("hospital_name", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("review_date", T.StringType()),
    ]
)

# Options under which Spark's CSV reader and writer agree on every string:
# quotes are doubled, white space is kept, and line breaks stay inside quotes.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _not_found(path: str, err: AnalysisException) -> FileNotFoundError:
    return FileNotFoundError(f"there is nothing to read at {path}: {err}")


def _is_missing_path(err: AnalysisException) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def read_reviews(
    spark: SparkSession,
    path: str,
    filetype: str = "csv",
    *,
    schema: T.StructType = REVIEW_SCHEMA,
    markers: Iterable[str] = NULL_MARKERS,
    json_layout: str = "records",
) -> DataFrame:
    """Read a review file into typed columns.

    ``filetype`` is ``'csv'`` or ``'json'``; anything else raises ``ValueError``
    and a missing path raises ``FileNotFoundError``. String fields equal to a
    null marker become null in CSV input, where an empty cell cannot be told
    from a missing one.
    """
    if filetype == "csv":
        return read_csv(spark, path, schema=schema, markers=markers)
    if filetype == "json":
        return read_json(spark, path, schema=schema, layout=json_layout)
    raise ValueError(f"reviews can be read from 'csv' or 'json' files, not {filetype!r}")


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    schema: T.StructType = REVIEW_SCHEMA,
    markers: Iterable[str] = NULL_MARKERS,
) -> DataFrame:
    """Read a headed CSV as strings, map null markers to null, then cast.

    Numeric columns are parsed leniently (a bad value becomes null); ``NaN``
    in a numeric column stays NaN, as the writer wrote it. Columns of the schema
    that the file lacks are absent from the result.
    """
    try:
        raw = spark.read.options(**CSV_OPTIONS).csv(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            raise _not_found(path, err) from err
        raise
    markers = list(markers)
    cols = []
    for field in schema.fields:
        if field.name not in raw.columns:
            continue
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            cols.append(P.null_markers_to_null(c, markers).alias(field.name))
        else:
            cols.append(c.try_cast(field.dataType).alias(field.name))
    extra = [F.col(f"`{c}`") for c in raw.columns if c not in schema.fieldNames()]
    return raw.select(*cols, *extra)


def read_json(
    spark: SparkSession,
    path: str,
    *,
    schema: T.StructType = REVIEW_SCHEMA,
    layout: str = "records",
) -> DataFrame:
    """Read reviews from JSON.

    ``layout``: ``'records'`` (one array of objects), ``'columns'`` (an object
    mapping each column to an object from row position to value, as pandas
    writes by default) or ``'lines'`` (one object per line).
    """
    try:
        if layout == "records":
            return spark.read.schema(schema).option("multiLine", "true").json(path)
        if layout == "lines":
            return spark.read.schema(schema).json(path)
        if layout == "columns":
            return read_json_columns(spark, path, schema)
    except AnalysisException as err:
        if _is_missing_path(err):
            raise _not_found(path, err) from err
        raise
    raise ValueError(f"unknown JSON layout {layout!r}")


def read_json_columns(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an object of columns: ``{column: {position: value}}``.

    Each column becomes a map from position to value; every map is exploded
    into ``(position, value)`` rows and rows are reassembled per file and position
    by a grouped aggregate, so the reassembly runs in parallel.
    """
    map_schema = T.StructType([T.StructField(f.name, T.MapType(T.StringType(), f.dataType)) for f in schema.fields])
    doc = spark.read.schema(map_schema).option("multiLine", "true").json(path)
    doc = doc.select("*", F.col("_metadata.file_path").alias("__file"))
    parts = []
    for f in schema.fields:
        others = [F.lit(None).cast(g.dataType).alias(g.name) for g in schema.fields if g.name != f.name]
        part = doc.select("__file", F.explode(F.col(f.name)).alias("__pos", "__v")).select(
            "__file", "__pos", F.col("__v").alias(f.name), *others
        )
        parts.append(part.select("__file", "__pos", *schema.fieldNames()))
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    rows = cells.groupBy("__file", "__pos").agg(*[F.max(F.col(n)).alias(n) for n in schema.fieldNames()])
    return rows.select(*schema.fieldNames())


def write_csv_stage(df: DataFrame, path: str) -> None:
    """Write a stage as headed CSV to a folder that does not exist yet.

    Nulls are written as empty fields and empty strings as ``""``, quotes are
    doubled and white space is kept, so :func:`read_csv_stage` returns the
    same values.
    """
    (
        df.write.options(**{k: v for k, v in CSV_OPTIONS.items() if k != "multiLine"})
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


# Quoted empty fields are read as this one-character value and turned back
# into empty strings; unquoted empty fields are nulls.
_EMPTY_SENTINEL = "\u0000"


def read_csv_stage(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stage written by :func:`write_csv_stage` with its schema.

    Spark turns any value equal to ``nullValue`` into null after unquoting,
    so quoted empty strings are read as a sentinel and mapped back to ``''``.
    Only a text consisting of the single character U+0000 cannot round-trip.
    """
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_SENTINEL)
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
    cols = [
        F.when(F.col(f"`{f.name}`") == F.lit(_EMPTY_SENTINEL), F.lit("")).otherwise(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
        for f in schema.fields
    ]
    return df.select(*cols)
