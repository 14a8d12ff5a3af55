"""Comparing a Spark result with rows from DuckDB or from literals."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

TABLES = ("hospital_reviews", "feedback_export", "review_feed", "model_scores", "concern_lexicons")


def norm(v, digits: int = 9):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def rows(df, digits: int = 9) -> Counter:
    return Counter(tuple(norm(x, digits) for x in r) for r in df.collect())


def sql_rows(sql: str, tables_dir: str, digits: int = 9) -> Counter:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return Counter(tuple(norm(x, digits) for x in r) for r in con.execute(sql).fetchall())


def assert_same(spark_counter: Counter, expected: Counter) -> None:
    if spark_counter != expected:
        only_spark = list((spark_counter - expected).elements())[:5]
        only_expected = list((expected - spark_counter).elements())[:5]
        raise AssertionError(f"only in Spark: {only_spark}\nonly expected: {only_expected}")
