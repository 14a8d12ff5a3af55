"""Tables that an operator writes between its steps.

They lie in a fresh folder below the shared one that ``spark.checkpoint.dir`` names,
so that a lost executor costs only its unfinished tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reviewlens.session import run_path


def keep(table: DataFrame, name: str) -> DataFrame:
    """Write a table and read it back."""
    spark = table.sparkSession
    path = run_path(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
