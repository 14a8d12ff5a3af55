"""Where jobs keep the tables they write.

Jobs write stages, models and stream output under the shared folder named by
the session's ``spark.checkpoint.dir``, which on a cluster is a distributed
file system every executor can reach. A folder is only invented when the
setting is unset and Spark runs in local mode.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

APP_FOLDER = "reviewlens"


def shared_root(spark: SparkSession) -> str:
    """The shared folder of the cluster, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="reviewlens-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark)
    spark.sparkContext.setCheckpointDir(os.path.join(root, APP_FOLDER, "checkpoints"))
    return spark.sparkContext.getCheckpointDir()


def fingerprint(*parts: object) -> str:
    """A short stable digest of the parameters a stored table depends on."""
    h = hashlib.sha1()
    for p in parts:
        h.update(repr(p).encode("utf-8"))
        h.update(b"\x00")
    return h.hexdigest()[:16]


def stage_path(spark: SparkSession, name: str, *depends_on: object) -> str:
    """A stable folder for a reusable stage, keyed by what it was derived from."""
    return f"{shared_root(spark)}/{APP_FOLDER}/stages/{name}-{fingerprint(*depends_on)}"


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for output of one run."""
    return f"{shared_root(spark)}/{APP_FOLDER}/runs/{name}-{uuid.uuid4().hex[:12]}"


def store_version(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Store a new version of a result below ``path`` and make it the current one.

    ``write`` fills the new folder that it is given. The version is listed in
    the small table ``versions`` only after that, so a write that stops
    half-way is never read, and no earlier version is touched. Returns the
    version's folder.
    """
    name = f"version-{uuid.uuid4().hex[:12]}"
    write(f"{path}/{name}")
    entry = spark.range(0, 1, 1, 1).select(F.lit(name).alias("name"), F.current_timestamp().alias("stored_at"))
    entry.write.mode("append").parquet(f"{path}/versions")
    return f"{path}/{name}"


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version below ``path``, or None if there is none."""
    try:
        versions = spark.read.schema("name string, stored_at timestamp").parquet(f"{path}/versions")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    name = versions.agg(F.max_by("name", F.struct("stored_at", "name"))).first()[0]
    return name and f"{path}/{name}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame reliably so that lost executors do not recompute it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
