"""From raw documents to a training mix, in five stages that each read what the one before wrote.

Toxic documents go first, then exact copies, near copies and documents that hold benchmark passages;
the last stage says how often training should read each document that is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from reviewlens.llm import decontamination, exact_dedup, jobs, mixing, near_dedup, toxicity
from reviewlens.llm.storage import keep


def with_row_ids(docs: DataFrame) -> DataFrame:
    """Add ``_row``, an id of each row's own: its ``doc_id``, or a hash of id and text if that is null or others share it.

    Such hashes are larger than common ids, so that where the smallest id stays, an unshared one does.
    """
    own = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62))
    shared = keep(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id", F.lit(True).alias("_shared")), "shared-ids")
    if shared.isEmpty():
        return docs.withColumn("_row", F.when(F.col("doc_id").isNull(), own).otherwise(F.col("doc_id").cast("long")))
    unclear = F.col("doc_id").isNull() | F.col("_shared").isNotNull()
    return docs.join(shared, "doc_id", "left").withColumn("_row", F.when(unclear, own).otherwise(F.col("doc_id").cast("long"))).drop("_shared")


def by_row(rows: DataFrame) -> DataFrame:
    """The rows with ``_row`` as their ``doc_id``."""
    return rows.drop("doc_id").withColumnRenamed("_row", "doc_id")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents whose chance of being toxic is 0.7 or more."""
    model = jobs.fit_toxicity(docs, jobs.read(spark, tables_dir, "labels"))
    return toxicity.with_toxicity(docs, model, name="_toxicity").where("_toxicity < 0.7").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text; rows that repeat an id and its text count as one."""
    kept = exact_dedup.exact_duplicates(docs).where("kept").groupBy(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_kept")).agg(F.count("*").alias("_rows"))
    rows = docs.withColumn("_sha", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    once = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_sha") == F.col("_kept")))
    return once.where("_rows = 1").unionByName(once.where("_rows > 1").dropDuplicates(["doc_id", "_sha"])).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    rows = with_row_ids(docs)
    gone = near_dedup.near_duplicates(by_row(rows)).where("not kept").select(F.col("doc_id").alias("_row"))
    # Ids are few bytes on disk, and Spark would gather them on the driver for a broadcast.
    return rows.join(gone.hint("shuffle_hash"), "_row", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    rows = with_row_ids(docs)
    leaks = decontamination.contained_items(by_row(rows), jobs.read(spark, tables_dir, "benchmark")).select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(leaks, "_row", "left_anti").select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's domain, rate and number of copies to read; every document is read at least once.

    A label on an id that several texts share teaches nothing, as it does not say which text it means.
    """
    rows = with_row_ids(docs)
    rates = mixing.mix(by_row(rows), jobs.domain_labels(by_row(rows), jobs.read(spark, tables_dir, "labels")), least=1.0)
    rates = rates.select(F.col("doc_id").alias("_row"), "domain", "rate", "copies")
    return rows.drop("domain", "rate", "copies").join(rates, "_row").select(*[c for c in docs.columns if c not in ("domain", "rate", "copies")], "domain", "rate", "copies")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix to targets", mix_to_targets),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next reads it."""
    docs = jobs.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
