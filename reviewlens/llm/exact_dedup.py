"""Exact duplicates by naming blocks of text with integers.

A text is cut into blocks of fixed size. Equal blocks get equal integer names: the
distinct blocks of a bucket are sorted, and a block's name is its place there. Then
neighbouring names are paired and the pairs are named in the same way, which halves
the names of a text each time, until every text has one. Names stand for contents and
not for hashes of them, so two texts have the same last name if and only if they are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from reviewlens.llm.storage import keep

BLOCK_BYTES = 4096
#: Values that are sorted together in one bucket, about.
BUCKET_ROWS = 4000
#: A value on more than one in so many rows is named apart, from a broadcast table.
FREQUENT = 500


def named(table: DataFrame, value: str, rows: int) -> DataFrame:
    """Replace ``value`` with ``name``: equal integers for equal values, others for others.

    Buckets hold all rows of a value, so a value on more than ``rows / FREQUENT`` rows
    (and 1,000) would fill a task. There are fewer than ``FREQUENT`` hashes of such
    values; these values are named first, below zero, and joined by broadcast.
    """
    hashed = table.withColumn("_hash", F.xxhash64(value))
    limit = max(1000, rows // FREQUENT)
    frequent = [r[0] for r in hashed.groupBy("_hash").count().where(F.col("count") > limit).select("_hash").collect()]
    buckets = F.lit(max(1, rows // BUCKET_ROWS))
    rank = F.dense_rank().over(Window.partitionBy("_bucket").orderBy(value)).cast("long")

    def rare(part: DataFrame) -> DataFrame:
        part = part.withColumn("_bucket", F.pmod("_hash", buckets))
        return part.withColumn("name", F.shiftleft("_bucket", 31) + rank).drop(value, "_hash", "_bucket")

    if not frequent:
        return rare(hashed)
    is_frequent = F.col("_hash").isin(frequent)
    values = hashed.where(is_frequent).select(value).distinct()
    names = values.withColumn("name", -F.row_number().over(Window.orderBy(value)).cast("long"))
    common = hashed.where(is_frequent).join(F.broadcast(names), value).drop(value, "_hash")
    return rare(hashed.where(~is_frequent)).unionByName(common)


def text_blocks(text: Column) -> Column:
    """A binary text as an array of blocks; an empty text is one empty block."""
    last = F.floor(F.greatest(F.octet_length(text) - 1, F.lit(0)) / BLOCK_BYTES).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda k: F.substring(text, k * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)))


def identities(docs: DataFrame) -> DataFrame:
    """One row per distinct (``doc_id``, ``text_hash``): the ``level`` and ``name`` that stand for its text.

    ``docs`` has ``doc_id``, ``body`` (binary, not null) and ``text_hash``. Two rows have equal
    level and name exactly if their texts are equal.
    """
    key = ["doc_id", "text_hash"]
    blocks = docs.select(*key, F.posexplode(text_blocks(F.col("body"))).alias("place", "value"))
    names = keep(named(blocks, "value", blocks.count()), "block-names")
    finished, level = None, 0
    while True:
        last = names.groupBy(*key).agg(F.max("place").alias("last"), F.max_by("name", "place").alias("name"))
        whole = last.where("last = 0").select(*key, F.lit(level).alias("level"), "name")
        finished = whole if finished is None else finished.unionByName(whole)
        longer = names.join(last.where("last > 0").select(*[F.col(c).alias(f"_{c}") for c in key]),
                            F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash")), "left_semi")
        left, right = (F.max(F.when(F.col("place") % 2 == k, F.col("name"))) for k in (0, 1))
        pairs = longer.groupBy(*key, F.floor(F.col("place") / 2).cast("int").alias("place")).agg(F.struct(left.alias("left"), right.alias("right")).alias("value"))
        pairs = keep(pairs, "block-pairs")
        rows = pairs.count()
        if not rows:
            return finished
        names, level = keep(named(pairs, "value", rows), "block-names"), level + 1


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents with equal texts; the largest ``doc_id`` of a group stays.

    Takes ``doc_id`` and ``text`` and returns a row for every row: ``doc_id``, ``keep_id``,
    ``group_size`` (rows with this text), ``kept`` and ``text_sha256``. A null text counts as empty.
    A null ``doc_id`` stays only if its whole group has none. Rows that repeat an id and its text
    are copies in one group, and each is marked kept if its id is; an empty table gives no rows.
    """
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = docs.select("doc_id", body.alias("body"), F.xxhash64(body).alias("text_hash"))
    names = identities(docs)
    rows = docs.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.sha2("body", 256).alias("text_sha256"))
    rows = keep(rows.join(names, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_hash") == F.col("text_hash"))), "named-texts")
    groups = rows.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return rows.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
