"""Corpus jobs of ``(spark, tables_dir)`` over the tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reviewlens.llm import decontamination, exact_dedup, html_text, language_id, mixing, near_dedup, ngram_lm, quality, repeated_passages, toxicity, warc, whitening
from reviewlens.llm.batches import sample_per_label


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def held_out(parts: int, part: int, key: str = "doc_id") -> Column:
    """Whether a document is left out of training: one in ``parts``, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """Texts of about ``per_label`` documents of each label; the labels are drawn first, so texts are not shuffled."""
    drawn = sample_per_label(labels.select("doc_id", label), label, per_label)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 6000) -> toxicity.ToxicityModel:
    learn = labels.where(~held_out(3, 1))
    return toxicity.fit(labelled_texts(docs, learn, "toxic", per_label), "toxic", per_label)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is toxic; those held out taught the model nothing."""
    docs = read(spark, tables_dir, "documents")
    model = fit_toxicity(docs, read(spark, tables_dir, "labels"))
    scored = toxicity.with_toxicity(docs, model, ["doc_id"])
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def group_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with equal texts, and the one of each group that stays."""
    return exact_dedup.exact_duplicates(read(spark, tables_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of each item found."""
    return decontamination.contained_items(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share at least 85% of their three-word shingles, directly or through others."""
    return near_dedup.near_duplicates(read(spark, tables_dir, "documents"), size=3, percent=85)


def domain_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The language of each document that is labelled as good, as its domain."""
    good = labels.where("quality = 1").select("doc_id")
    return docs.select("doc_id", F.col("lang").alias("domain")).join(good, "doc_id", "left_semi")


def mix_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often training should read each document for a more even mix of languages."""
    docs = read(spark, tables_dir, "documents")
    return mixing.mix(docs, domain_labels(docs, read(spark, tables_dir, "labels")), least=1.0)


def identify_languages(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The language of each document; those held out taught the model nothing."""
    docs = read(spark, tables_dir, "documents")
    learn = docs.where(~held_out(3, 1)).select("doc_id", "text", "lang")
    model = language_id.fit(learn, language_id.vocabulary(vocabulary))
    found = language_id.with_language(docs, model, ["doc_id"])
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")


def score_quality(spark: SparkSession, tables_dir: str, per_label: int = 5000) -> DataFrame:
    """The chance that each document is of good quality; those held out taught the model nothing."""
    docs = read(spark, tables_dir, "documents")
    learn = read(spark, tables_dir, "labels").where(~held_out(4, 2))
    model = quality.fit(labelled_texts(docs, learn, "quality", per_label), "quality", per_label)
    scored = quality.with_quality(docs, model, ["doc_id"])
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, look all of them up in the capture index, and read their records back."""
    captures, directory = warc.archive(read(spark, tables_dir, "pages"))
    found = warc.find_captures(captures.select("url_key"), directory)
    return warc.read_records(found).drop("payload")


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page without the site around it."""
    pages = read(spark, tables_dir, "pages")
    return html_text.with_main_text(pages, html_text.fit(pages), ["page_id", "url"])


def score_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of each document under a language model of those not held out."""
    docs = read(spark, tables_dir, "documents")
    scored = ngram_lm.with_scores(docs, ngram_lm.fit(docs.where(~held_out(7, 2))), ["doc_id"])
    return scored.withColumn("held_out", held_out(7, 2)).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 32 whitened coordinates of every embedding."""
    return whitening.whiten(read(spark, tables_dir, "embeddings"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes or more that occur again."""
    cut = repeated_passages.remove_repeated_passages(read(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
