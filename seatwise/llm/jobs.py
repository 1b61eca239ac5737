"""Corpus jobs of (spark, data_dir), each over its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm import (byte_bpe, collocations, exact_topk, importance, language_id, near_duplicates, nearest, packing, secret_scan,
                          text_quality, toxicity, url_filter, warc)
from seatwise.session import scratch_path, ship_package
from seatwise.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(root, name))


def _listed(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the fixed patterns' spans, and all spans."""
    found = _table(spark, root, "documents").select("doc_id", secret_scan.find_secrets("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = _listed(F.filter("found", lambda f: f["kind"] != "network"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(base, 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"), count("network"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again: token count and digests of both."""
    both = _table(spark, root, "documents").select("doc_id", byte_bpe.round_trip("text").alias("both")).select("doc_id", "both.*")
    listed = F.col("ids").cast("string")  # [1, 2, 3]
    spaced = F.replace(F.substring(listed, F.lit(2), F.length(listed) - 2), F.lit(", "), F.lit(" "))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(spaced, 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of documents by their four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), words=4)


def quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, the limit of its language, and the verdict."""
    judged = text_quality.judge(_table(spark, root, "documents"), _table(spark, root, "labels"))
    return judged.select("doc_id", "lang", F.pow(F.lit(2.0), "bits").alias("perplexity"),
                         F.pow(F.lit(2.0), "most_bits").alias("most_perplexity"), "accepted")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens laid out in training sequences of 4096."""
    pieces = packing.pack(_table(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to WARC archives in the shared work folder and read back."""
    path = scratch_path(spark, "warc")
    warc.write_pages(_table(spark, root, "pages"), path)
    page = lambda c: F.regexp_extract(c, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    return warc.read_archives(spark, path).where("gap_bytes is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest found, by inner product, of every twentieth vector."""
    return nearest.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def top_scores(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth vector, exactly."""
    return exact_topk.exact_top(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by URL rules and by what its aliases get."""
    return url_filter.judge_urls(_table(spark, root, "pages"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learnt from three quarters of them."""
    docs = _table(spark, root, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language_id.fit_languages(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", language_id.identify("text", model).alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest collocations of two and three words in each language."""
    return collocations.collocations(_table(spark, root, "documents"))


def resembling_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Every document's importance weight towards the benchmark texts, and the quarter drawn by it."""
    return importance.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels of two thirds of them."""
    docs = _table(spark, root, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = toxicity.fit_toxicity(docs.where(~F.col("held_out")), _table(spark, root, "labels"))
    return docs.select("doc_id", "held_out", toxicity.toxicity("text", model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
