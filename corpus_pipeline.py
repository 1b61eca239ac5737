"""Documents to training sequences, in stages that each keep what the next one needs.

A stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the last
return the columns of ``docs``.  ``run`` stores each stage's result as Parquet
in the shared work folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm import language_id, near_duplicates, packing, secret_scan, text_quality
from seatwise.llm.work_tables import marked, stored
from seatwise.session import ship_package
from seatwise.sources.tables import table_path


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is as probable as trusted text of their language."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    rejected = stored(text_quality.verdicts(docs, labels).where("not accepted").select("doc_id", "text_id", "lang"), "rejected")
    # Texts that are surely not among the rejected stay where they are.
    split = marked(docs.withColumn("_id", text_quality.text_id("text")), rejected.withColumnRenamed("text_id", "_id"), "_id", "_maybe")
    moved, out = split.where("_maybe"), rejected.toDF("_doc", "_text", "_lang")
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_id") == F.col("_text")) & F.col("lang").eqNullSafe(F.col("_lang"))
    return split.where("not _maybe").select(docs.columns).union(moved.join(out, same, "left_anti").select(docs.columns))


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters whose language is not in doubt."""
    found = language_id.identify("text", language_id.fit_languages(docs))
    return docs.withColumn("_found", found).where("_found.lang != 'und' and not _found.ambiguous").select(docs.columns)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies; of repeated rows, one.  Rows without
    doc_id stay, and so do different texts under one doc_id."""
    groups = near_duplicates.near_duplicates(docs).where("doc_id is not null")
    rows = groups.groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    doubtful = stored(rows.where("not kept or rows > 1"), "copies")
    # Most documents are no copies: they stay where they are, and only the others move.
    split = marked(docs, doubtful, "doc_id", "_maybe")
    moved = split.where("_maybe").select(docs.columns)
    single = moved.join(doubtful.select("doc_id"), "doc_id", "left_anti")
    repeated = moved.join(doubtful.where("kept").select("doc_id"), "doc_id", "left_semi") \
        .withColumn("_id", F.sha2("text", 256)).dropDuplicates(["doc_id", "_id"])
    return split.where("not _maybe").select(docs.columns).union(single.select(docs.columns)).union(repeated.select(docs.columns))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark."""
    ship_package(spark)
    found = docs.withColumn("_found", secret_scan.find_secrets("text"))
    clean = found.withColumn("text", secret_scan.redact("text", "_found"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.size("_found") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return clean.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of training sequences, with their token ids."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good_text),
    ("language", keep_known_language),
    ("near duplicates", keep_one_of_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage, from the table ``documents`` below ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
