"""From raw documents to training pieces: each stage works on all that the one before it kept.

Stages are written to the session's shared work folder and read again, so that a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm import line_templates, pieces, quality, simhash, templates
from staffwise.llm.bit_filters import parted
from staffwise.session import new_output_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failed lines."""
    return quality.clean(docs)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines whose template earlier documents have."""
    return line_templates.drop_recurring_lines(spark, docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every near-duplicate group: the first with the smallest id, or without one if no row has an id."""
    # Ids may be missing or repeated, so a row is known by its id and its text's digest together.
    digest = F.md5(F.coalesce("text", F.lit("")))
    key = F.concat_ws(" ", digest, F.col("doc_id").cast("string"))
    path, groups_path = new_output_dir(spark, "fingerprints"), new_output_dir(spark, "fingerprint_groups")
    marked = docs.select(F.struct("doc_id", key.alias("key")).alias("doc_id"), "text")
    simhash.fingerprints(marked).select("doc_id.*", "fingerprint").write.parquet(path)
    prints = spark.read.parquet(path)
    simhash.fingerprint_groups(spark, prints).write.parquet(groups_path)
    keys = prints.groupBy("fingerprint", "key").agg(F.first("doc_id").alias("doc_id"), F.count("*").alias("n"))
    rows = keys.join(spark.read.parquet(groups_path), "fingerprint")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key", "n")).alias("first")
    kept = rows.groupBy("group").agg(first)
    # A row that stays but is there several times is listed with those that go, and one of it is put back.
    listed = rows.join(kept, "group").where((F.col("key") != F.col("first.key")) | (F.col("n") > 1))
    listed_path = new_output_dir(spark, "near_duplicates")
    listed.select("key", (F.col("key") == F.col("first.key")).alias("stays")).write.parquet(listed_path)
    listed = spark.read.parquet(listed_path)
    left, _ = parted(docs, key, listed.select("key"))
    repeated = listed.where("stays").select("key")
    if repeated.isEmpty():
        return left
    _, copies = parted(docs, key, repeated)
    return left.unionByName(copies.dropDuplicates(["key"]).select("row.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    # Only the text decides, so its digest stands for the document, also where ids are missing or repeated.
    digest = F.md5(F.coalesce("text", F.lit("")))
    path = new_output_dir(spark, "benchmark_leaks")
    leaks = templates.benchmark_matches(docs.select(digest.alias("doc_id"), "text"), benchmark)
    leaks.select("doc_id").distinct().write.parquet(path)
    return parted(docs, digest, spark.read.parquet(path))[0]


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Ids, spans and decoded text of every document."""
    return pieces.encode_documents(docs, pieces.load_model())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_recurring_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = new_output_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
