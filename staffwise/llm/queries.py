"""Each job of this package over the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffwise.llm import (
    context_tree,
    lexical_search,
    line_templates,
    main_text,
    passages,
    pieces,
    quality,
    sharding,
    simhash,
    templates,
    toxicity,
    windows,
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures of every document and whether line-first cleaning keeps it."""
    return quality.document_quality(read(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents spread over eight shards by a consistent-hash ring with bounded loads."""
    return sharding.document_shards(spark, read(spark, folder, "documents"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document by SimHash."""
    return simhash.document_groups(spark, read(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as checksums."""
    return pieces.document_pieces(read(spark, folder, "documents"), pieces.load_model())


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Byte passages removed from each document because an earlier one has them."""
    return passages.document_passages(read(spark, folder, "documents"))


def document_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Word windows removed from each document because an earlier one has them."""
    return windows.document_windows(read(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other numbers, names or units."""
    return templates.benchmark_matches(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document by compression distance."""
    return toxicity.document_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document by a context tree learned from the corpus."""
    return context_tree.document_scores(read(spark, folder, "documents"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_templates.document_lines(spark, read(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without what stands around it."""
    return main_text.page_texts(read(spark, folder, "pages"))


def item_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best, by its terms."""
    return lexical_search.search(spark, read(spark, folder, "documents"), read(spark, folder, "benchmark"))
