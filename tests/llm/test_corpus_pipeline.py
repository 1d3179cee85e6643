"""Stages of the corpus pipeline on small made-up rows with missing and repeated ids."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, kept string"


def prose(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60))


def test_one_row_of_each_group_is_kept_without_and_with_repeated_ids(spark):
    rows = [(None, prose(1), "a"), (None, prose(2), "b"), (None, prose(2), "b"), (5, prose(3), "c"), (5, prose(3), "c")]
    rows += [(5, prose(4), "d"), (None, prose(5), "e"), (9, prose(5), "f"), (8, prose(5), "g")]
    found = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), "")
    assert Counter(map(tuple, found.collect())) == Counter([rows[0], rows[1], rows[3], rows[5], rows[8]])


def test_leaks_are_dropped_by_text_not_by_id(spark, tmp_path):
    item = "A farmer sells twelve baskets of ripe apples to the baker and then gives four pears to the miller as a present."
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"Before. {item}", "a"), (None, prose(1), "b"), (3, item, "c"), (3, prose(2), "d"), (4, None, "e")]
    found = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert Counter(map(tuple, found.collect())) == Counter([rows[1], rows[3], rows[4]])


def test_leaks_and_groups_of_empty_tables(spark, tmp_path):
    spark.createDataFrame([(7, "An item of some words.")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    none = spark.createDataFrame([], SCHEMA)
    assert corpus_pipeline.keep_one_of_each_group(spark, none, "").count() == 0
    assert corpus_pipeline.drop_benchmark_leaks(spark, none, str(tmp_path)).count() == 0


def test_every_stage_keeps_the_columns_and_the_good_rows(spark, tmp_path):
    # Made-up prose in sentences, one document in two copies, one without an id, one without text.
    sentence = lambda seed: prose(seed).capitalize() + "."
    texts = ["\n".join(sentence(10 * k + j) for j in range(4)) for k in range(6)]
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(9, texts[0], "copy"), (None, texts[1], "copy"), (10, None, "none")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    item = "A farmer sells twelve baskets of ripe apples to the baker and then gives four pears to the miller as a present."
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert docs.columns == ["doc_id", "text", "kept"]
    assert {r.doc_id for r in docs.collect()} >= {0, *range(2, 6)}
    assert corpus_pipeline.run(spark, str(tmp_path)).where("doc_id < 6").count() >= 5
