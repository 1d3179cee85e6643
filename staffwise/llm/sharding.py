"""Consistent-hash sharding with virtual nodes and bounded loads.

Every shard owns many points of a hash ring. A document belongs to the first point
clockwise of its own position; when that point's shard is full, it goes on clockwise to
the next shard with room. A shard's bound is its exact share of the rows, so shard sizes
differ by one row at most, while adding a shard moves few documents besides those it takes.

Documents between two points form an arc and try the shards in the same order, so the
overflow is settled on counts per arc. The counts number points x slices, a fixed
parameter, whatever the size of the table.

Defined results for unusual rows: null ids share one ring position; repeated ids and
repeated rows are placed one by one; a null text has size 1 and the checksum of an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.session import new_output_dir

SLICES = 8


def ring(shards: int, points: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions on the ring in ascending order, and the shard that owns each."""
    spots = sorted(
        (xxhash.xxh64_intdigest(f"shard {s} point {p}") - 2**63, s) for s in range(shards) for p in range(points)
    )
    return np.array([x for x, _ in spots], dtype=np.int64), np.array([s for _, s in spots])


def settle(counts: dict[tuple[int, int], int], owners: np.ndarray, shards: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the rows of every (arc, slice) go, as (arc, slice, first rank, end rank, shard, first slot).

    In each turn the rows still without a place try the next other shard clockwise. Room
    equals the number of rows, and no row leaves a shard, so after the last turn all have one.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    clockwise = {
        arc: list(dict.fromkeys(int(owners[(arc + i) % len(owners)]) for i in range(len(owners))))
        for arc in {a for a, _ in counts}
    }
    placed = dict.fromkeys(counts, 0)
    plan = []
    for turn in range(shards):
        for arc, part in sorted(counts):
            left = counts[arc, part] - placed[arc, part]
            shard = clockwise[arc][turn] if turn < len(clockwise[arc]) else None
            if left and shard is not None and (n := min(left, room[shard] - filled[shard])):
                first = placed[arc, part]
                plan.append((arc, part, first, first + n, shard, filled[shard]))
                placed[arc, part] += n
                filled[shard] += n
    return plan


def assign_shards(spark: SparkSession, docs: DataFrame, shards: int = 8, points: int = 128) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (0 upwards without gaps in each shard) of every row."""
    positions, owners = ring(shards, points)

    @F.pandas_udf("int")
    def arc_of(spots: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for spot in spots:
            yield pd.Series(np.searchsorted(positions, spot.to_numpy()) % len(positions), dtype="int32")

    text = F.coalesce(F.col("text"), F.lit(""))
    spot = F.xxhash64("doc_id")
    path = new_output_dir(spark, "shard_keys")
    docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        spot.alias("spot"),
        arc_of(spot).alias("arc"),
        F.pmod(F.xxhash64(text), F.lit(SLICES)).cast("int").alias("part"),
    ).write.parquet(path)
    keys = spark.read.parquet(path)
    counts = {(r["arc"], r["part"]): r["count"] for r in keys.groupBy("arc", "part").count().collect()}
    plan = spark.createDataFrame(
        settle(counts, owners, shards),
        "arc int, part int, first long, end long, shard int, first_slot long",
    )
    order = Window.partitionBy("arc", "part").orderBy("spot", "doc_id", "text_crc32", "size")
    ranked = keys.withColumn("rank", F.row_number().over(order).cast("long") - 1)
    # The plan has at most shards rows for each of the points x slices counts.
    return (
        ranked.join(F.broadcast(plan), ["arc", "part"])
        .where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end")))
        .select(
            "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot")
        )
    )


def document_shards(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """All documents in shards 0 to 7 whose row counts differ by one at most."""
    return assign_shards(spark, docs, shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
