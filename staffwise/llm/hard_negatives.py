"""Hard negatives for contrastive training: rows of another label that are nearly as close as a positive.

A row's components are whole numbers. To score many rows against an anchor, the same
component of several rows is moved above zero and put into separate fields of one wide
number; one multiplication by the anchor's component then serves all of them, and the sum
over the components holds every exact inner product in its field. Wide numbers of up to 53
bits are held in doubles, which add and multiply them exactly and fast; components too
large for that use Python's unbounded integers.

All rows are compared with all anchors in blocks: each task gets one block of anchors and
one of rows, and returns a few rows per anchor. A first turn finds the positives, a second
one the negatives, since what counts as hard depends on the positive's score.

Defined results for unusual rows: a row without an id, a label or a vector, or with a
missing or non-finite component takes no part; missing components at a vector's end count
as zero; repeated rows are separate rows, but none with the anchor's own id is its
positive or negative; of rows that share an anchor's id, the first by label and components
is the anchor. A score beyond 64 bits stops the job.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffwise.session import new_output_dir

# Bits of a whole number that a double holds exactly.
EXACT_BITS = 53
WIDE_FIELDS = 8
# Scores that are held at once.
PIECE = 1 << 22


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, label and the components as whole numbers, floor(scale * x), of rows that take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
    )


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of equal width."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of all anchors with all rows, both of whole numbers."""
    if not anchors.size or not rows.size:
        return np.zeros((len(anchors), len(rows)), np.int64)
    low_a, low_r = int(anchors.min()), int(rows.min())
    most = anchors.shape[1] * (int(anchors.max()) - low_a) * (int(rows.max()) - low_r)
    bits = max(1, most.bit_length())
    fields = EXACT_BITS // bits
    if not fields:
        fields, to_whole = WIDE_FIELDS, np.vectorize(int, otypes=[object])
        anchors, rows = to_whole(anchors), to_whole(rows)
    above_a, above_r = anchors - low_a, rows - low_r
    count = -(-len(rows) // fields)
    wide = np.zeros((count, rows.shape[1]), rows.dtype)
    for field in range(fields):
        part = above_r[field * count : (field + 1) * count]
        wide[: len(part)] += part * (1 << bits * field)
    sums = above_a @ wide.T
    whole = sums.astype(np.int64) if sums.dtype != object else sums
    apart = np.concatenate([(whole >> bits * field) & ((1 << bits) - 1) for field in range(fields)], axis=1)[:, : len(rows)]
    # Take back what moving the components above zero has added.
    sum_a, sum_r = above_a.sum(axis=1), above_r.sum(axis=1)
    if apart.dtype != object:
        sum_a, sum_r = sum_a.astype(np.int64), sum_r.astype(np.int64)
    return (apart + sum_a[:, None] * low_r + sum_r[None, :] * low_a + anchors.shape[1] * low_a * low_r).astype(np.int64)


def highest(scores: np.ndarray, fits: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Line and column of the ``count`` highest fitting scores of every line; of equal ones the first come first."""
    none = np.iinfo(np.int64).min
    left = np.where(fits, scores, none)
    lines, found = np.arange(len(scores)), []
    for _ in range(min(count, scores.shape[1])):
        column = left.argmax(axis=1)
        real = left[lines, column] > none
        found.append((lines[real], column[real]))
        left[lines, column] = none
    return tuple(np.concatenate(part) for part in zip(*found, strict=True)) if found else (lines[:0], lines[:0])


def block_pairs(anchors: DataFrame, rows: DataFrame, anchor_blocks: int, row_blocks: int) -> tuple:
    """Both tables dealt into blocks, so that every block of anchors meets every block of rows once."""

    def numbered(column: str, count: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    key = ["anchor_block", "row_block"]
    return (
        anchors.select("*", numbered("anchor_id", anchor_blocks).alias("anchor_block"), every(row_blocks).alias("row_block")).groupBy(*key),
        rows.select("*", numbered("vec_id", row_blocks).alias("row_block"), every(anchor_blocks).alias("anchor_block")).groupBy(*key),
    )


def score_pieces(anchors: pa.Table, rows: pa.Table):
    """For a few anchors at a time: their places, and their scores and those rows with another id."""
    width = max((len(v) for t in (anchors, rows) for v in t["vector"]), default=0)
    ids, vectors = rows["vec_id"].to_numpy(), matrix(rows["vector"], width)
    own, wanted = anchors["anchor_id"].to_numpy(), matrix(anchors["vector"], width)
    step = max(1, PIECE // max(1, len(rows)))
    for start in range(0, len(anchors), step):
        piece = slice(start, start + step)
        yield piece, packed_scores(wanted[piece], vectors), own[piece, None] != ids


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    anchor_rows: int = 4096,
    block_rows: int = 16384,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    rows has vec_id, label and vector (see ``whole_vectors``). An anchor's positives are its
    ``positives`` highest-scoring other rows of the same label. Each gets the ``negatives``
    highest-scoring rows of other labels whose score is between the two percentages of its
    own. Equal scores are ranked by vec_id.
    """
    spark = rows.sparkSession
    first = F.min(F.struct("label", "vector")).alias("first")
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(first).select(F.col("vec_id").alias("anchor_id"), "first.*")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if(is_anchor)).first()
    # Small tables still make a block for every core.
    row_blocks = max(-(-n_rows // block_rows), spark.sparkContext.defaultParallelism)
    anchor_blocks = max(1, -(-n_anchors // anchor_rows))

    def near(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows, out = rows.sort_by("vec_id"), []
        ids, labels, own = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), anchors["label"].to_numpy()
        for piece, scores, others in score_pieces(anchors, rows):
            line, column = highest(scores, others & (own[piece, None] == labels), positives)
            out.append(pa.table({"anchor_id": anchors["anchor_id"].to_numpy()[piece][line], "positive_id": ids[column], "positive_score": scores[line, column]}))
        return pa.concat_tables(out) if out else NEAR.empty_table()

    def hard(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows, out = rows.sort_by("vec_id"), []
        ids, labels, own = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), anchors["label"].to_numpy()
        # Bounds for every place; where an anchor has fewer positives, nothing is between them.
        goals = [goal + [None] * (positives - len(goal)) for goal in anchors["goals"].to_pylist()]
        least = np.array([[1 if g is None else -(-least_percent * g // 100) for g in goal] for goal in goals])
        most = np.array([[0 if g is None else most_percent * g // 100 for g in goal] for goal in goals])
        for piece, scores, others in score_pieces(anchors, rows):
            strange = others & (own[piece, None] != labels)
            for place in range(positives):
                fits = strange & (least[piece, place, None] <= scores) & (scores <= most[piece, place, None])
                line, column = highest(scores, fits, negatives)
                out.append(
                    pa.table(
                        {
                            "anchor_id": anchors["anchor_id"].to_numpy()[piece][line],
                            "place": np.full(len(line), place, np.int32),
                            "negative_id": ids[column],
                            "negative_score": scores[line, column],
                        }
                    )
                )
        return pa.concat_tables(out) if out else HARD.empty_table()

    left, right = block_pairs(anchors, rows, anchor_blocks, row_blocks)
    found = left.cogroup(right).applyInArrow(near, "anchor_id long, positive_id long, positive_score long")
    order = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    path = new_output_dir(spark, "positives")
    found.withColumn("place", order - 1).where(F.col("place") < positives).write.parquet(path)
    chosen = spark.read.parquet(path)
    pairs = chosen.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("pairs"))
    asking = anchors.join(pairs, "anchor_id")

    left, right = block_pairs(asking.select("anchor_id", "label", "vector", F.col("pairs.positive_score").alias("goals")), rows, anchor_blocks, row_blocks)
    found = left.cogroup(right).applyInArrow(hard, "anchor_id long, place int, negative_id long, negative_score long")
    order = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id"))
    return (
        found.withColumn("rank", order)
        .where(F.col("rank") <= negatives)
        .join(chosen, ["anchor_id", "place"])
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )


NEAR = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64())])
HARD = pa.schema([("anchor_id", pa.int64()), ("place", pa.int32()), ("negative_id", pa.int64()), ("negative_score", pa.int64())])
