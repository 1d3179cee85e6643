"""Removal of lines whose template recurs across documents, by a log-template tree.

A line goes down a tree of fixed depth: first by its number of tokens, then by its leading
tokens, where every token with a digit counts as a variable field. In a leaf, a token is
a fixed part of its place if enough documents have it there, and a variable field
otherwise. A line joins the most common template of its leaf that has the same fixed parts
in enough of its places, so edited copies of a frequent line share its template. Where a
template is found in enough documents, its lines are dropped from all but the first. Long lines hardly recur by
chance: exact copies of them are dropped from the second document on.

Lines are told apart by a 64-bit hash and generalised by 16-bit codes of their tokens, and
only lines of leaves that enough documents reach are. Texts move once, and only those that
lose lines. Documents are counted as distinct ones, for which a few of each line's are enough,
so that a template which a third of all documents share is no heavier than others.

Defined results for unusual rows: null and empty texts have no lines to drop; blank lines
stay; rows with equal ids count as one document and lose the same lines; null ids come first.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.llm.bit_filters import bits_of, may_match
from staffwise.llm.chunks import NO_ID
from staffwise.session import new_output_dir

LEADING_TOKENS = 3
# As many words as the windows that count as copied text wherever an earlier document has them.
LONG_LINE = 13
VARIABLE = 0
REMEMBERED_TOKENS = 150_000
DIGITS = frozenset(b"0123456789")


class TokenCodes(dict):
    """A positive 31-bit code for each token; tokens with a digit are variable fields."""

    def __missing__(self, token: bytes) -> int:
        if len(self) >= REMEMBERED_TOKENS:
            self.clear()
        self[token] = code = VARIABLE if DIGITS.intersection(token) else (xxhash.xxh32_intdigest(token) >> 1) or 1
        return code


def in_parts(batch: pa.RecordBatch, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about so many bytes of text, to bound what is held at once."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // most)) + 1).tolist(), len(sizes)]
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        yield batch.slice(start, end - start)


def line_rows(docs: DataFrame) -> DataFrame:
    """Per document and distinct line: the leaf it falls in, a hash of the line, its token codes and its line numbers.

    Lines that differ in digits only have one hash; long ones also have a hash of their exact words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, signed = TokenCodes(), lambda data: int.from_bytes(xxhash.xxh64_digest(data), "little", signed=True)
        for batch in (part for whole in batches for part in in_parts(whole)):
            at, leaves, lines, copies, tokens, ends, numbers = [], [], [], [], array("h"), [0], []
            for row, text in enumerate(batch["text"]):
                seen: dict[tuple[int, int | None], list[int]] = {}
                for number, line in enumerate((text.as_py() or "").encode().split(b"\n")):
                    words = line.split()
                    found = array("i", map(codes.__getitem__, words))
                    if not found:
                        continue
                    key = signed(found.tobytes()), signed(b" ".join(words)) if len(words) >= LONG_LINE else None
                    if key in seen:
                        seen[key].append(number)
                        continue
                    seen[key] = [number]
                    at.append(row)
                    leaves.append(signed(array("i", [len(found), *found[:LEADING_TOKENS]]).tobytes()))
                    lines.append(key[0])
                    copies.append(key[1])
                    tokens.extend(code & 0x7FFF for code in found)
                    ends.append(len(tokens))
                    numbers.append(seen[key])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(at, pa.int64())),
                    pa.array(leaves, pa.int64()),
                    pa.array(lines, pa.int64()),
                    pa.array(copies, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.array(tokens, np.int16))),
                    pa.array(numbers, pa.list_(pa.int32())),
                ],
                names=["doc_id", "leaf", "line", "copy", "tokens", "numbers"],
            )

    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    return docs.select(ids, "text").mapInArrow(
        run, "doc_id long, leaf long, line long, copy long, tokens array<smallint>, numbers array<int>"
    )


def copied_lines(rows: DataFrame) -> DataFrame:
    """copy and first_id, the first document that has it, for long lines in two documents or more."""
    spans = rows.where("copy is not null").groupBy("copy").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    return spans.where("first_id < last_id").drop("last_id")


def first_documents(rows: DataFrame, most: int) -> DataFrame:
    """line and doc_id for the first documents of every line, so many at most: enough to tell if that many distinct ones have it."""
    order = Window.partitionBy("line").orderBy("doc_id")
    distinct = rows.select("line", "doc_id").distinct()
    return distinct.withColumn("at", F.row_number().over(order)).where(F.col("at") <= most).drop("at")


def joined_templates(fixed_share: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """For the shapes of a leaf: the template each joins, the one of most lines that has its tokens in fixed_share of the places."""

    def run(shapes: pd.DataFrame) -> pd.DataFrame:
        shapes = shapes.sort_values(["n_rows", "shape"], ascending=[False, True])
        names = shapes["shape"].to_numpy()
        grid = np.full((len(shapes), shapes["n_tokens"].iat[0]), VARIABLE, np.int16)
        for row, places, tokens in zip(grid, shapes["places"], shapes["tokens"], strict=True):
            row[places] = tokens
        chosen, left = names.copy(), np.arange(len(names))
        while len(left):
            lead = grid[left[0]]
            fixed = np.flatnonzero(lead != VARIABLE)
            joins = (grid[np.ix_(left, fixed)] == lead[fixed]).sum(axis=1) >= fixed_share * len(lead)
            joins[0] = True
            chosen[left[joins]] = names[left[0]]
            left = left[~joins]
        return pd.DataFrame({"shape": names, "template": chosen})

    return run


def recurring_lines(spark: SparkSession, rows: DataFrame, least_docs: int, fixed_share: float) -> DataFrame:
    """line and first_id, the first document of its template, for lines whose template is in least_docs documents or more."""

    def stored(frame: DataFrame, name: str) -> DataFrame:
        path = new_output_dir(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    busy = rows.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= least_docs)
    # A leaf that passes by chance has no template in enough documents, so nothing needs to be joined.
    open_rows = rows.where(may_match(bits_of(busy, "leaf"), F.col("leaf")))
    owners = stored(first_documents(open_rows, least_docs), "line_documents")
    lines = stored(
        open_rows.groupBy("line", "leaf").agg(F.first("tokens").alias("tokens"), F.count("*").alias("n_rows")), "open_lines"
    )
    places = lines.select(
        "line", "leaf", "n_rows", F.size("tokens").alias("n_tokens"), F.posexplode("tokens").alias("place", "token")
    ).where(F.col("token") != VARIABLE)
    places = places.withColumn("part", F.xxhash64("leaf", "place", "token"))
    in_enough = F.col("n") >= least_docs
    # Only parts that enough lines and documents may have are worth counting document by document.
    likely = (
        places.join(owners.groupBy("line").agg(F.count("*").alias("n_docs")), "line")
        .groupBy("part")
        .agg(F.sum("n_docs").alias("n"))
        .where(in_enough)
    )
    fixed = stored(
        places.where(may_match(bits_of(likely, "part"), F.col("part")))
        .select("line", "part")
        .join(owners, "line")
        .groupBy("part")
        .agg(F.countDistinct("doc_id").alias("n"))
        .where(in_enough)
        .select("part"),
        "fixed_parts",
    )
    shaped = stored(
        places.where(may_match(bits_of(fixed, "part"), F.col("part")))
        .join(fixed, "part", "left_semi")
        .groupBy("line", "leaf", "n_tokens", "n_rows")
        .agg(F.sort_array(F.collect_list(F.struct("place", "token"))).alias("parts"))
        .where(F.size("parts") >= F.col("n_tokens") * fixed_share)
        .withColumn("shape", F.xxhash64("leaf", "parts")),
        "line_shapes",
    )
    templates = (
        shaped.groupBy("shape", "leaf", "n_tokens")
        .agg(F.sum("n_rows").alias("n_rows"), F.first("parts").alias("parts"))
        .select("shape", "leaf", "n_tokens", "n_rows", F.col("parts.place").alias("places"), F.col("parts.token").alias("tokens"))
        .groupBy("leaf")
        .applyInPandas(joined_templates(fixed_share), "shape long, template long")
    )
    members = stored(shaped.select("line", "shape").join(templates, "shape").select("line", "template"), "template_lines")
    recurring = (
        members.join(owners, "line")
        .groupBy("template")
        .agg(F.countDistinct("doc_id").alias("n"), F.min("doc_id").alias("first_id"))
        .where(in_enough)
    )
    # Lines in enough documents recur by themselves, even if they have too few fixed parts for others to join.
    alone = owners.groupBy("line").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id")).where(in_enough)
    every = members.join(recurring, "template").select("line", "first_id").unionByName(alone.select("line", "first_id"))
    return every.groupBy("line").agg(F.min("first_id").alias("first_id"))


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, least_docs: int = 10, fixed_share: float = 0.6
) -> DataFrame:
    """The documents with their own columns, without lines whose template, or long lines whose copy, an earlier document has.

    least_docs: documents a template must be in to count as recurring. fixed_share: share
    of a line's places in which it must have its template's fixed parts, so that unlike lines never share one.
    """
    path, gone_path = new_output_dir(spark, "lines"), new_output_dir(spark, "dropped_lines")
    line_rows(docs).write.parquet(path)
    rows = spark.read.parquet(path)
    found_path = new_output_dir(spark, "recurring_lines")
    templates = recurring_lines(spark, rows, least_docs, fixed_share)
    templates.unionByName(copied_lines(rows).withColumnRenamed("copy", "line")).write.parquet(found_path)
    found = spark.read.parquet(found_path)
    (
        rows.select(F.explode(F.array("line", "copy")).alias("line"), "doc_id", "numbers")
        .where("line is not null")
        .where(may_match(bits_of(found, "line"), F.col("line")))
        .join(found, "line")
        .where(F.col("doc_id") > F.col("first_id"))
        .groupBy(F.xxhash64("doc_id").alias("key"), F.col("doc_id").alias("gone_id"))
        .agg(F.array_distinct(F.flatten(F.collect_set("numbers"))).alias("gone"))
        .write.parquet(gone_path)
    )
    gone = spark.read.parquet(gone_path)
    own_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    loses = may_match(bits_of(gone, "key"), F.xxhash64(own_id))
    marked = docs.select(F.struct("*").alias("row"), own_id.alias("gone_id"), loses.alias("loses"))
    kept = F.transform(
        F.array(F.split("row.text", "\n")),
        lambda lines: F.array_join(
            F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone"), lambda i: lines[i]), "\n"
        ),
    )[0]
    # The lists grow with the corpus, so they are never sent to all tasks: the join is the same at every size.
    shortened = (
        marked.where("loses")
        .join(gone.drop("key").hint("merge"), "gone_id", "left")
        .select("row", F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(kept).alias("kept"))
    )
    every = shortened.unionByName(marked.where("not loses").select("row", F.col("row.text").alias("kept")))
    return every.select(*[F.col("kept").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def document_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every document with the text that is left and its number of lines."""
    return drop_recurring_lines(spark, docs.select("doc_id", "text")).select(
        "doc_id", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).alias("n_lines"), "text"
    )
