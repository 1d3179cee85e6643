"""Ranked lexical search: the best documents for each of many items, scored in whole numbers.

Documents are read once and become posting lists: per block of documents, the places and
counts of every term that an item may ask for. The terms belong to a few owners by how
many documents hold them, rarest first. Items travel in bundles: for every bundle and
block a list of sparse document accumulators passes from owner to owner, each adding what
its terms contribute. After the last owner every block names its best documents per
item, and the best of those are the result.

Blocks and bundles are bounded, so a term that most documents hold, or a benchmark of any
size, only makes more of them. All terms count for all documents.

A term is a run of ASCII letters and digits and of any characters beyond ASCII; only A-Z
are lower-cased.

Defined results for unusual rows: a document without terms is never found and doesn't
count; documents with repeated or missing ids are ranked row by row, a missing id last
among equal scores; items that share an id are one item with the terms of all; an item
without an id or without terms has no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.llm.bit_filters import bits_of, is_set
from staffwise.session import new_output_dir

# Every byte as it counts in a term; all others part terms.
LOWERED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
HASH_SEED = 42
# Owners hold the terms of at most this share of all documents; the last one holds the rest.
OWNER_SHARES = (1 / 64, 1 / 8)

POSTINGS = "block long, term string, docs array<int>, counts array<int>, ids array<long>, lengths array<int>"
# An item's accumulators follow each other; sizes says how many each item has.
STATE = "bundle int, block long, ids array<long>, lengths array<int>, items array<long>, sizes array<int>, docs array<int>, scores array<long>"
BEST = "item_id long, doc_id long, score long"


def split_terms(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """For every term of every text, in order: the text's place and the term."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    lowered = pa.py_buffer((data.to_pybytes() if data else b"").translate(LOWERED))
    clean = pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, lowered], offset=texts.offset)
    parts = pc.ascii_split_whitespace(clean)
    owner, terms = pc.list_parent_indices(parts), pc.list_flatten(parts)
    real = pc.greater(pc.binary_length(terms), 0)
    return owner.filter(real).to_numpy(), terms.filter(real).dictionary_encode()


def item_terms(items: DataFrame) -> DataFrame:
    """Distinct item_id and term."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, terms = split_terms(batch["text"])
            yield pa.record_batch({"item_id": batch["item_id"].take(pa.array(owner)), "term": terms.cast(pa.string())})

    named = items.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
    return named.mapInArrow(split, "item_id long, term string").distinct()


def postings(docs: DataFrame, wanted: np.ndarray, block_docs: int) -> DataFrame:
    """Posting lists of the wanted terms per block of documents.

    A row with a term names the documents of its block that hold it, by place, and how
    often. Each block has one more row, without a term: ids and numbers of terms of its documents.
    """

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), block_docs):
                part = batch.slice(start, block_docs)
                owner, terms = split_terms(part["text"])
                names = terms.dictionary
                hashes = np.array([xxhash.xxh64_intdigest(t, HASH_SEED) for t in names.cast(pa.large_binary()).to_pylist()], np.uint64)
                asked = is_set(wanted, hashes)[terms.indices.to_numpy()] if len(names) else np.zeros(0, bool)
                places, counts = np.unique(terms.indices.to_numpy()[asked].astype(np.int64) * len(part) + owner[asked], return_counts=True)
                term, first = np.unique(places // len(part), return_index=True)
                cuts = pa.array(np.append(first, len(places)).astype(np.int32))
                lengths = np.bincount(owner, minlength=len(part)).astype(np.int32)
                n = len(term)
                none = pa.nulls(n, pa.list_(pa.int64())), pa.nulls(n, pa.list_(pa.int32()))
                yield pa.record_batch(
                    {
                        "block": pa.array(np.full(n, block)),
                        "term": names.take(pa.array(term)).cast(pa.string()),
                        "docs": pa.ListArray.from_arrays(cuts, pa.array((places % len(part)).astype(np.int32))),
                        "counts": pa.ListArray.from_arrays(cuts, pa.array(counts.astype(np.int32))),
                        "ids": none[0],
                        "lengths": none[1],
                    }
                )
                whole = pa.array([0, len(part)], pa.int32())
                yield pa.record_batch(
                    {
                        "block": pa.array([block], pa.int64()),
                        "term": pa.nulls(1, pa.string()),
                        "docs": pa.nulls(1, pa.list_(pa.int32())),
                        "counts": pa.nulls(1, pa.list_(pa.int32())),
                        "ids": pa.ListArray.from_arrays(whole, part["doc_id"]),
                        "lengths": pa.ListArray.from_arrays(whole, pa.array(lengths)),
                    }
                )
                block += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lists, POSTINGS)


def contributions(counts: np.ndarray, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What one occurrence weight of a term is worth in documents with so many of it and so many terms in all."""
    spread = 50 + 50 * lengths.astype(np.int64) * n_docs // n_terms
    counts = counts.astype(np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 20 * spread)


def flat(column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column.combine_chunks()).to_numpy(zero_copy_only=False)


def accumulators(state: pa.Table, asked: pa.Table, n_docs: int, n_terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Items of one bundle, and their scores in the documents of one block after an owner has added its terms."""
    lengths, old = flat(state["lengths"]), flat(state["items"])
    items = np.union1d(old, flat(asked["items"]))
    sums = np.zeros((len(items), len(lengths)), np.int64)
    sums[np.repeat(np.searchsorted(items, old), flat(state["sizes"])), flat(state["docs"])] = flat(state["scores"])
    for docs, counts, weight, who in zip(*(asked[c] for c in ("docs", "counts", "weight", "items")), strict=True):
        docs, who = docs.values.to_numpy(), np.searchsorted(items, who.values.to_numpy())
        sums[who[:, None], docs] += weight.as_py() * contributions(counts.values.to_numpy(), lengths[docs], n_docs, n_terms)
    return items, sums


def passed_on(state: pa.Table, items: np.ndarray, sums: np.ndarray) -> pa.Table:
    """The state for the next owner, with the accumulators that are not zero."""
    item, doc = np.nonzero(sums)
    sizes = np.bincount(item, minlength=len(items)).astype(np.int32)
    new = {"items": items, "sizes": sizes, "docs": doc.astype(np.int32), "scores": sums[item, doc]}
    for name, values in new.items():
        whole = pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))
        state = state.set_column(state.schema.get_field_index(name), name, whole)
    return state


def best_documents(state: pa.Table, items: np.ndarray, sums: np.ndarray, keep: int) -> pa.Table:
    """item_id, doc_id and score of the block's best documents for every item."""
    ids = pc.list_flatten(state["ids"].combine_chunks())
    order = np.argsort(pc.fill_null(ids, np.iinfo(np.int64).max).to_numpy(), kind="stable")
    found = [order[np.argsort(-line[order], kind="stable")[:keep]] for line in sums]
    item, doc = np.repeat(np.arange(len(items)), [len(f) for f in found]), np.concatenate(found) if found else order[:0]
    real = sums[item, doc] > 0
    item, doc = item[real], doc[real]
    return pa.table({"item_id": items[item], "doc_id": ids.take(pa.array(doc)), "score": sums[item, doc]})


def search(
    spark: SparkSession, docs: DataFrame, items: DataFrame, keep: int = 50, block_docs: int = 2048, bundle_items: int = 256
) -> DataFrame:
    """item_id, rank, doc_id and score of the ``keep`` highest-scoring documents for every item.

    docs has doc_id and text, items has item_id and text. Equal scores are ranked by
    doc_id. block_docs and bundle_items bound what one task holds of documents and items.
    """
    terms_path, lists_path = new_output_dir(spark, "item_terms"), new_output_dir(spark, "posting_lists")
    item_terms(items).write.parquet(terms_path)
    terms = spark.read.parquet(terms_path)
    wanted = bits_of(terms.select(F.xxhash64("term").alias("hash")), "hash")
    postings(docs, wanted, block_docs).write.parquet(lists_path)
    blocks = spark.read.parquet(lists_path).where("term is null")
    lists = spark.read.parquet(lists_path).where("term is not null")
    n_docs, n_terms = blocks.agg(
        F.sum(F.size(F.filter("lengths", lambda n: n > 0))), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))
    ).first()
    n_docs, n_terms = n_docs or 0, n_terms or 1
    bundles = max(1, -(-terms.select("item_id").distinct().count() // bundle_items))

    held = lists.groupBy("term").agg(F.sum(F.size("docs")).alias("held"))
    owner = sum(((F.col("held") > F.lit(share * n_docs)).cast("int") for share in OWNER_SHARES), F.lit(0))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("held") + 1)))
    asked = (
        terms.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(bundles)).cast("int").alias("bundle"), "term")
        .agg(F.collect_list("item_id").alias("items"))
        .join(held.select("term", owner.alias("owner"), weight.alias("weight")), "term")
    )

    empty = [F.array().cast(f"array<{t}>").alias(c) for c, t in (("items", "long"), ("sizes", "int"), ("docs", "int"), ("scores", "long"))]
    state = blocks.select(F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))).alias("bundle"), "block", "ids", "lengths", *empty)

    def add(state: pa.Table, asked: pa.Table) -> pa.Table:
        return passed_on(state, *accumulators(state, asked, n_docs, n_terms))

    def finish(state: pa.Table, asked: pa.Table) -> pa.Table:
        return best_documents(state, *accumulators(state, asked, n_docs, n_terms), keep)

    last = len(OWNER_SHARES)
    for number in range(last + 1):
        theirs = lists.join(asked.where(F.col("owner") == number), "term").select("bundle", "block", "docs", "counts", "weight", "items")
        meeting = state.groupBy("bundle", "block").cogroup(theirs.groupBy("bundle", "block"))
        state = meeting.applyInArrow(add, STATE) if number < last else meeting.applyInArrow(finish, BEST)

    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return state.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= keep)
