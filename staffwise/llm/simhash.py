"""Near-duplicate documents by SimHash, joined with itself through binary tries.

Fingerprints within a few bits of each other agree in at least one of (bits + 1) equal
blocks. For each block there is a trie over the fingerprints turned so that this block
comes first. In a trie, pairs of nodes are walked down together: through the first block
only along equal bits, below it along all bits while the differing ones are counted, and
a pair is left as soon as it has too many. Tries are spread over tasks by the leading
bits of their block.

Each task links what it finds as a spanning forest, so large groups make no more links
than fingerprints, and equal fingerprints are one node.

Fingerprints are linked, not ids, so missing and repeated ids change no component.

Defined results for unusual rows: a null text, or one without words, has fingerprint
zero and is linked like any other; a document without an id links others all the same, but
gives a component its id only if no member has one; different texts under one id are
documents of their own; repeated rows share a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.components import connected_components
from staffwise.session import new_output_dir

SEED = 42
# Node pairs that are walked at once; more wait their turn.
FRONTIER = 1 << 18


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the text's word shingles: a bit is set if more than half of the shingle hashes set it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], SEED) for a, b in zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)],
        dtype=">u8",
    )
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every document."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for text in texts:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in text], dtype=np.uint64).view(np.int64))

    return docs.select("doc_id", of("text").alias("fingerprint"))


def turned(values: np.ndarray, bits: int) -> np.ndarray:
    """The values with their highest bits moved to the end."""
    return values if bits == 0 else (values << np.uint64(bits)) | (values >> np.uint64(64 - bits))


def trie_links(values: np.ndarray, equal_bits: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between sorted distinct values that agree in their first bits and differ in at most ``budget``.

    A trie node is a range of the sorted values. Returns index pairs that form a spanning
    forest of all such links.
    """
    parent = np.arange(len(values))

    def root(at: int) -> int:
        while parent[at] != at:
            parent[at] = parent[parent[at]]
            at = parent[at]
        return at

    heads = values >> np.uint64(64 - equal_bits) if equal_bits else np.zeros(len(values), np.uint64)
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(heads)) + 1, [len(values)]])
    lows, highs = cuts[:-1][np.diff(cuts) > 1], cuts[1:][np.diff(cuts) > 1]
    # Columns: first node's range, second node's range, bits spent, depth.
    waiting = [(np.stack([lows, highs, lows, highs, np.zeros_like(lows)]), equal_bits)] if len(lows) else []
    found_a, found_b = [], []
    while waiting:
        pairs, depth = waiting.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            waiting += [(pairs[:, half:], depth), (pairs[:, :half], depth)]
            continue
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, single], pairs[2, single]
        near = (a != b) & (np.bitwise_count(values[a] ^ values[b]) <= budget)
        for x, y in zip(a[near].tolist(), b[near].tolist(), strict=True):
            p, q = root(x), root(y)
            if p != q:
                parent[max(p, q)] = min(p, q)
                found_a.append(x)
                found_b.append(y)
        pairs = pairs[:, ~single]
        if not pairs.shape[1]:
            continue
        bit = np.uint64(1 << (63 - depth))
        above = ~np.uint64((1 << (64 - depth)) - 1) if depth else np.uint64(0)
        split_a = np.searchsorted(values, (values[pairs[0]] & above) | bit)
        split_b = np.searchsorted(values, (values[pairs[2]] & above) | bit)
        low_a, low_b = (pairs[0], split_a), (pairs[2], split_b)
        high_a, high_b = (split_a, pairs[1]), (split_b, pairs[3])
        other = pairs[0] != pairs[2]
        below = np.concatenate(
            [
                np.stack([*low_a, *low_b, pairs[4]]),
                np.stack([*high_a, *high_b, pairs[4]]),
                np.stack([*low_a, *high_b, pairs[4] + 1]),
                np.stack([*high_a, *low_b, pairs[4] + 1])[:, other],
            ],
            axis=1,
        )
        below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)]
        if below.shape[1]:
            waiting.append((below, depth + 1))
    return np.array(found_a, dtype=np.int64), np.array(found_b, dtype=np.int64)


def fingerprint_groups(spark: SparkSession, prints: DataFrame, distance: int = 3, task_rows: int = 50_000) -> DataFrame:
    """Every distinct fingerprint and its group: the smallest fingerprint reachable over links of few bits.

    task_rows: distinct fingerprints one trie task should get; with more of them, tries are spread by more leading bits.
    """
    nodes = prints.select("fingerprint").distinct()
    blocks = distance + 1
    width = 64 // blocks
    spread = min(width, max(4, (nodes.count() // task_rows).bit_length()))

    def links(pdf: pd.DataFrame) -> pd.DataFrame:
        block = int(pdf["block"].iat[0])
        own = pdf["fingerprint"].to_numpy()
        values = turned(own.view(np.uint64), block * width)
        order = np.argsort(values)
        a, b = trie_links(values[order], width, distance)
        return pd.DataFrame({"a": own[order][a], "b": own[order][b]})

    lead = F.expr(f"shiftrightunsigned(shiftleft(fingerprint, cast(block * {width} as int)), {64 - spread})")
    linked = (
        nodes.select("*", F.explode(F.array(*[F.lit(b) for b in range(blocks)])).alias("block"))
        .groupBy("block", lead.alias("lead"))
        .applyInPandas(links, "a long, b long")
    )
    groups = connected_components(spark, linked)
    return nodes.join(groups, nodes["fingerprint"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("group")
    )


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id (smallest doc_id reachable over links of few bits) of every document."""
    path, groups_path = new_output_dir(spark, "fingerprints"), new_output_dir(spark, "fingerprint_groups")
    fingerprints(docs, shingle).write.parquet(path)
    prints = spark.read.parquet(path)
    fingerprint_groups(spark, prints, distance).write.parquet(groups_path)
    groups = spark.read.parquet(groups_path)
    # Ids are reduced per fingerprint first, so that copies don't weigh on a group.
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    smallest = groups.join(first, "fingerprint").groupBy("group").agg(F.min("first_id").alias("component_id"))
    return prints.join(groups.join(smallest, "group").drop("group"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Near-duplicate component of every document, fingerprints in hexadecimal."""
    return near_duplicate_groups(spark, docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
