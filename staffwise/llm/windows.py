"""Removal of word windows that an earlier document has too, by a count-min prefilter.

A first pass merges sketches of all windows. A second pass groups exactly, by 64-bit
hash and smallest document id, only the windows that the sketch takes for repeated; as
it never counts too low, none is lost. Every word that such a window covers is removed
from all but the first document.

Defined results for unusual rows: a null or empty text has no words; rows with equal ids
don't remove each other's words; null ids come before all others. Other columns take no part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.llm.chunks import Sketch, by_range, first_owner, in_chunks, in_order
from staffwise.llm.hashing import pack, pack_numbers, span_hashes, unpack, unpack_numbers


class WordWindows:
    """The words of a chunk's documents and the hashes of their windows."""

    def __init__(self, table: pa.Table, size: int) -> None:
        self.doc_ids, numbers, texts = in_order(table)
        self.words = [text.split() for text in texts]
        counts = np.array([len(w) for w in self.words])
        self.firsts = np.concatenate([[0], np.cumsum(counts)])
        stream = np.frombuffer(b"".join(b" ".join([*w, b""]) for w in self.words if w), np.uint8)
        ends = np.flatnonzero(stream == 32)
        starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
        doc = np.repeat(np.arange(len(counts)), counts)
        inside = doc[: max(0, len(doc) - size + 1)] == doc[size - 1 :]
        self.places = np.flatnonzero(inside)
        self.hashes = span_hashes(stream, starts[self.places], ends[self.places + size - 1])
        self.owners = numbers[doc[self.places]]


def remove_repeated_windows(docs: DataFrame, size: int = 13, chunk_bytes: int = 12 << 20) -> DataFrame:
    """doc_id, n_words, n_removed and the kept words joined by spaces, for every document.

    chunk_bytes: text that one task holds at a time.
    """
    chunks = in_chunks(docs, chunk_bytes)
    # A word takes six bytes or so; three cells for each keep wrong guesses to a tenth.
    sketch = Sketch(width=max(1024, chunks.n_bytes // 2), ranges=chunks.count)
    answers = sketch.merged(chunks.docs, lambda table: WordWindows(table, size).hashes)

    def candidates(table: pa.Table, merged: pa.Table) -> pa.Table:
        own = WordWindows(table, size)
        often = sketch.repeated(own.hashes, merged)
        keys, owners, _ = first_owner(own.hashes[often], own.owners[often])
        sent = [(k, pack(keys[s]), pack_numbers(owners[s])) for k, s in by_range(keys, sketch.ranges)]
        return pa.table(
            {
                "chunk": pa.array([table["chunk"][0].as_py()] * len(sent), pa.int32()),
                "part": pa.array([s[0] for s in sent], pa.int32()),
                "keys": pa.array([s[1] for s in sent], pa.binary()),
                "owners": pa.array([s[2] for s in sent], pa.binary()),
            }
        )

    def later(table: pa.Table) -> pa.Table:
        """The keys of each chunk that a smaller id has in another chunk."""
        keys = [unpack(x.as_py()) for x in table["keys"]]
        owners = [unpack_numbers(x.as_py()) for x in table["owners"]]
        every, who = np.concatenate(keys), np.concatenate(owners)
        order = np.lexsort((who, every))
        every, who = every[order], who[order]
        heads = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
        late = np.empty(len(every), bool)
        late[order] = who > np.repeat(who[heads], np.diff(np.append(heads, len(every))))
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        found = [pack(k[is_late]) for k, is_late in zip(keys, np.split(late, cuts), strict=True)]
        return pa.table({"chunk": table["chunk"], "late": pa.array(found, pa.binary())})

    def remove(table: pa.Table, late: pa.Table) -> pa.Table:
        own = WordWindows(table, size)
        _, _, first = first_owner(own.hashes, own.owners)
        gone = own.owners > first
        elsewhere = [unpack(x.as_py()) for x in late["late"]]
        if elsewhere:
            gone |= np.isin(own.hashes, np.concatenate(elsewhere))
        edges = np.zeros(own.firsts[-1] + 1, np.int32)
        np.add.at(edges, own.places[gone], 1)
        np.subtract.at(edges, own.places[gone] + size, 1)
        kept = np.cumsum(edges[:-1]) == 0
        texts, removed = [], []
        for words, a, b in zip(own.words, own.firsts[:-1], own.firsts[1:], strict=True):
            keep = kept[a:b]
            removed.append(int(len(keep) - keep.sum()))
            texts.append(b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)]))
        return pa.table(
            {
                "doc_id": pa.array(own.doc_ids, pa.int64()),
                "n_words": pa.array(np.diff(own.firsts), pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "kept": pa.array(texts, pa.binary()).cast(pa.string()),
            }
        )

    asked = (
        chunks.docs.groupBy("chunk")
        .cogroup(answers.groupBy("chunk"))
        .applyInArrow(candidates, "chunk int, part int, keys binary, owners binary")
    )
    found = asked.groupBy("part").applyInArrow(later, "chunk int, late binary")
    return (
        chunks.docs.groupBy("chunk")
        .cogroup(found.groupBy("chunk"))
        .applyInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")
    )


def document_windows(docs: DataFrame) -> DataFrame:
    """Words removed from every document and a checksum of what is left."""
    return remove_repeated_windows(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
