"""Documents in chunks of bounded size that ask questions of key ranges.

Finding what repeats across documents needs every key of a corpus compared with every
other. Here a chunk of documents sends its keys, packed and each once, to the tasks that
own their ranges, and gets short answers back. A passage that a third of all documents
share reaches a range once per chunk, not once per document. Chunks and ranges grow in
number with the corpus and not in size; nothing is broadcast or gathered.

The chunks are dealt out by one shuffle, which Spark reuses for every question asked in
the same query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.llm.hashing import mixed, pack, unpack

NO_ID = np.iinfo(np.int64).min


@dataclass(frozen=True)
class Chunks:
    """chunk, doc_id and text of every document; the number of chunks and of text bytes."""

    docs: DataFrame
    count: int
    n_bytes: int


def in_chunks(docs: DataFrame, chunk_bytes: int) -> Chunks:
    """The documents dealt into chunks of about chunk_bytes of text; a longer document makes a longer chunk."""
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, -(-n_bytes // chunk_bytes))
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int").alias("chunk")
    return Chunks(docs.select(chunk, F.col("doc_id").cast("long").alias("doc_id"), "text"), count, n_bytes)


def in_order(table: pa.Table) -> tuple[list[int | None], np.ndarray, list[bytes]]:
    """doc_ids ascending with nulls first, the same as numbers, and the texts as UTF-8; null texts are empty."""
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    ids = table["doc_id"].to_pylist()
    first = [i for i, d in enumerate(ids) if d is None]
    order = [*first, *(i for i, d in enumerate(ids) if d is not None)]
    texts = table["text"].cast(pa.large_binary()).to_pylist()
    ids = [ids[i] for i in order]
    return ids, np.array([NO_ID if d is None else d for d in ids], dtype=np.int64), [texts[i] or b"" for i in order]


@dataclass(frozen=True)
class Sketch:
    """A count-min sketch of ``depth`` rows of ``width`` cells, each row cut into ``ranges``.

    Chunk sketches are merged range by range: a cell that keys of two chunks fall into
    counts as repeated. Counts are never too low, so a key that repeats is always found.
    """

    width: int
    ranges: int
    depth: int = 2

    @property
    def span(self) -> int:
        return -(-self.width // self.ranges)

    def cells(self, keys: np.ndarray, row: int) -> np.ndarray:
        return mixed(keys + np.uint64((row + 1) * 0x632BE59BD9B4E019 % 2**64)) % np.uint64(self.width)

    def merged(self, chunks: DataFrame, keys: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """chunk, part and, as bits in the order of the chunk's own cells, which of them other chunks have too."""

        def sketch(table: pa.Table) -> pa.Table:
            found, parts, packed = keys(table), [], []
            for row in range(self.depth):
                cells = np.unique(self.cells(found, row))
                cuts = np.searchsorted(cells, np.arange(self.ranges + 1, dtype=np.uint64) * np.uint64(self.span))
                for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    if b > a:
                        parts.append(row * self.ranges + k)
                        packed.append(pack(cells[a:b] - np.uint64(k * self.span)))
            chunk = table["chunk"][0].as_py()
            return pa.table({"chunk": pa.array([chunk] * len(parts), pa.int32()), "part": pa.array(parts, pa.int32()), "cells": pa.array(packed, pa.binary())})

        def merge(table: pa.Table) -> pa.Table:
            once, twice = np.zeros(self.span, bool), np.zeros(self.span, bool)
            for data in table["cells"]:
                cells = unpack(data.as_py())
                twice[cells] |= once[cells]
                once[cells] = True
            bits = [np.packbits(twice[unpack(data.as_py())]).tobytes() for data in table["cells"]]
            return pa.table({"chunk": table["chunk"], "part": table["part"], "bits": pa.array(bits, pa.binary())})

        asked = chunks.groupBy("chunk").applyInArrow(sketch, "chunk int, part int, cells binary")
        return asked.groupBy("part").applyInArrow(merge, "chunk int, part int, bits binary")

    def repeated(self, keys: np.ndarray, answers: pa.Table) -> np.ndarray:
        """Which of a chunk's keys are estimated to occur twice or more, by the merged answers and its own counts."""
        bits = dict(zip(answers["part"].to_pylist(), answers["bits"].to_pylist(), strict=True))
        out = np.ones(len(keys), bool)
        for row in range(self.depth):
            cells, spot, count = np.unique(self.cells(keys, row), return_inverse=True, return_counts=True)
            cuts = np.searchsorted(cells, np.arange(self.ranges + 1, dtype=np.uint64) * np.uint64(self.span))
            often = count > 1
            for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if b > a:
                    often[a:b] |= np.unpackbits(np.frombuffer(bits[row * self.ranges + k], np.uint8), count=b - a).astype(bool)
            out &= often[spot]
        return out


def by_range(keys: np.ndarray, ranges: int) -> Iterator[tuple[int, slice]]:
    """The slices of ascending 64-bit keys that fall into each of equal ranges."""
    bounds = np.array([k * 2**64 // ranges for k in range(1, ranges)], dtype=np.uint64)
    cuts = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if b > a:
            yield k, slice(a, b)


def first_owner(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys ascending, the owner of each key's first place, and for every place its own key's first owner.

    With owners in ascending order the first owner is the smallest.
    """
    distinct, first, spot = np.unique(keys, return_index=True, return_inverse=True)
    return distinct, owners[first], owners[first][spot]
