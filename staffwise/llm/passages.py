"""Removal of byte passages that an earlier document has too, by longest-previous-factor arrays.

Every 50-byte string of a document is looked for among the documents with smaller ids.
In suffix order, the closest earlier matches of a suffix stand next to it: at the
previous and at the next suffix of a smaller document. They give its longest previous
factor, and where that reaches the length, the later copy is removed and the first kept.

No task needs the suffixes of the whole corpus. Strings of the given length are cut into
runs that share an anchor, the smallest hash of the short grams in them. Equal strings
have equal anchors, so each range of anchors has a suffix array of its own, over the runs
whose anchor is estimated to repeat.

Defined results for unusual rows: a null text is empty; rows with equal ids don't remove
each other's bytes; null ids come before all others. Other columns take no part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.llm.chunks import Sketch, by_range, first_owner, in_chunks, in_order
from staffwise.llm.hashing import mixed, pack, pack_numbers, span_hashes, unpack, unpack_numbers

LENGTH = 50
GRAM = 24
WIDTH = LENGTH - GRAM + 1
# Places a piece of text may have, so that hash and place fit in one number.
PLACE_BITS = 20


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


class Runs:
    """Runs of neighbouring strings with the same anchor, in the texts of a chunk."""

    def __init__(self, table: pa.Table) -> None:
        self.doc_ids, numbers, texts = in_order(table)
        self.text = b"".join(texts)
        self.raw = np.frombuffer(self.text, np.uint8)
        self.cuts = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        firsts, lasts, anchors = [], [], []
        step = (1 << PLACE_BITS) - LENGTH
        for low in range(0, len(self.raw) - LENGTH + 1, step):
            high = min(low + step, len(self.raw) - LENGTH + 1)
            grams = np.arange(low, high + WIDTH - 1)
            hashes = span_hashes(self.raw, grams, grams + GRAM)
            places = np.arange(len(hashes), dtype=np.uint64)
            mask = np.uint64((1 << PLACE_BITS) - 1)
            anchor = (sliding_minimum((hashes & ~mask) | places, WIDTH) & mask).astype(np.int64)
            ends = self.cuts[1:][(self.cuts[1:] > low) & (self.cuts[1:] < high + LENGTH)]
            valid = np.ones(high - low + LENGTH, bool)
            for end in ends.tolist():
                valid[max(0, end - LENGTH + 1 - low) : end - low] = False
            inside = np.flatnonzero(valid[: high - low])
            if not len(inside):
                continue
            new = np.flatnonzero((np.diff(anchor[inside]) != 0) | (np.diff(inside) != 1)) + 1
            head, tail = np.concatenate([[0], new]), np.concatenate([new, [len(inside)]]) - 1
            firsts.append(inside[head] + low)
            lasts.append(inside[tail] + low)
            anchors.append(hashes[anchor[inside[head]]])
        joined = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
        self.first, self.last = joined(firsts, np.int64), joined(lasts, np.int64)
        # Anchors are smallest hashes, so most are low; mixed again, they spread evenly over the ranges.
        self.anchors = mixed(joined(anchors, np.uint64) + np.uint64(1))
        self.owners = numbers[np.searchsorted(self.cuts, self.first, "right") - 1] if len(self.first) else self.first

    def hashes(self, which: np.ndarray | slice = slice(None)) -> np.ndarray:
        return span_hashes(self.raw, self.first[which], self.last[which] + LENGTH)


def longest_previous_factor(owners: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """For suffixes in suffix order, the longest prefix shared with a suffix of a smaller owner.

    shared: the length of the prefix that each suffix shares with the one before it.
    """

    def nearest(owners: np.ndarray, shared: np.ndarray) -> np.ndarray:
        before, length = np.arange(len(owners)) - 1, shared.copy()
        going = np.flatnonzero(before >= 0)
        while len(going := going[owners[before[going]] >= owners[going]]):
            # Everything between a suffix and its pointer is no smaller, so the pointer's own pointer is next.
            to = before[going]
            length[going] = np.minimum(length[going], length[to])
            before[going] = before[to]
            going = going[before[going] >= 0]
        return np.where(before >= 0, length, 0)

    back = nearest(owners[::-1], np.append(shared[1:], 0)[::-1])[::-1]
    return np.maximum(nearest(owners, shared), back)


def earlier_strings(raw: np.ndarray, starts: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Which strings of LENGTH bytes a smaller owner has too, by a suffix array cut off at that length."""
    out = np.zeros(len(starts), bool)
    hashes = span_hashes(raw, starts, starts + LENGTH)
    _, spot, count = np.unique(hashes, return_inverse=True, return_counts=True)
    # A string that stands alone shares no prefix of this length and needs no place in the array.
    some = np.flatnonzero(count[spot] > 1)
    if not len(some):
        return out
    heads = np.zeros((len(some), -(-LENGTH // 8) * 8), np.uint8)
    heads[:, :LENGTH] = np.lib.stride_tricks.sliding_window_view(raw, LENGTH)[starts[some]]
    words = heads.view(">u8").astype(np.uint64)
    order = np.lexsort(words.T[::-1])
    differ = heads[order][1:] != heads[order][:-1]
    shared = np.concatenate([[0], np.where(differ.any(axis=1), differ.argmax(axis=1), LENGTH)])
    out[some[order]] = longest_previous_factor(owners[some[order]], shared) >= LENGTH
    return out


def _answer(table: pa.Table) -> pa.Table:
    """For the runs each chunk asks about, as bits, which of their strings a smaller id has."""
    blobs = [zstandard.decompress(x.as_py()) for x in table["texts"]]
    sizes = [np.frombuffer(x.as_py(), np.uint8).astype(np.int64) for x in table["sizes"]]
    who = np.concatenate([unpack_numbers(x.as_py()) for x in table["owners"]])
    raw, size = np.frombuffer(b"".join(blobs), np.uint8), np.concatenate(sizes)
    ends = np.cumsum(size)
    hashes = span_hashes(raw, ends - size, ends)
    # One run stands for all equal ones: that of the smallest id.
    order = np.lexsort((who, hashes))
    heads = order[np.concatenate([[True], np.diff(hashes[order]) != 0])]
    spot = np.searchsorted(hashes[heads], hashes)
    kept = np.sort(heads)
    strings = size[kept] - LENGTH + 1
    run = np.repeat(np.arange(len(kept)), strings)
    offset = np.arange(len(run)) - np.repeat(np.cumsum(strings) - strings, strings)
    late = earlier_strings(raw, (ends - size)[kept][run] + offset, who[kept][run])
    bits = np.zeros(len(size), np.int64)
    np.add.at(bits, kept[run[late]], np.int64(1) << offset[late])
    first = heads[spot]
    bits = np.where(who > who[first], (np.int64(1) << (size - LENGTH + 1)) - 1, bits[first])
    out_keys, out_bits = [], []
    cuts = np.cumsum([len(s) for s in sizes])[:-1]
    for key, bit in zip(np.split(hashes, cuts), np.split(bits, cuts), strict=True):
        some = np.flatnonzero(bit)
        some = some[np.argsort(key[some])]
        out_keys.append(pack(key[some]))
        out_bits.append(pack_numbers(bit[some]))
    return pa.table({"chunk": table["chunk"], "runs": pa.array(out_keys, pa.binary()), "late": pa.array(out_bits, pa.binary())})


def _remove(table: pa.Table, answers: pa.Table) -> pa.Table:
    """The chunk's documents without the strings that are late in their own chunk or by the answers."""
    own = Runs(table)
    hashes = own.hashes()
    _, _, first = first_owner(hashes, own.owners)
    bits = np.zeros(len(hashes), np.int64)
    if answers.num_rows and len(hashes):
        keys = np.concatenate([unpack(x.as_py()) for x in answers["runs"]])
        late = np.concatenate([unpack_numbers(x.as_py()) for x in answers["late"]])
        order = np.argsort(keys)
        keys, late = keys[order], late[order]
        if len(keys):
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            bits = np.where(keys[at] == hashes, late[at], 0)
    bits = np.where(own.owners > first, (np.int64(1) << (own.last - own.first + 1)) - 1, bits)
    edges = np.zeros(len(own.raw) + 1, np.int32)
    for offset in range(WIDTH):
        starts = own.first[(bits >> offset) & 1 == 1] + offset
        edges[starts] += 1
        edges[starts + LENGTH] -= 1
    gone = np.cumsum(edges[:-1]) > 0
    new = gone & ~np.concatenate([[False], gone[:-1]])
    new[own.cuts[:-1][own.cuts[:-1] < len(gone)]] |= gone[own.cuts[:-1][own.cuts[:-1] < len(gone)]]
    totals = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[own.cuts])
    removed = totals(gone)
    kept = [
        own.text[a:b] if not n else own.raw[a:b][~gone[a:b]].tobytes()
        for a, b, n in zip(own.cuts[:-1].tolist(), own.cuts[1:].tolist(), removed.tolist(), strict=True)
    ]
    return pa.table(
        {
            "doc_id": pa.array(own.doc_ids, pa.int64()),
            "n_bytes": pa.array(np.diff(own.cuts), pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
            "n_spans": pa.array(totals(new), pa.int64()),
            "kept": pa.array(kept, pa.binary()),
        }
    )


def remove_repeated_passages(docs: DataFrame, chunk_bytes: int = 4 << 20) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and the kept bytes of every document.

    chunk_bytes: text that one task holds at a time.
    """
    chunks = in_chunks(docs, chunk_bytes)
    # There is a run for every 14 bytes or so; three cells for each keep wrong guesses to a tenth.
    sketch = Sketch(width=max(1024, chunks.n_bytes // 5), ranges=chunks.count)
    answers = sketch.merged(chunks.docs, lambda table: Runs(table).anchors)

    def candidates(table: pa.Table, merged: pa.Table) -> pa.Table:
        own = Runs(table)
        some = np.flatnonzero(sketch.repeated(own.anchors, merged))
        _, index = np.unique(own.hashes(some), return_index=True)
        some = some[index]
        some = some[np.argsort(own.anchors[some], kind="stable")]
        sent = []
        for part, s in by_range(own.anchors[some], sketch.ranges):
            first, end = own.first[some[s]], own.last[some[s]] + LENGTH
            texts = b"".join([own.text[a:b] for a, b in zip(first.tolist(), end.tolist(), strict=True)])
            sizes = (end - first).astype(np.uint8).tobytes()
            sent.append((part, zstandard.compress(texts, 1), sizes, pack_numbers(own.owners[some[s]])))
        columns = list(zip(*sent, strict=True)) or [()] * 4
        return pa.table(
            {
                "chunk": pa.array([table["chunk"][0].as_py()] * len(sent), pa.int32()),
                "part": pa.array(columns[0], pa.int32()),
                "texts": pa.array(columns[1], pa.binary()),
                "sizes": pa.array(columns[2], pa.binary()),
                "owners": pa.array(columns[3], pa.binary()),
            }
        )

    asked = (
        chunks.docs.groupBy("chunk")
        .cogroup(answers.groupBy("chunk"))
        .applyInArrow(candidates, "chunk int, part int, texts binary, sizes binary, owners binary")
    )
    found = asked.groupBy("part").applyInArrow(_answer, "chunk int, runs binary, late binary")
    return (
        chunks.docs.groupBy("chunk")
        .cogroup(found.groupBy("chunk"))
        .applyInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def document_passages(docs: DataFrame) -> DataFrame:
    """Bytes removed from every document and a checksum of what is left."""
    return remove_repeated_passages(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
