"""Scoring of texts by a context tree over bytes, learned from the corpus itself.

Bytes are predicted bit by bit. For every number of preceding bytes up to a depth, a node
of the tree counts the bits seen so far and gives the Krichevsky-Trofimov estimate. Each
node weighs its own estimate against those of the longer contexts below it by how well
either codes the training text, so a prediction mixes all depths. A context that was
never seen predicts like the next shorter one.

The tree is never in one place. Chunks of documents send their distinct byte strings
with training counts to the tasks that own the last two context bytes; these build their
branches and send back the code length of every string asked for. Only the nodes above
the second byte, of fixed size, go to all of these tasks.

Texts are lower-cased (A to Z) and their words joined by single spaces, with an end mark.
Defined results for unusual rows: a null or empty text is the end mark alone; rows with
equal ids are scored one by one; a null id counts as training text.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.llm.chunks import in_chunks, in_order
from staffwise.llm.hashing import pack, pack_numbers, span_hashes, unpack, unpack_numbers

DEPTH = 6
END = 10
# Strings whose nodes are built at once.
PIECE = 1 << 17
ANSWER = pa.schema(
    [("chunk", pa.int32()), ("part", pa.int32()), ("values", pa.binary()), ("tokens", pa.int64()), ("vocabulary", pa.int64())]
)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0, by Stirling's series above 7."""
    shift = sum(np.log(x + k) for k in range(7))
    y = x + 7
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


# Most contexts have few bits, so the logarithms for small counts are looked up.
SMALL = 1 << 12
LOG_HALVES, LOG_WHOLES = (log_gamma(np.arange(SMALL) + more) for more in (0.5, 1.0))


def looked_up(counts: np.ndarray, known: np.ndarray, more: float) -> np.ndarray:
    """Logarithm of the gamma function of counts + more."""
    large = counts >= SMALL
    out = known[np.where(large, 0, counts).astype(np.int64)]
    out[large] = log_gamma(counts[large] + more)
    return out


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimate gives to so many zeros and ones."""
    return looked_up(zeros, LOG_HALVES, 0.5) + looked_up(ones, LOG_HALVES, 0.5) - looked_up(zeros + ones, LOG_WHOLES, 1.0) - np.log(np.pi)


class Tokens:
    """The byte strings and words of a chunk's documents."""

    def __init__(self, table: pa.Table, held_out: Callable[[int | None], bool]) -> None:
        self.doc_ids, _, texts = in_order(table)
        self.held_out = np.array([held_out(d) for d in self.doc_ids], bool)
        words = [text.lower().split() for text in texts]
        counts = np.array([len(w) for w in words])
        joined = [b" ".join(w) for w in words]
        pad, end = bytes([END]) * DEPTH, bytes([END])
        raw = b"".join([part for text in joined for part in (pad, text, end)])
        stream = np.frombuffer(raw, np.uint8)
        self.sizes = np.array([len(text) + 1 for text in joined])
        # The eight bytes from each place on, as a number: DEPTH context bytes, the nearest one highest, then the next byte.
        ahead = np.ndarray(len(stream) - DEPTH, "<u8", raw + bytes(8), strides=(1,))
        keys = ahead << np.uint64(8 * (8 - DEPTH))
        keys >>= np.uint64(8 * (7 - DEPTH))
        keys |= stream[DEPTH:]
        # Places whose next byte is padding belong to no document.
        own = np.ones(len(keys), bool)
        ends = np.cumsum(self.sizes + DEPTH)[:-1] - DEPTH
        own[(ends[:, None] + np.arange(DEPTH)).ravel()] = False
        self.keys = keys[own]
        word = (stream != 32) & (stream != END)
        # The padding before and the end mark after each text are no words, so starts and ends take turns.
        edges = np.flatnonzero(word[1:] != word[:-1]) + 1
        hashes = span_hashes(stream, edges[::2], edges[1::2])
        # The end mark is a word of its own, hash zero.
        self.words = np.concatenate([hashes, np.zeros(len(counts), np.uint64)])
        self.word_doc = np.concatenate([np.repeat(np.arange(len(counts)), counts), np.arange(len(counts))])


def branch_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    """The task that owns the last two context bytes of each key."""
    return ((keys >> np.uint64(8 * (DEPTH - 1))) * np.uint64(40503) % np.uint64(65536) % np.uint64(ranges)).astype(np.int64)


def owner_of(words: np.ndarray, ranges: int) -> np.ndarray:
    return (words % np.uint64(ranges)).astype(np.int64) + ranges


def _starts(ascending: np.ndarray) -> np.ndarray:
    """Where each distinct value begins."""
    return np.flatnonzero(np.concatenate([np.ones(min(1, len(ascending)), bool), ascending[1:] != ascending[:-1]]))


def _grouped(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys ascending with the sums of their values."""
    # Most keys come in long ascending runs, which a stable sort only merges.
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = _starts(keys)
    return keys[starts], *(np.add.reduceat(v[order].astype(np.float64), starts) for v in values)


def _counted(keys: np.ndarray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys ascending and how often each is among those to learn from."""
    known, other = np.sort(keys[learn]), np.sort(keys[~learn])
    starts = _starts(known)
    often, known = np.diff(starts, append=len(known)), known[starts]
    distinct = np.sort(np.concatenate([known, other[_starts(other)]]))
    distinct = distinct[_starts(distinct)]
    counts = np.zeros(len(distinct), np.int64)
    counts[np.searchsorted(distinct, known)] = often
    return distinct, counts


def _sums(keys: np.ndarray, sizes: np.ndarray, values_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Per document, with so many of the keys each, the sum of its keys' values; values_of gets all distinct keys, ascending.

    A key's highest byte is free. Up to 256 documents at a time put their number below the
    key, so one plain sort brings equal keys together and still tells whose they are.
    """
    ends = np.concatenate([[0], np.cumsum(sizes)])
    blocks = []
    for first in range(0, len(sizes), 256):
        last = min(first + 256, len(sizes))
        block = keys[ends[first] : ends[last]] << np.uint64(8)
        block |= np.repeat(np.arange(last - first, dtype=np.uint8), sizes[first:last])
        block.sort()
        starts = _starts(block >> np.uint64(8))
        blocks.append((block.astype(np.uint8), block[starts] >> np.uint64(8), np.diff(starts, append=len(block))))
    distinct = np.sort(np.concatenate([found for _, found, _ in blocks]))
    distinct = distinct[_starts(distinct)]
    values = values_of(distinct)
    return np.concatenate(
        [
            np.bincount(doc, np.repeat(values[np.searchsorted(distinct, found)], often), min(256, len(sizes) - 256 * k))
            for k, (doc, found, often) in enumerate(blocks)
        ]
    )


@dataclass
class Nodes:
    """The nodes of one depth and one bit place: contexts with the bits of the next byte so far."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    def predict(self, keys: np.ndarray, bit: np.ndarray, below: np.ndarray) -> np.ndarray:
        """Probability of each bit, given that of the longer contexts; NaN for a context never seen."""
        at = np.searchsorted(self.keys, keys)
        total = self.zeros[at] + self.ones[at]
        own = (np.where(bit, self.ones[at], self.zeros[at]) + 0.5) / (total + 1)
        share = self.own_share[at]
        return np.where(total == 0, np.nan, np.where(np.isnan(below), own, share * own + (1 - share) * below))


def nodes_of(strings: np.ndarray, counts: np.ndarray, bit: int, below: tuple[np.ndarray, np.ndarray] | None) -> Nodes:
    """Nodes for strings (context bytes, then the next byte), and the log weights of the nodes below by their parents' keys."""
    one = (strings >> np.uint64(7 - bit)) & np.uint64(1) == 1
    keys, zeros, ones = _grouped(strings >> np.uint64(8 - bit), np.where(one, 0, counts), np.where(one, counts, 0))
    own = log_kt(zeros, ones)
    if below is None:
        return Nodes(keys, zeros, ones, own, np.ones(len(keys)))
    children = np.bincount(np.searchsorted(keys, below[0]), below[1], len(keys))
    weighted = np.logaddexp(own, children) - np.log(2)
    return Nodes(keys, zeros, ones, weighted, np.exp(own - np.log(2) - weighted))


def shorter(keys: np.ndarray, bits: int) -> np.ndarray:
    """Keys without their furthest context byte, which stands just above the last ``bits`` bits."""
    low = np.uint64((1 << bits) - 1)
    return ((keys >> np.uint64(bits + 8)) << np.uint64(bits)) | (keys & low)


def build(strings: np.ndarray, counts: np.ndarray, deepest: int, shallowest: int, below: list | None = None) -> dict[tuple[int, int], Nodes]:
    """All nodes from the deepest to the shallowest number of context bytes, by (depth, bit)."""
    tree = {}
    below = below or [None] * 8
    for depth in range(deepest, shallowest - 1, -1):
        for bit in range(8):
            nodes = tree[depth, bit] = nodes_of(strings, counts, bit, below[bit])
            below[bit] = (shorter(nodes.keys, bit), nodes.log_weighted) if depth else None
        if depth > shallowest:
            strings, counts = _grouped(shorter(strings, 8), counts)
    return tree


def predict(tree: dict[tuple[int, int], Nodes], strings: np.ndarray, deepest: int, shallowest: int, start: np.ndarray | None = None) -> np.ndarray:
    """Probability of each string's bits by the nodes of these depths, as eight columns."""
    out = np.full((len(strings), 8), np.nan) if start is None else start
    for bit in range(8):
        one = (strings >> np.uint64(7 - bit)) & np.uint64(1) == 1
        keys = strings >> np.uint64(8 - bit)
        for depth in range(deepest, shallowest - 1, -1):
            out[:, bit] = tree[depth, bit].predict(keys, one, out[:, bit])
            keys = shorter(keys, bit) if depth else keys
    # Bits that not even the root has seen are even chances.
    return np.where(np.isnan(out), 0.5, out) if shallowest == 0 else out


def branches(strings: np.ndarray) -> Iterator[slice]:
    """Ascending strings in pieces of about PIECE, never parting those with the same last two context bytes."""
    last_two = strings >> np.uint64(8 * (DEPTH - 1))
    starts = np.concatenate([[0], np.flatnonzero(np.diff(last_two)) + 1])
    starts = starts[np.concatenate([[True], np.diff(starts // PIECE) > 0])]
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(strings)], strict=True):
        yield slice(start, end)


def _sent(chunk: int, keys: np.ndarray, counts: np.ndarray, parts: np.ndarray) -> list[tuple[int, int, bytes, bytes]]:
    order = np.argsort(parts, kind="stable")
    cuts = np.flatnonzero(np.diff(parts[order])) + 1
    return [(chunk, int(parts[at[0]]), pack(keys[at]), pack_numbers(counts[at])) for at in np.split(order, cuts) if len(at)]


def score_texts(docs: DataFrame, held_out: Callable[[int | None], bool], chunk_bytes: int = 6 << 20) -> DataFrame:
    """Per document: held_out, its token figures, and its log10 probability by token counts (base_score) and by the tree (score).

    held_out: whether the document with this id is kept out of the training text.
    """
    chunks = in_chunks(docs, chunk_bytes)
    ranges = chunks.count

    def ask(table: pa.Table) -> pa.Table:
        own = Tokens(table, held_out)
        learn = ~own.held_out
        strings, count = _counted(own.keys, np.repeat(learn, own.sizes))
        words, seen = _counted(own.words, learn[own.word_doc])
        chunk = table["chunk"][0].as_py()
        rows = _sent(chunk, strings, count, branch_of(strings, ranges)) + _sent(chunk, words, seen, owner_of(words, ranges))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int32(), pa.binary(), pa.binary()), strict=True)], names=["chunk", "part", "keys", "counts"])

    asked = chunks.docs.groupBy("chunk").applyInArrow(ask, "chunk int, part int, keys binary, counts binary")

    def merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return _grouped(np.concatenate([unpack(x.as_py()) for x in table["keys"]]), np.concatenate([unpack_numbers(x.as_py()) for x in table["counts"]]))

    def top(table: pa.Table) -> pa.Table:
        """What the nodes above need: counts by the last two context bytes and the log weights there; for words, totals."""
        keys, counts = merged(table)
        if table["part"][0].as_py() >= ranges:
            rows = [(-1, int((counts > 0).sum()), counts.sum())]
        else:
            rows = []
            for piece in branches(keys):
                tree, strings, seen = build(keys[piece], counts[piece], DEPTH, 2), keys[piece], counts[piece]
                for _ in range(DEPTH - 2):
                    strings, seen = _grouped(shorter(strings, 8), seen)
                rows += [(8, k, v) for k, v in zip(strings.tolist(), seen.tolist(), strict=True)]
                rows += [(b, k, v) for b in range(8) for k, v in zip(tree[2, b].keys.tolist(), tree[2, b].log_weighted.tolist(), strict=True)]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int64(), pa.float64()), strict=True)], names=["bit", "key", "value"])

    def crown(table: pa.Table) -> pa.Table:
        """The nodes of no and of one context byte, and the corpus totals, as one row."""
        bit, key, value, n = (table[c].to_numpy() for c in ("bit", "key", "value", "n"))
        pairs = _grouped(key[bit == 8].astype(np.uint64), value[bit == 8])
        below = [(shorter(key[bit == b].astype(np.uint64), b), value[bit == b]) for b in range(8)]
        nodes = pickle.dumps(build(*_grouped(shorter(pairs[0], 8), pairs[1]), 1, 0, below))
        tokens, vocabulary = int(value[bit == -1].sum()), int((key * n)[bit == -1].sum())
        return pa.table({"nodes": pa.array([nodes], pa.binary()), "tokens": [tokens], "vocabulary": [vocabulary]})

    # One task gets at most 2^16 contexts of two bytes with 2^9 rows each, however long the corpus.
    top_nodes = (
        asked.groupBy("part")
        .applyInArrow(top, "bit int, key long, value double")
        .groupBy("bit", "key")
        .agg(F.sum("value").alias("value"), F.count("*").alias("n"))
        .withColumn("all", F.lit(0))
        .groupBy("all")
        .applyInArrow(crown, "nodes binary, tokens long, vocabulary long")
    )
    # Each task that answers needs a copy; many tasks make them, next to the numbers of the key ranges.
    parts = docs.sparkSession.range(2 * ranges).select(F.col("id").cast("int").alias("part"))
    crowns = parts.crossJoin(F.broadcast(top_nodes)).select(
        "part", F.when(F.col("part") < ranges, F.col("nodes")).alias("nodes"), "tokens", "vocabulary"
    )

    def answer(table: pa.Table, crowns: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table([pa.array([], f.type) for f in ANSWER], schema=ANSWER)
        keys, counts = merged(table)
        above = crowns.to_pylist()[0]
        if table["part"][0].as_py() >= ranges:
            values = counts.astype(np.int64)
        else:
            crown, values = pickle.loads(above["nodes"]), np.empty(len(keys), np.float32)
            for piece in branches(keys):
                strings = keys[piece]
                bits = predict(build(strings, counts[piece], DEPTH, 2), strings, DEPTH, 2)
                for _ in range(DEPTH - 1):
                    strings = shorter(strings, 8)
                values[piece] = np.log10(predict(crown, strings, 1, 0, bits)).sum(axis=1)
            values = values.view(np.int32)
        own = [pack_numbers(values[np.searchsorted(keys, unpack(x.as_py()))]) for x in table["keys"]]
        totals = [[above[c]] * len(own) for c in ("tokens", "vocabulary")]
        return pa.table([table["chunk"], table["part"], pa.array(own, pa.binary()), *map(pa.array, totals)], schema=ANSWER)

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        own = Tokens(table, held_out)
        values = dict(zip(answers["part"].to_pylist(), answers["values"].to_pylist(), strict=True))
        train_tokens, vocabulary = answers["tokens"][0].as_py(), answers["vocabulary"][0].as_py()

        def answered(distinct: np.ndarray, part_of: Callable[[np.ndarray, int], np.ndarray]) -> np.ndarray:
            order = np.argsort(part := part_of(distinct, ranges), kind="stable")
            out = np.empty(len(distinct), np.int64)
            out[order] = np.concatenate([unpack_numbers(values[p]) for p in np.unique(part).tolist()])
            return out

        size = len(own.doc_ids)
        words, spot = np.unique(own.words, return_inverse=True)
        counts = answered(words, owner_of)[spot]
        base = np.log10((counts + 1) / (train_tokens + vocabulary + 1))
        return pa.table(
            {
                "doc_id": pa.array(own.doc_ids, pa.int64()),
                "held_out": own.held_out,
                "n_tokens": np.bincount(own.word_doc, minlength=size),
                "n_known": np.bincount(own.word_doc[counts > 0], minlength=size),
                "train_tokens": np.full(size, train_tokens),
                "base_score": np.bincount(own.word_doc, base, size),
                "score": _sums(own.keys, own.sizes, lambda keys: answered(keys, branch_of).astype(np.int32).view(np.float32)),
                "n_bytes": own.sizes,
            }
        )

    answers = (
        asked.groupBy("part")
        .cogroup(crowns.groupBy("part"))
        .applyInArrow(answer, "chunk int, part int, values binary, tokens long, vocabulary long")
    )
    return (
        chunks.docs.groupBy("chunk")
        .cogroup(answers.groupBy("chunk"))
        .applyInArrow(
            finish,
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, n_bytes long",
        )
    )


def document_scores(docs: DataFrame) -> DataFrame:
    """Log10 probability of every document; a seventh of the ids, by checksum, is held out, and bits per byte are added."""
    scored = score_texts(docs, lambda doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", (-F.col("score") / F.lit(np.log10(2).item()) / F.col("n_bytes")).alias("bits_per_byte")
    )
