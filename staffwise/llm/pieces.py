"""SentencePiece encoding that keeps the source bytes of every piece, and decoding.

A text is first normalised: at each character the longest key of the model's compiled
character map is replaced, and every normalised byte records the source byte it came
from. The normalised text is cut into BPE pieces, and their ends are projected through
that record to byte spans of the original text.

Defined results for unusual rows: a null text counts as empty and gives only the begin
and end ids; repeated rows and ids are encoded one by one; other columns take no part.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
# Words whose ids a worker remembers; it starts afresh when they are this many.
REMEMBERED_WORDS = 400_000


def read_char_map(blob: bytes) -> dict[str, str]:
    """The replacements of a compiled character map.

    The blob holds the byte length of a double-array trie, the trie and the
    replacements, each ended by a zero byte. A trie unit has its label in the low 8
    bits, a flag for keys that end here in bit 8, and the offset of its children in
    the high 22 bits, scaled by 256 if bit 9 is set. A key's value is the place of
    its replacement.
    """
    if not blob:
        return {}
    size = int.from_bytes(blob[:4], "little")
    units = np.frombuffer(blob, "<u4", size // 4, 4)
    texts = blob[4 + size :]
    labels = np.arange(1, 256, dtype=np.uint32)
    found = {}
    children = lambda at, unit: at ^ ((unit >> 10) << ((unit & 512) >> 6))
    open_nodes = [(b"", children(0, int(units[0])))]
    while open_nodes:
        key, base = open_nodes.pop()
        spots = base ^ labels
        inside = spots < len(units)
        hits = labels[inside][(units[spots[inside]] & 0x800000FF) == labels[inside]]
        for label in hits.tolist():
            at = base ^ label
            unit = int(units[at])
            below = children(at, unit)
            longer = key + bytes([label])
            if unit & 256:
                start = int(units[below]) & 0x7FFFFFFF
                found[longer.decode()] = texts[start : texts.index(b"\0", start)].decode()
            open_nodes.append((longer, below))
    return found


class PieceCoder:
    """Encodes and decodes like the model's own library, with spans."""

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        if proto.trainer_spec.model_type != 2 or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only BPE models that mark a word at its start are supported")
        spec = proto.normalizer_spec
        self.replacements = read_char_map(spec.precompiled_charsmap)
        self.longest = max(map(len, self.replacements), default=0)
        firsts = "".join(sorted({k[0] for k in self.replacements}))
        self.may_start = re.compile(f"[{re.escape(firsts)}]") if firsts else None
        self.add_prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        # The cutter gets text that is normalised already.
        spec.precompiled_charsmap = b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self.cutter = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.begin, self.end = (i.to_bytes(4, "little") for i in (self.cutter.bos_id(), self.cutter.eos_id()))
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.pieces = [
            bytes([int(p.piece[3:5], 16)])
            if p.type == kinds.BYTE
            else b""
            if p.type == kinds.CONTROL
            else p.piece.encode()
            for p in proto.pieces
        ]
        self.widths = np.array([len(p) for p in self.pieces], dtype=np.int32)
        self.shown = [p.replace(SPACE.encode(), b" ") for p in self.pieces]
        # No piece of most models goes on past the end of a word, so that words can be cut one by one.
        within_words = not any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if within_words else "(?s).+")
        self.known: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its UTF-8 bytes and its end the source byte it came from."""
        raw = text.encode()
        source = np.arange(len(raw) + 1, dtype=np.int32)
        if self.may_start and self.may_start.search(text):
            text, source = self._replace(text)
        if self.squeeze:
            text, source = self._squeeze(text, source)
        if not text:
            return "", np.array([len(raw)], dtype=np.int32)
        widths = np.where(np.frombuffer(text.encode(), np.uint8) == 32, 3, 1)
        source = np.concatenate([np.repeat(source[:-1], widths), source[-1:]])
        text = text.replace(" ", SPACE)
        if self.add_prefix:
            text, source = SPACE + text, np.concatenate([np.full(3, source[0], np.int32), source])
        return text, source

    def _replace(self, text: str) -> tuple[str, np.ndarray]:
        """Longest-prefix replacement from left to right."""
        out, froms, at, offset = [], [], 0, 0
        while at < len(text):
            match = self.may_start.search(text, at)
            stop = match.start() if match else len(text)
            if stop > at:
                plain = text[at:stop]
                width = len(plain.encode())
                out.append(plain)
                froms.append(np.arange(offset, offset + width, dtype=np.int32))
                at, offset = stop, offset + width
                continue
            key = next(
                (k for n in range(min(self.longest, len(text) - at), 0, -1) if (k := text[at : at + n]) in self.replacements),
                None,
            )
            source = text[at] if key is None else key
            new = source if key is None else self.replacements[key]
            width = len(source.encode())
            out.append(new)
            froms.append(
                np.arange(offset, offset + width, dtype=np.int32)
                if key is None
                else np.full(len(new.encode()), offset, np.int32)
            )
            at, offset = at + len(source), offset + width
        return "".join(out), np.concatenate([*froms, np.array([offset], np.int32)])

    @staticmethod
    def _squeeze(text: str, source: np.ndarray) -> tuple[str, np.ndarray]:
        """Without spaces at either end and with single spaces inside."""
        raw = np.frombuffer(text.encode(), np.uint8)
        space = raw == 32
        keep = ~space | (~np.concatenate([[True], space[:-1]]) & space)
        filled = np.flatnonzero(~space)
        last = filled[-1] + 1 if len(filled) else 0
        keep[last:] = False
        return raw[keep].tobytes().decode(), np.concatenate([source[:-1][keep], source[last : last + 1]])

    def learn(self, words: set[str]) -> None:
        """Cut the words that are not known yet, all in one call."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known, new = {}, list(words)
        for word, ids in zip(new, self.cutter.encode(new, num_threads=1) if new else [], strict=True):
            self.known[word] = array("I", ids).tobytes()

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text its ids with begin and end, and the source byte at which each piece ends.

        A piece starts where the one before it ends; begin and end ids are empty spans.
        """
        ready = [self.normalise(text) for text in texts]
        words = [self.words.findall(normalised) for normalised, _ in ready]
        self.learn(set().union(*words))
        for own, (_, source) in zip(words, ready, strict=True):
            ids = np.frombuffer(b"".join([self.begin, *map(self.known.__getitem__, own), self.end]), "<u4")
            at = np.cumsum(self.widths[ids])
            yield ids, source[at]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that form no character become U+FFFD."""
        raw = b"".join(map(self.shown.__getitem__, ids.tolist()))
        if self.add_prefix or self.squeeze:
            raw = raw.removeprefix(b" ")
        return raw.decode("utf-8", "replace")


@lru_cache(maxsize=4)
def coder_of(model: bytes) -> PieceCoder:
    """One coder per worker and model, with the words it has seen."""
    return PieceCoder(model)


def load_model(folder: str | None = None) -> bytes:
    """The model file of a tokenizer folder, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return f.read()


def _groups(texts: list[str], most: int = 1 << 21) -> Iterator[list[str]]:
    """The texts in order, in groups of about so many characters, to bound what is held at once."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= most:
            yield group
            group, size = [], 0
    if group:
        yield group


def encoded(docs: DataFrame, model: bytes, schema: str, row: Callable[[PieceCoder, str, np.ndarray, np.ndarray], tuple]) -> DataFrame:
    """doc_id and what row(coder, text, ids, ends) makes of every document, under the columns of schema."""
    fields = _parse_datatype_string(f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {schema}")
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_of(model)
        for batch in batches:
            at = 0
            for texts in _groups([text or "" for text in batch["text"].to_pylist()]):
                made = [row(coder, text, *found) for text, found in zip(texts, coder.encode(texts), strict=True)]
                columns = [batch["doc_id"].slice(at, len(texts)), *map(list, zip(*made, strict=True))]
                at += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) if isinstance(c, list) else c for c, f in zip(columns, arrow, strict=True)], schema=arrow
                )

    return docs.select("doc_id", "text").mapInArrow(run, fields)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids, ends (source byte where each piece ends) and the decoded text of every document."""
    return encoded(
        docs,
        model,
        "ids array<int>, ends array<int>, decoded string",
        lambda coder, text, ids, ends: (ids.astype(np.int32), ends, coder.decode(ids)),
    )


def document_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document the number of ids, checksums of the ids and of the decoded text, and the source bytes the spans cover."""
    return encoded(
        docs,
        model,
        "n_tokens long, ids_sha256 string, decoded_sha256 string, n_source_bytes long",
        lambda coder, text, ids, ends: (
            len(ids),
            hashlib.sha256(ids.tobytes()).hexdigest(),
            hashlib.sha256(coder.decode(ids).encode()).hexdigest(),
            int(ends[-1] - ends[0]),
        ),
    )
