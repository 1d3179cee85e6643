"""Toxicity by compression distance between two zstandard dictionaries.

One dictionary is trained on ordinary text. The other starts from the same bytes and
adds a dictionary trained on what sets toxic text apart: words around 4-byte strings
that are far more frequent in toxic documents. A window of text that compresses better
with the second one than with the first looks toxic. A document's window savings are
turned into a probability by a logistic curve, calibrated on labelled documents that the
dictionaries have not seen.

Fitting uses a bounded sample of labelled rows; scoring reads every text whole.

Defined results for unusual rows: a null or empty text is one empty window and gets the
score of a text without savings; rows with unknown labels are not learned from; with no
toxic labels at all, every score is near 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 64
LEVEL = 9
GRAM = 4
ORDINARY_BYTES = 4096
TOXIC_BYTES = 1024


@dataclass(frozen=True)
class ToxicityModel:
    """The two dictionaries and the logistic curve over a document's savings."""

    ordinary: bytes
    toxic: bytes
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def scores(self, texts: Iterator[str | None]) -> np.ndarray:
        found = savings(self.ordinary, self.toxic, texts)
        return 1 / (1 + np.exp(-np.clip(_design(found, self.mean, self.scale) @ self.weights, -500, 500)))


def _design(found: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(found)), (found - mean) / scale])


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False, write_dict_id=False)


def savings(ordinary: bytes, toxic: bytes, texts: Iterator[str | None]) -> np.ndarray:
    """Per text, bytes that the toxic dictionary saves: best window, best 3, best 5, mean, windows saving 3 or more, sum above 2."""
    plain, marked = _compressor(ordinary).compress, _compressor(toxic).compress
    out = []
    for text in texts:
        raw = (text or "").lower().encode()
        windows = [raw[i : i + WINDOW] for i in range(0, max(1, len(raw)), WINDOW)]
        saved = np.sort([len(plain(w)) - len(marked(w)) for w in windows])[::-1]
        out.append((saved[0], saved[:3].mean(), saved[:5].mean(), saved.mean(), (saved >= 3).sum(), np.maximum(saved - 2, 0).sum()))
    return np.array(out, dtype=float).reshape(-1, 6)


def _grams(raw: bytes) -> np.ndarray:
    padded = np.frombuffer(raw, np.uint8).astype(np.uint32)
    count = max(0, len(padded) - GRAM + 1)
    return sum((padded[j : j + count] << np.uint32(8 * (GRAM - 1 - j)) for j in range(GRAM)), np.zeros(count, np.uint32))


def _telling_words(
    toxic: list[bytes], ordinary: list[bytes], ratio: float = 8, least_share: float = 0.003, least_texts: int = 5
) -> list[bytes]:
    """Words of the toxic texts that hold a byte string ``ratio`` times as frequent there as in ordinary ones."""

    def counted(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(np.concatenate([np.unique(_grams(t)) for t in texts] or [np.empty(0, np.uint32)]), return_counts=True)

    (grams, often), (others, seen) = counted(toxic), counted(ordinary)
    in_others = np.zeros(len(grams))
    both, a, b = np.intersect1d(grams, others, return_indices=True)
    in_others[a] = seen[b]
    share, other_share = (often + 0.5) / (len(toxic) + 1), (in_others + 0.5) / (len(ordinary) + 1)
    telling = grams[(often >= max(least_texts, least_share * len(toxic))) & (share >= ratio * other_share)]
    words = []
    for text in toxic:
        done = 0
        for at in np.flatnonzero(np.isin(_grams(text), telling)).tolist():
            if at >= done:
                start, end = text.rfind(b" ", 0, at + 2) + 1, text.find(b" ", at + GRAM - 1)
                done = len(text) if end < 0 else end
                words.append(b" " + text[start:done])
    return words


def _dictionary(size: int, samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def fit(dictionary_texts: list[tuple[str, int]], calibration_texts: list[tuple[str, int]]) -> ToxicityModel:
    """A model from (text, label) rows for the dictionaries and others for the curve."""
    of = lambda label: sorted({t.lower().encode() for t, y in dictionary_texts if y == label})
    ordinary, toxic = of(0), of(1)
    windows = [t[i : i + WINDOW] for t in ordinary for i in range(0, len(t), WINDOW)]
    base = _dictionary(ORDINARY_BYTES, windows[:: max(1, len(windows) // 40_000)])
    words = _telling_words(toxic, ordinary)
    marked = _dictionary(TOXIC_BYTES, [b"".join(words[i : i + 6]) for i in range(0, len(words), 6)]) + base
    found = savings(base, marked, (t for t, _ in calibration_texts))
    labels = np.array([y for _, y in calibration_texts], dtype=float)
    mean = found.mean(axis=0) if len(found) else np.zeros(6)
    scale = found.std(axis=0) + 1e-9 if len(found) else np.ones(6)
    design, weights = _design(found, mean, scale), np.zeros(7)
    # With few labels the small penalty keeps the curve flat; the intercept starts below one half.
    weights[0] = -1.0
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -500, 500)))
        slope = design.T @ (design * (p * (1 - p) + 1e-6)[:, None]) + 0.1 * np.eye(7)
        weights = weights + np.linalg.solve(slope, design.T @ (labels - p) - 0.1 * weights)
    return ToxicityModel(base, marked, mean, scale, weights)


def fit_on_labels(
    docs: DataFrame, labels: DataFrame, learn: Column, per_class: int = 1500, calibration: int = 3000, longest: int = 50_000
) -> ToxicityModel:
    """Fit on labelled documents for which ``learn``, a condition on doc_id, holds.

    per_class: texts of each label for the dictionaries. calibration: other texts for the
    curve. longest: characters of the longest text learned from. These bound what is
    gathered on the driver; the rows are the first in an order by a hash of their ids.
    """
    known = labels.where(learn & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    spot = F.xxhash64("doc_id", F.lit("sample"))
    for_curve = F.pmod(spot, F.lit(3)) == 0

    def first(rows: DataFrame, n: int) -> DataFrame:
        return rows.orderBy(spot).limit(n)

    picked = first(known.where(for_curve), calibration).withColumn("use", F.lit("curve"))
    for label in (0, 1):
        picked = picked.union(first(known.where(~for_curve & (F.col("toxic") == label)), per_class).withColumn("use", F.lit("dictionary")))
    rows = (
        docs.select("doc_id", "text")
        .where(F.length("text") <= longest)
        .join(F.broadcast(picked), "doc_id")
        .select("text", "toxic", "use", "doc_id")
        .collect()
    )
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    take = lambda use: [(r["text"], r["toxic"]) for r in rows if r["use"] == use]
    return fit(take("dictionary"), take("curve"))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score, between 0 and 1, of every document."""

    @F.pandas_udf("double")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for text in texts:
            yield pd.Series(model.scores(iter(text)))

    return docs.select("doc_id", of("text").alias("score"))


def document_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids, by checksum, is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scored = score(docs, fit_on_labels(docs, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
