"""Benchmark decontamination that also finds questions with other numbers, names or units.

Texts are reduced to templates: numbers, units after a number and names become typed
placeholders, and other words lose case and punctuation. Windows of template words are
joined by hash with those of the benchmark. Along each alignment of a document with an
item, every value of the item must stand for one value of the document throughout; then
the matched windows count towards the share of the item that the document holds.

Defined results for unusual rows: null and empty texts match nothing; repeated rows are
one document, different texts with one id or none are matched each by itself; an item
shorter than a window is one window, compared with as many words of the documents;
windows with fewer than min_words ordinary words say too little and are left out. Other
columns take no part.
Items with one such window or none are also found word for word, without case and
punctuation, however short they are: an item of one word is in every text with that word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.llm.bit_filters import bits_of, is_set
from staffwise.llm.hashing import BASE, mixed, span_hashes

# Units of measure, money and time that may follow a number.
UNITS = frozenset(
    "mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg t lb lbs oz gram grams ton tons ml l liter"
    " liters litre litres gallon gallons s sec second seconds min minute minutes h hr hour hours day days week weeks month"
    " months year years percent degrees dollar dollars cent cents euro euros pound pounds mph kmh w kw v hz".split()
)
# Numbers written as words, alone or joined by hyphens.
NUMBER_WORDS = frozenset(
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen"
    " twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen".split()
)
# Words that are no names with a capital either, as at the start of a sentence.
NO_NAMES = frozenset(
    "a an the this that these those i you he she it we they my your his her its our their there here who whom whose what which when where why how"
    " is are was were be been am do does did has have had can could will would shall should may might must and or but if then so as than because while"
    " after before during until since in on at by for from of to with without into over under between about not no all each every some any both many"
    " much more most few other another let".split()
)
NUMBER = re.compile(r"[$£€+-]*\d[\d.,:/]*[%a-z]{0,3}")
EDGE = b""".,;:!?"'()[]{}*"""
WORD_BITS = np.uint64(2**64 - 16)
IS_NAME, IS_NUMBER, IS_UNIT, IS_EMPTY = 1, 2, 4, 8
NAME_CODE, NUMBER_CODE, UNIT_CODE = (np.uint64(k << 4) for k in (1, 2, 3))
REMEMBERED_WORDS = 300_000


class WordCodes(dict):
    """Hash of each word's bare form with its traits in the low four bits."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        text = word.strip(EDGE).decode()
        low = text.lower()
        code = xxhash.xxh64_intdigest(low) & ~15
        if text[:1] != low[:1] and low not in NO_NAMES:
            code |= IS_NAME
        # Most words have letters only, so there are no digits or hyphens to look for.
        if low in NUMBER_WORDS or not low.isalpha() and (NUMBER.fullmatch(low) or NUMBER_WORDS.issuperset(low.split("-"))):
            code |= IS_NUMBER
        if low in UNITS:
            code |= IS_UNIT
        if not text:
            code |= IS_EMPTY
        self[word] = code
        return code


def template(words: list[bytes], codes: WordCodes) -> tuple[np.ndarray, np.ndarray]:
    """The template's word codes, and which of them are placeholders or mere punctuation."""
    found = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    before = np.concatenate([np.zeros(1, np.uint64), found[:-1]])
    number = found & np.uint64(IS_NUMBER) != 0
    unit = (found & np.uint64(IS_UNIT) != 0) & (before & np.uint64(IS_NUMBER) != 0)
    name = (found & np.uint64(IS_NAME) != 0) & ~number
    code = np.where(number, NUMBER_CODE, np.where(unit, UNIT_CODE, np.where(name, NAME_CODE, found & WORD_BITS)))
    return code, number | unit | name | (found & np.uint64(IS_EMPTY) != 0)


def template_windows(code: np.ndarray, slot: np.ndarray, width: int, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of a template's windows of so many words that have enough ordinary ones."""
    count = len(code) - width + 1
    if count < 1 or not width:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    spread, total = mixed(code), np.zeros(count, np.uint64)
    for j in range(width):
        # The powers of the factor tell the places of a window apart.
        total *= np.uint64(BASE)
        total += spread[j : j + count]
    slots = np.concatenate([[0], np.cumsum(slot)])
    places = np.flatnonzero(width - (slots[width:] - slots[:count]) >= min_words)
    return places, mixed(total[places])


WINDOW_ROWS = "digest long, width int, place int, window long, slots array<string>"


def _windows_of(docs: DataFrame, key: str, widths: list[int], min_words: int, bits: np.ndarray | None) -> DataFrame:
    """A row per template window, with a digest of its text; with bits, only of windows whose bit is set.

    Without bits, the rows are benchmark items: one shorter than the only width is one window.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            rows: list[tuple] = []
            for at, text in enumerate(batch["text"]):
                raw = (text.as_py() or "").encode()
                words = raw.split()
                code, slot = template(words, codes)
                digest = None
                for width in widths if bits is not None else [min(widths[0], len(words))]:
                    places, hashes = template_windows(code, slot, width, min_words)
                    if bits is not None:
                        some = is_set(bits, hashes)
                        places, hashes = places[some], hashes[some]
                    if digest is None and len(places):
                        digest = xxhash.xxh64_intdigest(raw) - 2**63
                    for place, window in zip(places.tolist(), hashes.view(np.int64).tolist(), strict=True):
                        inside = (np.flatnonzero(slot[place : place + width]) + place).tolist()
                        rows.append((at, digest, width, place, window, [words[i].strip(EDGE).decode() for i in inside]))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays(
                [batch[key].take(pa.array(columns[0], pa.int64())), *map(pa.array, columns[1:], kinds)],
                names=[key, "digest", "width", "place", "window", "slots"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(run, f"{key} {kind}, {WINDOW_ROWS}")


def word_runs(text: str | None, lengths: list[int] | None = None) -> tuple[int, np.ndarray]:
    """The number of words, and hashes of all runs of so many words, or of all words together, without case and punctuation."""
    words = [bare for word in (text or "").lower().encode().split() if (bare := word.strip(EDGE))]
    sizes = np.array([len(word) for word in words], np.int64)
    ends = np.cumsum(sizes + 1) - 1
    raw = np.frombuffer(b" ".join(words), np.uint8)
    runs = [span_hashes(raw, (ends - sizes)[: len(words) - n + 1], ends[n - 1 :]) for n in lengths or [len(words)] if 0 < n <= len(words)]
    return len(words), np.concatenate([np.empty(0, np.uint64), *runs])


def exact_matches(docs: DataFrame, benchmark: DataFrame, size: int, min_words: int) -> DataFrame | None:
    """doc_id and item_id where a document has all words of an item with one template window or none; None without such items."""

    def of_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            rows = []
            for at, text in enumerate(batch["text"].to_pylist()):
                code, slot = template((text or "").encode().split(), codes)
                if len(template_windows(code, slot, min(size, len(code)), min_words)[0]) <= 1:
                    count, runs = word_runs(text)
                    rows += [(at, count, run) for run in runs.view(np.int64).tolist()]
            at, counts, runs = zip(*rows, strict=True) if rows else ((), (), ())
            columns = [batch["item_id"].take(pa.array(at, pa.int64())), pa.array(counts, pa.int32()), pa.array(runs, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["item_id", "n_words", "run"])

    items = benchmark.select("item_id", "text").mapInArrow(
        of_items, f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, n_words int, run long"
    )
    lengths = [row["n_words"] for row in items.select("n_words").distinct().collect()]
    if not lengths:
        return None
    bits = bits_of(items, "run")

    def of_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(runs[is_set(bits, runs)]) for runs in (word_runs(text.as_py(), lengths)[1] for text in batch["text"])]
            at = np.repeat(np.arange(len(found)), [len(runs) for runs in found])
            runs = np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(at, pa.int64())), pa.array(runs)], names=["doc_id", "run"])

    runs = docs.select("doc_id", "text").mapInArrow(of_docs, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, run long")
    return runs.join(items, "run").select("doc_id", "item_id").distinct()


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, size: int = 8, min_words: int = 4, least_share: float = 0.5) -> DataFrame:
    """doc_id, item_id, share of the item's windows found, and whether values were exchanged, for every contaminated document.

    size: template words of a window. least_share: share of an item's windows that makes a match.
    """
    items = _windows_of(benchmark, "item_id", [size], min_words, None).drop("digest").toDF("item_id", "width", "item_place", "window", "item_slots")
    widths = sorted(row["width"] for row in items.select("width").distinct().collect())
    totals = items.groupBy("item_id").agg(F.countDistinct("item_place").alias("n_windows"))
    found = _windows_of(docs, "doc_id", widths, min_words, bits_of(items, "window"))
    pairs = F.arrays_zip(F.col("item_slots").alias("item"), F.col("slots").alias("own"))
    aligned = (
        found.join(items, ["window", "width"])
        .groupBy("doc_id", "digest", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.collect_set("item_place").alias("places"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"))
    )
    values = F.array_distinct(F.transform("pairs", lambda p: p["item"]))
    matches = (
        aligned.where(F.size("pairs") == F.size(values))
        .withColumn("exchanged", F.exists("pairs", lambda p: p["item"] != p["own"]))
        .groupBy("doc_id", "digest", "item_id")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("n_found"), F.max("exchanged").alias("exchanged"))
        .join(totals, "item_id")
        .select("doc_id", "item_id", (F.col("n_found") / F.col("n_windows")).alias("share"), "exchanged")
        .where(F.col("share") >= least_share)
    )
    exact = exact_matches(docs, benchmark, size, min_words)
    if exact is not None:
        matches = matches.unionByName(exact.select("*", F.lit(1.0).alias("share"), F.lit(False).alias("exchanged")))
    return matches.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), F.max("exchanged").alias("exchanged"))
