"""Filters of fixed size that let through every row with a wanted key and few others.

A join behind such a filter moves only the rows that may match. The bits go to all tasks;
their size doesn't grow with the data, and more keys only let more rows through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE_BITS = 23


def bits_of(keys: DataFrame, column: str) -> np.ndarray:
    """The bits that the low ends of a column's hashes set."""
    spot = F.expr(f"{column} & {(1 << SIZE_BITS) - 1}")
    found = (
        keys.where(F.col(column).isNotNull())
        .groupBy(F.shiftright(spot, 3).alias("byte"))
        .agg(F.bit_or(F.expr(f"shiftleft(1, cast({column} & 7 as int))")).alias("bits"))
        .toArrow()
    )
    bits = np.zeros(1 << (SIZE_BITS - 3), np.uint8)
    bits[found["byte"].to_numpy()] = found["bits"].to_numpy().astype(np.uint8)
    return bits


def is_set(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    low = hashes.astype(np.uint64) & np.uint64((1 << SIZE_BITS) - 1)
    return bits[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8) & 1 == 1


def may_match(bits: np.ndarray, key: Column) -> Column:
    """True for every key that set the bits, and for few others."""

    @F.pandas_udf("boolean")
    def test(keys: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in keys:
            yield pd.Series(is_set(bits, part.to_numpy()))

    return test(key)


def parted(rows: DataFrame, key: Column, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose key, a text, is not in the one column of ``listed``, and those whose key is, as row and key.

    Only rows whose key may be listed are joined, the others stay where they are.
    """
    listed = listed.toDF("listed")
    bits = bits_of(listed.select(F.xxhash64("listed").alias("hash")), "hash")
    marked = rows.select(F.struct("*").alias("row"), key.alias("key"), may_match(bits, F.xxhash64(key)).alias("maybe"))
    maybe, is_listed = marked.where("maybe"), F.col("key") == F.col("listed")
    others = marked.where("not maybe").unionByName(maybe.join(listed, is_listed, "left_anti"))
    return others.select("row.*"), maybe.join(listed, is_listed, "left_semi").select("row", "key")
