"""Former employees who came back under a new id, found by their names and personal details.

People are compared only if they share a name and most details. Each person gets a few keys
of one name and two thirds of the details, so a misspelt name leaves the keys of the other
one, and a detail that is missing on one side leaves a key without it. With names and details
together, keys grow in number with the workforce, and the groups behind them stay small.
"""

from __future__ import annotations

import unicodedata
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NAMES = ("first_name", "last_name")
DETAIL_GROUPS = (("age", "gender"), ("state", "marital_status"), ("distance_km", "edu_id"))
DETAILS = [c for group in DETAIL_GROUPS for c in group]


@F.pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names without case or outer spaces, every accent written the same way."""
    return names.map(lambda n: unicodedata.normalize("NFC", n).casefold().strip() or None, na_action="ignore")


def _keyed(people: DataFrame, side: str) -> DataFrame:
    """A row per person and key, with only what the key leaves open: the other name and the details not in it.

    ``known`` has a bit for every detail in the key that is not missing. The column names start with ``side``.
    """
    keys = []
    for name, other in (NAMES, NAMES[::-1]):
        for k, groups in enumerate(combinations(DETAIL_GROUPS, len(DETAIL_GROUPS) - 1)):
            inside = [c for g in groups for c in g]
            key = F.xxhash64(F.lit(name), name, F.lit(k), *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in inside])
            known = sum((F.when(F.col(c).isNotNull(), 2**i).otherwise(0) for i, c in enumerate(inside)), F.lit(0))
            left_out = [F.col(c).cast("string").alias(f"{side}_detail{i}") for i, c in enumerate(c for c in DETAILS if c not in inside)]
            row = F.struct(key.alias("key"), F.col(other).alias(f"{side}_name"), *left_out, known.alias(f"{side}_known"))
            keys.append(F.when(F.col(name).isNotNull(), row))
    return people.select(F.col("emp_id").alias(f"{side}_id"), F.explode(F.array_compact(F.array(*keys))).alias("row")).select(f"{side}_id", "row.*")


def likely_same_person(employee: DataFrame, most_edits: int = 1, least_details: int = 4) -> DataFrame:
    """Pairs of a former employee (emp_id) and a current one (new_emp_id) who are probably one person.

    One name must be equal and the other differ by ``most_edits`` letters at most, or be
    missing. No detail may differ, and ``least_details`` of them must be known on both sides.
    Details known on one side only may be of one of the ``DETAIL_GROUPS``.
    """
    people = employee.select("emp_id", "attrition", *[plain_name(n).alias(n) for n in NAMES], *DETAILS).distinct()
    former, current = (_keyed(people.where(F.col("attrition") == F.lit(left)), side) for left, side in ((True, "a"), (False, "b")))

    def known(test: Column) -> Column:
        return F.coalesce(test.cast("int"), F.lit(0))

    # Details in the key are equal, or missing on both sides.
    left_out = [(F.col(f"a_detail{i}"), F.col(f"b_detail{i}")) for i in range(len(DETAIL_GROUPS[0]))]
    edits = F.coalesce(F.levenshtein("a_name", "b_name"), F.lit(0))
    equal = sum((known(a == b) for a, b in left_out), F.bit_count(F.col("a_known").bitwiseAND(F.col("b_known"))))
    differ = sum((known(a != b) for a, b in left_out), F.lit(0))
    # Merged at every size, so that the rows moved grow evenly with the workforce.
    return (
        former.hint("merge")
        .join(current, "key")
        .where((F.col("a_id") != F.col("b_id")) & (differ == 0) & (equal >= least_details) & (edits <= most_edits))
        .select(F.col("a_id").alias("emp_id"), F.col("b_id").alias("new_emp_id"))
        .distinct()
    )
