"""Reports and rules as functions of (spark, folder), as a scheduler calls them: the folder holds one Parquet file per table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staffwise.sources.tables import HRTables, load_tables


def on_folder(op: Callable[[HRTables], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """Wrap an operator over the table bundle as a job over a folder of tables."""

    def run(spark: SparkSession, base: str) -> DataFrame:
        return op(load_tables(spark, base))

    run.__name__ = op.__name__
    run.__qualname__ = op.__name__
    run.__doc__ = op.__doc__
    return run
