"""Structured Streaming jobs over the review forms and the employee change feed.

Each job reads its table as a stream with a declared schema, keeps its
progress in a checkpoint folder, and writes every micro-batch under a
folder named by the batch id. Spark replays an unfinished batch with the
same id after a restart, and rewriting that batch's folder makes the replay
idempotent, so a stop at any point neither loses nor repeats anything.

Late rows need no watermark here: nothing is ever dropped for lateness.
Review counts keep one state row per month; the change-feed jobs keep a
log of every change they have seen and re-derive the affected ids from it,
so a change that arrives late but has an earlier ``seq`` still takes effect
in ``seq`` order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from staffwise.operators import changes as ch
from staffwise.session import new_output_dir
from staffwise.sources.tables import EMPLOYEE_CHANGE_SCHEMA, EMPLOYEE_COLUMNS, EMPLOYEE_SCHEMA, REVIEW_SCHEMA, read_table


# Logs and the kept-current employee table are stored in this many hash
# buckets of emp_id; a micro-batch reads and rewrites only the buckets its
# changes touch.
DEFAULT_ID_BUCKETS = 64


def id_bucket(n_buckets: int, c: str = "emp_id") -> Column:
    """Hash bucket of an employee id (NULL ids share one bucket)."""
    return F.pmod(F.xxhash64(F.col(c)), F.lit(n_buckets)).cast("int")


def _by_bucket(df: DataFrame, n_buckets: int) -> DataFrame:
    """``df`` with its bucket column, each bucket in few tasks: small ones share a task, one with a busy id is split."""
    return df.withColumn("bucket", id_bucket(n_buckets)).hint("rebalance", "bucket")


def _read_existing(spark: SparkSession, path: str, schema: StructType | str, base: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet; any other failure is raised."""
    reader = spark.read.schema(schema)
    try:
        return (reader.option("basePath", base) if base else reader).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _stored_buckets(spark: SparkSession, out: str) -> int | None:
    """The number of id buckets that the tables under ``out`` were laid out with, None before the first run."""
    layout = _read_existing(spark, f"{out}/layout", "n_buckets int")
    row = layout.first() if layout is not None else None
    return row.n_buckets if row else None


def _lay_out(spark: SparkSession, out: str, n_buckets: int | None, employee: DataFrame | None = None) -> int:
    """The number of id buckets under ``out``. The first run stores it, after the starting snapshot in buckets if given.

    A later run with another number is refused, since ids would be looked up in the wrong buckets.
    """
    stored = _stored_buckets(spark, out)
    if stored is None:
        stored = n_buckets or DEFAULT_ID_BUCKETS
        if employee is not None:
            start = _by_bucket(employee.select(*EMPLOYEE_COLUMNS), stored)
            start.write.mode("overwrite").partitionBy("bucket").parquet(f"{out}/start")
        spark.range(1).select(F.lit(stored).alias("n_buckets")).write.mode("overwrite").parquet(f"{out}/layout")
    if n_buckets not in (None, stored):
        raise ValueError(f"{out} is laid out in {stored} buckets, not {n_buckets}")
    return stored


def _log_batch(df: DataFrame, path: str, batch_id: int, n_buckets: int) -> list[int]:
    """Append one micro-batch to a log laid out bucket first (``bucket=<b>/batch_id=<id>``).

    Only this batch's partitions are replaced, so a replayed batch rewrites
    exactly what it wrote before. Returns the buckets the batch holds (at
    most ``n_buckets`` numbers).
    """
    rows = _by_bucket(df, n_buckets).withColumn("batch_id", F.lit(batch_id).cast("long"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch_id").parquet(
        path
    )
    return sorted(r.bucket for r in df.select(id_bucket(n_buckets).alias("bucket")).distinct().collect())


def _read_log(
    spark: SparkSession, path: str, schema: StructType, buckets: list[int], upto: int | None = None, only: int | None = None
) -> DataFrame:
    """Rows of the given buckets of a bucket-first log, up to (or exactly at) a batch id.

    Only those buckets' folders are listed, however many batches the log
    holds; buckets with nothing logged yet read as empty.
    """
    full = StructType(schema.fields + [StructField("bucket", IntegerType()), StructField("batch_id", LongType())])
    if not buckets:
        return spark.createDataFrame([], full)
    # One glob over the wanted bucket folders; it matches only those that exist.
    pattern = f"{path}/bucket={{{','.join(str(b) for b in buckets)}}}"
    df = _read_existing(spark, pattern, full, base=path)
    if df is None:
        return spark.createDataFrame([], full)
    if upto is not None:
        df = df.where(F.col("batch_id") <= upto)
    if only is not None:
        df = df.where(F.col("batch_id") == only)
    return df


def watchable(path: str) -> str:
    """A path the file stream source can watch.

    A folder is watched as it is. A single file is watched through a glob
    that matches only that file (the source requires a folder or a glob).
    """
    if path.endswith(".parquet") and not any(ch_ in path for ch_ in "*?[{"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def _read_stream(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(watchable(path))


def _latest_per_key(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Per key, the columns from the row with the largest batch_id (a partial aggregate)."""
    last = F.max(F.struct("batch_id", *cols)).alias("_l")
    return df.groupBy(key).agg(last).select(key, *[F.col(f"_l.{c}").alias(c) for c in cols if c != key])


# ---------------------------------------------------------------- review counts per month


def stream_reviews_by_month(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
):
    """Maintain review counts per month number while review forms stream in.

    The aggregate's state (one row per month) lives in the checkpoint; every
    batch writes the full, updated counts under ``out/batch_id=<id>``.
    Returns the started query.
    """
    reviews = _read_stream(spark, source, REVIEW_SCHEMA, max_files)
    counts = reviews.groupBy(F.month("review_date").alias("review_month")).agg(F.count("review_id").alias("n_reviews"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    w = counts.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def review_counts_table(spark: SparkSession, out: str) -> DataFrame:
    """The newest counts written by :func:`stream_reviews_by_month`."""
    df = spark.read.parquet(out)
    newest = df.agg(F.max("batch_id")).scalar()
    return df.where(F.col("batch_id") == newest).select("review_month", "n_reviews")


def stream_reviews_by_month_job(spark: SparkSession, base: str) -> DataFrame:
    """Stream the review table under ``base`` to completion and return the final monthly counts."""
    run = new_output_dir(spark, "stream_reviews_by_month")
    q = stream_reviews_by_month(spark, f"{base.rstrip('/')}/review.parquet", f"{run}/counts", f"{run}/checkpoint")
    q.awaitTermination()
    return review_counts_table(spark, f"{run}/counts")


# ---------------------------------------------------------------- onboarding notices


def stream_onboarding_messages(
    spark: SparkSession,
    employee: DataFrame,
    source: str,
    out: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
    n_buckets: int | None = None,
):
    """Emit welcome or duplicate-id notices as insert changes arrive.

    Every batch logs its inserts in hash buckets of emp_id, then recomputes
    the notices of the ids it touched from all inserts logged so far for
    them, reading only the touched buckets (precedence is by seq, not by
    arrival). It appends under ``out/notices`` only notices that are new or
    differ from the one already emitted for that seq: a redelivered insert
    yields nothing new, and a late insert with an earlier seq yields the
    correction of the notice it changes. :func:`onboarding_notices_table`
    reads the current notice of every seq.
    """
    n_buckets = _lay_out(spark, out, n_buckets)
    inserts = _read_stream(spark, source, EMPLOYEE_CHANGE_SCHEMA, max_files).where(F.col("op") == "insert")

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        buckets = _log_batch(batch.dropDuplicates(["seq"]), f"{out}/inserts", batch_id, n_buckets)
        logged = _read_log(spark, f"{out}/inserts", EMPLOYEE_CHANGE_SCHEMA, buckets, only=batch_id)
        all_logged = _read_log(spark, f"{out}/inserts", EMPLOYEE_CHANGE_SCHEMA, buckets, upto=batch_id)
        touched = logged.select("emp_id").distinct()
        history = all_logged.join(touched, all_logged.emp_id.eqNullSafe(touched.emp_id), "left_semi").select(
            *[f.name for f in EMPLOYEE_CHANGE_SCHEMA.fields]
        )
        fresh = ch.onboarding_messages(employee, history)
        prior = _read_log(spark, f"{out}/notices", NOTICE_SCHEMA, buckets, upto=batch_id - 1)
        emitted = _latest_per_key(prior, "seq", NOTICE_COLUMNS)
        same = (
            (fresh.seq == emitted.seq)
            & fresh.emp_id.eqNullSafe(emitted.emp_id)
            & (fresh.status == emitted.status)
            & fresh.message.eqNullSafe(emitted.message)
        )
        fresh = fresh.join(emitted, same, "left_anti")
        _log_batch(fresh, f"{out}/notices", batch_id, n_buckets)

    w = inserts.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


NOTICE_COLUMNS = ["seq", "emp_id", "status", "message"]
NOTICE_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("emp_id", StringType()),
        StructField("status", StringType()),
        StructField("message", StringType()),
    ]
)


def onboarding_notices_table(spark: SparkSession, out: str) -> DataFrame:
    """The current notice of every insert seq emitted so far."""
    notices = _read_existing(spark, f"{out}/notices", StructType(NOTICE_SCHEMA.fields + [StructField("batch_id", LongType())]))
    return spark.createDataFrame([], NOTICE_SCHEMA) if notices is None else _latest_per_key(notices, "seq", NOTICE_COLUMNS)


def stream_onboarding_messages_job(spark: SparkSession, base: str) -> DataFrame:
    run = new_output_dir(spark, "stream_onboarding_messages")
    q = stream_onboarding_messages(
        spark, read_table(spark, base, "employee"), f"{base.rstrip('/')}/employee_change.parquet", run, f"{run}/checkpoint"
    )
    q.awaitTermination()
    return onboarding_notices_table(spark, run)


# ---------------------------------------------------------------- employee table kept current

def stream_employee_changes(
    spark: SparkSession,
    employee: DataFrame,
    department: DataFrame,
    source: str,
    out: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
    chunk_seqs: int = ch.DEFAULT_CHUNK_SEQS,
    n_buckets: int | None = None,
):
    """Keep the employee table current by applying the change feed as it arrives.

    ``employee`` is the starting snapshot, which the first run copies to
    ``out/start`` in ``n_buckets`` hash buckets of emp_id (64 unless given).
    The current table has the same buckets, and a manifest per batch records
    which batch last wrote each. Each batch:

    1. logs its changes under ``out/changes/bucket=<b>/batch_id=<id>``;
    2. replays, for the ids it touches only, their starting rows and every
       change logged so far for them (in seq order, copies once), reading
       only the touched buckets of the log, so late and redelivered changes
       land where their seq puts them;
    3. rewrites only the touched buckets of the table (untouched ids of
       those buckets copied from their current version) and writes the
       statuses of the touched ids' changes;
    4. writes the new manifest and records the batch id in ``out/progress``.

    Only the manifest (at most ``n_buckets`` rows) and the list of touched
    buckets pass through the driver.
    """
    n_buckets = _lay_out(spark, out, n_buckets, employee)
    feed = _read_stream(spark, source, EMPLOYEE_CHANGE_SCHEMA, max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        all_buckets = _log_batch(batch, f"{out}/changes", batch_id, n_buckets)
        mine = _read_log(spark, f"{out}/changes", EMPLOYEE_CHANGE_SCHEMA, all_buckets, only=batch_id)
        with_id = mine.where(F.col("emp_id").isNotNull())
        buckets = sorted(r.bucket for r in with_id.select("bucket").distinct().collect())
        logged = _read_log(spark, f"{out}/changes", EMPLOYEE_CHANGE_SCHEMA, buckets, upto=batch_id)
        touched = with_id.select("emp_id").distinct()
        change_cols = [f.name for f in EMPLOYEE_CHANGE_SCHEMA.fields]
        their_changes = (
            logged.join(touched, "emp_id", "left_semi")
            .select(*change_cols)
            .unionByName(mine.where(F.col("emp_id").isNull()).select(*change_cols))
        )
        their_start = _starting_rows(spark, out, buckets).join(touched, "emp_id", "left_semi")
        work = f"{out}/replay/batch_id={batch_id}"
        replayed = ch.replay_and_publish(spark, their_start, department, their_changes, work, chunk_seqs, "overwrite")

        manifest = _manifest(spark, out, before=batch_id)
        current = _bucket_rows(spark, out, manifest, buckets)
        rewritten = current.join(touched, "emp_id", "left_anti").select(*EMPLOYEE_COLUMNS).unionByName(replayed)
        _by_bucket(rewritten, n_buckets).write.mode("overwrite").partitionBy("bucket").parquet(
            f"{out}/snapshot/batch_id={batch_id}"
        )
        spark.read.parquet(f"{work}/employee_change_status").write.mode("overwrite").parquet(
            f"{out}/status/batch_id={batch_id}"
        )
        manifest.update({b: batch_id for b in buckets})
        spark.createDataFrame(sorted(manifest.items()), "bucket int, version long").write.mode("overwrite").parquet(
            f"{out}/manifest/batch_id={batch_id}"
        )
        spark.createDataFrame([(batch_id,)], "done_batch long").write.mode("overwrite").parquet(
            f"{out}/progress/batch_id={batch_id}"
        )

    w = feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def _manifest(spark: SparkSession, out: str, before: int | None = None) -> dict[int, int]:
    """bucket -> batch that last wrote it, as of the newest completed batch (before ``before``)."""
    progress = _read_existing(spark, f"{out}/progress", "done_batch long")
    if progress is None:
        return {}
    done = progress if before is None else progress.where(F.col("done_batch") < before)
    newest = done.agg(F.max("done_batch")).first()[0]
    if newest is None:
        return {}
    rows = spark.read.parquet(f"{out}/manifest/batch_id={newest}").collect()
    return {r.bucket: r.version for r in rows}


BUCKETED_EMPLOYEE = StructType(EMPLOYEE_SCHEMA.fields + [StructField("bucket", IntegerType())])


def _starting_rows(spark: SparkSession, out: str, buckets: list[int]) -> DataFrame:
    """Rows of the starting snapshot in the given buckets; no other bucket is read."""
    start = spark.read.schema(BUCKETED_EMPLOYEE).parquet(f"{out}/start")
    return start.where(F.col("bucket").isin(buckets)).select(*EMPLOYEE_COLUMNS)


def _bucket_rows(spark: SparkSession, out: str, manifest: dict[int, int], buckets: list[int]) -> DataFrame:
    """Current rows of the given buckets: rewritten ones from their batch, the rest from the start.

    Only the batch folders the manifest points to are read (at most one per
    bucket), so reads do not slow down as batches accumulate.
    """
    by_version: dict[int, list[int]] = {}
    for b in buckets:
        if b in manifest:
            by_version.setdefault(manifest[b], []).append(b)
    parts = [
        spark.read.schema(BUCKETED_EMPLOYEE)
        .parquet(f"{out}/snapshot/batch_id={v}")
        .where(F.col("bucket").isin(bs))
        .select(*EMPLOYEE_COLUMNS)
        for v, bs in sorted(by_version.items())
    ]
    return reduce(DataFrame.unionByName, parts, _starting_rows(spark, out, [b for b in buckets if b not in manifest]))


def current_snapshot(spark: SparkSession, employee: DataFrame, out: str) -> DataFrame:
    """The employee table as of the newest completed batch (the starting snapshot ``employee`` before the first run)."""
    n_buckets = _stored_buckets(spark, out)
    if n_buckets is None:
        return employee.select(*EMPLOYEE_COLUMNS)
    return _bucket_rows(spark, out, _manifest(spark, out), list(range(n_buckets)))


def change_statuses_table(spark: SparkSession, out: str) -> DataFrame:
    """The current status of every change seq processed so far."""
    columns = "seq long, op string, emp_id string, status string"
    statuses = _read_existing(spark, f"{out}/status", f"{columns}, batch_id long")
    if statuses is None:
        return spark.createDataFrame([], columns)
    return _latest_per_key(statuses, "seq", ["seq", "op", "emp_id", "status"])


def stream_employee_changes_job(spark: SparkSession, base: str) -> DataFrame:
    """Stream the change feed under ``base`` onto its employee table; return the final snapshot."""
    run = new_output_dir(spark, "stream_employee_changes")
    employee = read_table(spark, base, "employee")
    q = stream_employee_changes(
        spark,
        employee,
        read_table(spark, base, "department"),
        f"{base.rstrip('/')}/employee_change.parquet",
        run,
        f"{run}/checkpoint",
    )
    q.awaitTermination()
    return current_snapshot(spark, employee, run)
