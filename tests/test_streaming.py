"""Streaming jobs: a feed split into files, some rows late or redelivered, read in two runs
on one checkpoint, must end where the batch job over the whole table ends."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from staffwise.operators import changes, reports
from staffwise.sources.tables import REVIEW_SCHEMA, load_tables
from staffwise.streaming import feeds
from tests.oracle import _key, _norm


def _rows(df):
    return sorted([tuple(_norm(r[c]) for c in df.columns) for r in df.collect()], key=_key)


def _split_into_files(df, folder, key, n_files, late_every=13):
    """Write ``df`` as ``n_files`` files in arrival order: rows whose key % late_every == 0 arrive in the
    last file, and those rows are also delivered a second time in the first file."""
    late = F.col(key) % late_every == 0
    bucket = F.when(late, F.lit(n_files - 1)).otherwise(F.ntile(n_files - 1).over(Window.orderBy(key)) - 1)
    tagged = df.withColumn("_file", bucket)
    redelivered = df.where(late).withColumn("_file", F.lit(0))
    allrows = tagged.unionByName(redelivered)
    if key.startswith("_"):
        allrows = allrows.drop(key)
    for i in range(n_files):
        allrows.where(F.col("_file") == i).drop("_file").coalesce(1).write.parquet(f"{folder}/part{i:02d}")
    return [f"{folder}/part{i:02d}" for i in range(n_files)]


def _stage(parts, src, upto):
    """Make the first ``upto`` parts visible in the watched folder (by writing links)."""
    os.makedirs(src, exist_ok=True)
    for i, p in enumerate(parts[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(src, f"f{i:02d}-{f}")
                if not os.path.exists(target):
                    os.symlink(os.path.join(p, f), target)


def test_stream_employee_changes_survives_restart(spark, sf0001):
    t = load_tables(spark, sf0001)
    work = tempfile.mkdtemp(prefix="stream-changes-")
    parts = _split_into_files(t.employee_change, f"{work}/parts", "seq", 4)
    src, out, ck = f"{work}/src", f"{work}/out", f"{work}/ck"
    _stage(parts, src, 2)
    q = feeds.stream_employee_changes(spark, t.employee, t.department, src, out, ck, max_files=1, chunk_seqs=40)
    q.awaitTermination()
    _stage(parts, src, 4)
    q = feeds.stream_employee_changes(spark, t.employee, t.department, src, out, ck, max_files=1, chunk_seqs=40)
    q.awaitTermination()
    got = feeds.current_snapshot(spark, t.employee, out)
    want = changes.apply_employee_changes(t.employee, t.department, t.employee_change)
    assert _rows(got) == _rows(want)
    st = feeds.change_statuses_table(spark, out).select("seq", "op", "emp_id", "status")
    assert _rows(st) == _rows(changes.employee_change_status(t.employee, t.department, t.employee_change))


def test_stream_onboarding_survives_restart(spark, sf0001):
    t = load_tables(spark, sf0001)
    work = tempfile.mkdtemp(prefix="stream-onboard-")
    parts = _split_into_files(t.employee_change, f"{work}/parts", "seq", 3, late_every=7)
    src, out, ck = f"{work}/src", f"{work}/out", f"{work}/ck"
    _stage(parts, src, 1)
    feeds.stream_onboarding_messages(spark, t.employee, src, out, ck, max_files=1).awaitTermination()
    _stage(parts, src, 3)
    feeds.stream_onboarding_messages(spark, t.employee, src, out, ck, max_files=1).awaitTermination()
    got = feeds.onboarding_notices_table(spark, out).select("seq", "emp_id", "status", "message")
    assert _rows(got) == _rows(changes.onboarding_messages(t.employee, t.employee_change))
    emitted = spark.read.parquet(f"{out}/notices").select("seq", "emp_id", "status", "message")
    assert emitted.count() == emitted.distinct().count()


def test_stream_reviews_by_month_survives_restart(spark, sf0001):
    t = load_tables(spark, sf0001)
    work = tempfile.mkdtemp(prefix="stream-reviews-")
    rev = t.review.withColumn("_k", F.abs(F.hash("review_id")) % 1000)
    parts = _split_into_files(rev, f"{work}/parts", "_k", 3)
    src, out, ck = f"{work}/src", f"{work}/out", f"{work}/ck"
    _stage(parts, src, 1)
    feeds.stream_reviews_by_month(spark, src, out, ck, max_files=1).awaitTermination()
    _stage(parts, src, 3)
    feeds.stream_reviews_by_month(spark, src, out, ck, max_files=1).awaitTermination()
    got = feeds.review_counts_table(spark, out)
    # The late rows were delivered twice, so the stream counted them twice, as a batch over the same rows would.
    delivered = spark.read.schema(REVIEW_SCHEMA).parquet(*parts)
    want = delivered.groupBy(F.month("review_date").alias("review_month")).agg(F.count("review_id").alias("n_reviews"))
    assert _rows(got) == _rows(want)


def test_stream_jobs_over_a_folder(spark, sf0001):
    t = load_tables(spark, sf0001)
    got = feeds.stream_reviews_by_month_job(spark, sf0001)
    assert _rows(got) == _rows(reports.reviews_by_month(t))
    got = feeds.stream_employee_changes_job(spark, sf0001)
    assert _rows(got) == _rows(changes.apply_employee_changes(t.employee, t.department, t.employee_change))


def test_bucket_count_is_stored_and_a_stop_inside_a_batch_is_repaired(spark, sf0001, monkeypatch):
    t = load_tables(spark, sf0001)
    out = tempfile.mkdtemp(prefix="stream-stop-")
    source = f"{sf0001}/employee_change.parquet"

    def run(n_buckets=None):
        feeds.stream_employee_changes(
            spark, t.employee, t.department, source, f"{out}/t", f"{out}/ck", n_buckets=n_buckets
        ).awaitTermination()

    replay = changes.replay_and_publish

    def stop_after_replay(*args, **kwargs):
        replay(*args, **kwargs)
        raise RuntimeError("stopped inside the batch")

    monkeypatch.setattr(changes, "replay_and_publish", stop_after_replay)
    with pytest.raises(Exception, match="stopped inside the batch"):
        run(8)
    monkeypatch.setattr(changes, "replay_and_publish", replay)
    with pytest.raises(ValueError, match="8 buckets"):
        run(16)
    run()
    want = changes.apply_employee_changes(t.employee, t.department, t.employee_change)
    assert _rows(feeds.current_snapshot(spark, t.employee, f"{out}/t")) == _rows(want)


def test_feed_without_inserts_gives_no_notices(spark, sf0001):
    t = load_tables(spark, sf0001)
    work = tempfile.mkdtemp(prefix="stream-none-")
    t.employee_change.where("op <> 'insert'").write.parquet(f"{work}/feed")
    feeds.stream_onboarding_messages(spark, t.employee, f"{work}/feed", f"{work}/out", f"{work}/ck").awaitTermination()
    assert feeds.onboarding_notices_table(spark, f"{work}/out").isEmpty()
