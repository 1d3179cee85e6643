"""Notices about overdue reviews: streams with late rows and a restart against SQL over the whole table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from staffwise.sources.tables import EMPLOYEE_SCHEMA, REVIEW_SCHEMA, load_tables
from staffwise.streaming import overdue
from tests.oracle import assert_same, duck


def test_late_reviews_and_a_restart_end_in_the_same_notices(spark, sf0001, tmp_path):
    t = load_tables(spark, sf0001)
    source, out = f"{tmp_path}/source", f"{tmp_path}/out"
    late = F.abs(F.hash("review_id")) % 5 == 0

    def run():
        overdue.stream_overdue_reviews(spark, t.employee, source, out, f"{tmp_path}/ck", max_files=1).awaitTermination()

    t.review.where(~late).coalesce(1).write.parquet(source)
    run()
    assert overdue.overdue_notices_table(spark, out).count() > 0
    t.review.where(late | (F.col("review_date") < "2018-01-01")).coalesce(1).write.mode("append").parquet(source)
    run()
    run()
    assert_same(overdue.overdue_notices_table(spark, out), duck(sf0001), overdue.OVERDUE_REVIEWS_SQL)
    given = spark.read.parquet(f"{out}/notices")
    assert given.where("withdrawn").count() > 0
    assert given.count() == given.select("emp_id", "last_review_date", "withdrawn").distinct().count()


def test_notices_by_hand(spark, tmp_path):
    # Made-up people: a has a review on the due day and none later, b left, c has no employee row.
    day = dt.date
    reviews = [("a", day(2020, 1, 31)), ("a", day(2021, 2, 28)), ("a", day(2021, 2, 28)), ("b", day(2020, 1, 1)), ("c", day(2022, 3, 29)), (None, day(2022, 3, 29)), ("a", None)]
    people = [("a", False), ("b", True), ("a", False)]
    employee = spark.createDataFrame([tuple({"emp_id": p, "attrition": left}.get(f.name) for f in EMPLOYEE_SCHEMA) for p, left in people], EMPLOYEE_SCHEMA)
    rows = [(str(i), p, d, None, None, None, None, None, None) for i, (p, d) in enumerate(reviews)]
    spark.createDataFrame(rows, REVIEW_SCHEMA).write.parquet(f"{tmp_path}/source")
    overdue.stream_overdue_reviews(spark, employee, f"{tmp_path}/source", f"{tmp_path}/out", f"{tmp_path}/ck").awaitTermination()
    assert [tuple(r) for r in overdue.overdue_notices_table(spark, f"{tmp_path}/out").collect()] == [("a", day(2021, 2, 28), day(2022, 3, 28))]


def test_no_state_per_person_is_held(spark, tmp_path):
    # Made-up people; the second batch moves the clock for someone without a new review.
    rows = [("1", "a", dt.date(2020, 1, 31)), ("2", "b", dt.date(2022, 5, 1))]
    people = [tuple({"emp_id": p, "attrition": False}.get(f.name) for f in EMPLOYEE_SCHEMA) for p in "ab"]
    employee = spark.createDataFrame(people, EMPLOYEE_SCHEMA)
    for row in rows:
        spark.createDataFrame([(*row, *[None] * 6)], REVIEW_SCHEMA).write.mode("append").parquet(f"{tmp_path}/source")
        query = overdue.stream_overdue_reviews(spark, employee, f"{tmp_path}/source", f"{tmp_path}/out", f"{tmp_path}/ck")
        query.awaitTermination()
        assert [p["stateOperators"] for p in query.recentProgress] == [[]]
    assert [tuple(r) for r in overdue.overdue_notices_table(spark, f"{tmp_path}/out").collect()] == [("a", dt.date(2020, 1, 31), dt.date(2021, 2, 28))]
