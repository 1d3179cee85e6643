"""Chains of department managers above each employee.

A person's manager is the manager of their department (the smallest
department id among their rows). Above the first step, every link in a
chain is a department manager, so the walk itself only ever visits the
manager set, which is bounded by the department table. The walk runs as one
join per link over that small set, each step written to the checkpoint
folder so the plan never deepens, and stops when every chain has ended; the
per-employee part is one join at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.session import work_dir
from staffwise.sources.tables import HRTables


def manager_of(t: HRTables) -> DataFrame:
    """Per emp_id: ``next_id``, the manager of the department with its smallest dept_id (may be NULL)."""
    home = t.employee.groupBy("emp_id").agg(F.min("dept_id").alias("dept_id"))
    return home.join(t.department.select("dept_id", "manager_id"), "dept_id", "left").select(
        "emp_id", F.col("manager_id").alias("next_id")
    )


def reporting_chain(t: HRTables) -> DataFrame:
    """Per distinct emp_id: how many managers stand above them and who is at the top.

    The chain of e is m(e), m(m(e)), ..., ending before a repeat or e itself,
    and after a person whose manager is unknown.
    """
    step = manager_of(t).where(F.col("next_id").isNotNull())
    managers = t.department.where(F.col("manager_id").isNotNull()).select(F.col("manager_id").alias("mid")).distinct()
    # Links among managers: the only edges the walk can follow after the first step.
    work_dir(t.spark)
    of_managers = step.join(managers, step.emp_id == managers.mid, "left_semi").checkpoint()
    links = of_managers.select(F.col("emp_id").alias("cur"), F.col("next_id").alias("nxt"))

    # Starts: every manager walking freely, and every employee-manager walking
    # from their own manager with themselves excluded.
    free = managers.select(F.col("mid").alias("start"), F.lit(None).cast("string").alias("excl"))
    own = of_managers.select(F.col("next_id").alias("start"), F.col("emp_id").alias("excl"))
    walks = (
        free.unionByName(own)
        .where(F.col("excl").isNull() | (F.col("start") != F.col("excl")))
        .select(
            "start",
            "excl",
            F.col("start").alias("cur"),
            F.array(F.col("start")).alias("chain"),
            F.lit(False).alias("done"),
        )
    )
    # A chain visits each manager at most once, so it has at most as many
    # links as there are departments; the loop ends as soon as every walk has.
    max_steps = t.department.count()
    walks = walks.checkpoint()
    for _ in range(max_steps):
        if walks.where(~F.col("done")).isEmpty():
            break
        nxt = walks.join(links, "cur", "left")
        stop = (
            F.col("done")
            | F.col("nxt").isNull()
            | F.coalesce(F.col("nxt") == F.col("excl"), F.lit(False))
            | F.array_contains(F.col("chain"), F.col("nxt"))
        )
        walks = nxt.select(
            "start",
            "excl",
            F.when(stop, F.col("cur")).otherwise(F.col("nxt")).alias("cur"),
            F.when(stop, F.col("chain")).otherwise(F.concat(F.col("chain"), F.array(F.col("nxt")))).alias("chain"),
            stop.alias("done"),
        ).checkpoint()
    walks = walks.select(
        "start", "excl", F.size("chain").cast("long").alias("levels"), F.element_at("chain", -1).alias("top")
    )
    free_w = walks.where(F.col("excl").isNull()).select(
        F.col("start").alias("w_start"), F.col("levels").alias("free_levels"), F.col("top").alias("free_top")
    )
    own_w = walks.where(F.col("excl").isNotNull()).select(
        F.col("excl").alias("emp_id"), F.col("levels").alias("own_levels"), F.col("top").alias("own_top")
    )
    is_manager = managers.select(F.col("mid").alias("emp_id"), F.lit(True).alias("is_manager"))

    j = (
        manager_of(t)
        .join(is_manager, "emp_id", "left")
        .join(own_w, "emp_id", "left")
        .join(free_w, F.col("next_id") == F.col("w_start"), "left")
    )
    empty = F.col("next_id").isNull() | (F.col("next_id") == F.col("emp_id"))
    levels = (
        F.when(empty, F.lit(0))
        .when(F.col("is_manager").isNotNull(), F.col("own_levels"))
        .otherwise(F.col("free_levels"))
    )
    top = (
        F.when(empty, F.lit(None))
        .when(F.col("is_manager").isNotNull(), F.col("own_top"))
        .otherwise(F.col("free_top"))
    )
    return j.select("emp_id", levels.cast("long").alias("levels"), top.cast("string").alias("top_manager_id"))


REPORTING_CHAIN_SQL = """
WITH RECURSIVE home AS (
  SELECT emp_id, MIN(dept_id) AS dept_id FROM employee WHERE dept_id IS NOT NULL GROUP BY emp_id
), m AS (
  SELECT h.emp_id, d.manager_id AS next_id FROM home h JOIN department d ON h.dept_id = d.dept_id
  WHERE d.manager_id IS NOT NULL
), people AS (SELECT DISTINCT emp_id FROM employee),
walk(emp_id, cur, chain) AS (
  SELECT p.emp_id, m.next_id, [m.next_id]
  FROM people p JOIN m ON p.emp_id = m.emp_id WHERE m.next_id <> p.emp_id
  UNION ALL
  SELECT w.emp_id, m.next_id, list_append(w.chain, m.next_id)
  FROM walk w JOIN m ON w.cur = m.emp_id
  WHERE m.next_id <> w.emp_id AND NOT list_contains(w.chain, m.next_id)
), longest AS (
  SELECT emp_id, MAX(len(chain)) AS n FROM walk GROUP BY emp_id
)
SELECT p.emp_id, CAST(COALESCE(l.n, 0) AS BIGINT) AS levels, w.cur AS top_manager_id
FROM people p LEFT JOIN longest l ON p.emp_id = l.emp_id
LEFT JOIN walk w ON w.emp_id = l.emp_id AND len(w.chain) = l.n
"""
