"""Bulk changes to the employee table: hires, pay, transfers, marital status, exits, raises.

Parquet tables are never updated in place. Every change operator takes a
snapshot of ``employee`` plus a DataFrame of changes and returns the *new*
snapshot; :func:`publish` writes it to a fresh folder, so a rerun always
starts from the same input snapshot and raises never compound.

The change feed (``employee_change``) is ordered by ``seq``. Copies of one
``seq`` count once. Replaying a feed in ``seq`` order only ever touches the
rows of the id a change names, so the replay splits cleanly by ``emp_id``;
within one id it is computed with order-aware aggregates (the last value by
``seq``) rather than by walking the changes one at a time, and the one
sequential fact it needs, whether the id exists just before each change, is
a prefix scan split into ``seq`` ranges (:func:`_presence_before`). No id,
however many changes it receives, is processed in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.functions.expressions import active, active_filter, iavg, raise_by, raise_repeatedly
from staffwise.session import new_output_dir
from staffwise.sources.tables import EMPLOYEE_COLUMNS, EMPLOYEE_SCHEMA, HRTables, read_table

# Width of the seq ranges the presence scan is split into. Each window of
# the scan holds at most this many changes of one id.
DEFAULT_CHUNK_SEQS = 1 << 14

# Every outcome a replayed change can have, in the order they are tested.
STATUSES = ("missing_id", "duplicate_id", "unknown_employee", "unknown_department", "applied")


def publish(spark: SparkSession, df: DataFrame, name: str, path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to a new folder (never over an input) and return the written table.

    ``mode="overwrite"`` is for a folder owned by one retried unit of work
    (a streaming micro-batch), so its replay rewrites the same output.
    """
    out = path or new_output_dir(spark, name)
    df.write.mode(mode).parquet(out)
    return spark.read.schema(df.schema).parquet(out)


def _ops(changes: DataFrame, op: str) -> DataFrame:
    """Changes of one kind. Copies of a seq are identical, so a first or last change by seq needs no deduplication."""
    return changes.where(F.col("op") == op)


def _last_per_id(changes: DataFrame, *cols: str) -> DataFrame:
    """Per emp_id, the named columns of its change with the largest seq (a partial aggregate)."""
    last = F.max(F.struct("seq", *cols)).alias("_last")
    return changes.groupBy("emp_id").agg(last).select("emp_id", *[F.col(f"_last.{c}").alias(f"_new_{c}") for c in cols])


def _overwrite(employee: DataFrame, last: DataFrame, updates: dict[str, Column]) -> DataFrame:
    """Left-join per-id new values; matched rows take ``updates``, others pass through unchanged."""
    j = employee.join(last.withColumn("_hit", F.lit(True)), "emp_id", "left")
    hit = F.col("_hit").isNotNull()
    cols = [F.when(hit, updates[c]).otherwise(F.col(c)).alias(c) if c in updates else F.col(c) for c in EMPLOYEE_COLUMNS]
    return j.select(*cols)


# ---------------------------------------------------------------- one kind of change at a time


def insert_employees(employee: DataFrame, changes: DataFrame) -> DataFrame:
    """Add hires: the first insert (by seq) of each id not already employed.

    The new row carries emp_id, first_name, salary and dept_id; every other
    column is NULL, so a hire with unknown attrition is not yet active.
    """
    first = (
        _ops(changes, "insert")
        .where(F.col("emp_id").isNotNull())
        .groupBy("emp_id")
        .agg(F.min(F.struct("seq", "first_name", "salary", "dept_id")).alias("f"))
        .select("emp_id", "f.first_name", "f.salary", "f.dept_id")
    )
    hires = first.join(employee.select("emp_id"), "emp_id", "left_anti")
    new_rows = hires.select(
        *[F.col(c) if c in hires.columns else F.lit(None).cast(EMPLOYEE_SCHEMA[c].dataType).alias(c) for c in EMPLOYEE_COLUMNS]
    )
    return employee.select(*EMPLOYEE_COLUMNS).unionByName(new_rows)


def accepted_hires(employee: DataFrame, forms: DataFrame) -> DataFrame:
    """form_id and the employee columns of each form that hires: the first of its emp_id, if nobody has that id yet.

    Copies of a form have the same form_id and count once.
    """
    first = F.min(F.struct("form_id", *EMPLOYEE_COLUMNS)).alias("first")
    forms = forms.where(F.col("emp_id").isNotNull()).groupBy("emp_id").agg(first).select("first.*")
    return forms.join(employee.select("emp_id"), "emp_id", "left_anti")


def refused_forms(forms: DataFrame, accepted: DataFrame) -> DataFrame:
    """Every form that hires nobody, once, with the reason: a missing id or one that exists already."""
    reason = F.when(F.col("emp_id").isNull(), "missing id").otherwise("id exists already")
    return forms.dropDuplicates(["form_id"]).join(accepted.select("form_id"), "form_id", "left_anti").withColumn("reason", reason)


def hire_from_forms_job(spark: SparkSession, base: str) -> DataFrame:
    """Employee table with the hires of the forms; accepted and refused forms and the new table are written to a new folder."""
    employee, forms = read_table(spark, base, "employee"), read_table(spark, base, "hire_form")
    out = new_output_dir(spark, "hire_from_forms")
    accepted = publish(spark, accepted_hires(employee, forms), "accepted", f"{out}/accepted")
    publish(spark, refused_forms(forms, accepted), "refused", f"{out}/refused")
    hired = employee.select(*EMPLOYEE_COLUMNS).unionByName(accepted.select(*EMPLOYEE_COLUMNS))
    return publish(spark, hired, "employee", f"{out}/employee")


HIRE_FROM_FORMS_SQL = """
SELECT * FROM employee
UNION ALL
SELECT * EXCLUDE (form_id) FROM (SELECT DISTINCT ON (form_id) * FROM hire_form)
WHERE emp_id IS NOT NULL AND emp_id NOT IN (SELECT emp_id FROM employee)
QUALIFY ROW_NUMBER() OVER (PARTITION BY emp_id ORDER BY form_id) = 1
"""


def update_salaries(employee: DataFrame, changes: DataFrame) -> DataFrame:
    """Overwrite salaries from salary changes; per id the largest seq wins, NULL included."""
    last = _last_per_id(_ops(changes, "salary").where(F.col("emp_id").isNotNull()), "salary")
    return _overwrite(employee, last, {"salary": F.col("_new_salary")})


def transfer_employees(employee: DataFrame, changes: DataFrame, department: DataFrame) -> DataFrame:
    """Move employees to the department of their last transfer that names an existing department."""
    valid = _ops(changes, "transfer").where(F.col("emp_id").isNotNull()).join(
        department.select("dept_id"), "dept_id", "left_semi"
    )
    last = _last_per_id(valid, "dept_id")
    return _overwrite(employee, last, {"dept_id": F.col("_new_dept_id")})


def delete_employees(employee: DataFrame, changes: DataFrame) -> DataFrame:
    """Remove every row of each id named by a delete change; other rows stay, repeats kept."""
    gone = changes.where((F.col("op") == "delete") & F.col("emp_id").isNotNull()).select("emp_id").distinct()
    return employee.join(gone, "emp_id", "left_anti").select(*EMPLOYEE_COLUMNS)


def marital_status_raise(employee: DataFrame, changes: DataFrame, on_change_only: bool = False) -> DataFrame:
    """Set marital status from the feed and raise by 10% everyone set to ``Married``.

    The batch is one statement: each id gets its last marital change and at
    most one raise, even if it was married already (``on_change_only=True``
    skips those who were).
    """
    last = _last_per_id(_ops(changes, "marital").where(F.col("emp_id").isNotNull()), "marital_status")
    married = F.col("_new_marital_status") == F.lit("Married")
    if on_change_only:
        married = married & ~F.coalesce(F.col("marital_status") == F.lit("Married"), F.lit(False))
    return _overwrite(
        employee,
        last,
        {
            "marital_status": F.col("_new_marital_status"),
            "salary": F.when(F.coalesce(married, F.lit(False)), raise_by(F.col("salary"), 10)).otherwise(F.col("salary")),
        },
    )


def annual_raise(employee: DataFrame, low: int = 15, high: int = 10) -> DataFrame:
    """Raise active staff: ``low``% below their role's average pay, ``high``% otherwise.

    Role averages are truncated integer averages of active rows' pre-raise
    salaries. Leavers, unknown status, NULL roles and NULL salaries are left
    unchanged. The role table has one row per role and is joined back; Spark
    broadcasts it only if its size is under the broadcast threshold.
    """
    avg = employee.where(active_filter() & F.col("job_role").isNotNull()).groupBy("job_role").agg(
        iavg("salary").alias("_role_avg")
    )
    j = employee.join(avg, "job_role", "left")
    eligible = active() & F.col("job_role").isNotNull() & F.col("salary").isNotNull()
    below = F.coalesce(F.col("salary") < F.col("_role_avg"), F.lit(False))
    new_salary = F.when(eligible & below, raise_by(F.col("salary"), low)).when(eligible, raise_by(F.col("salary"), high))
    return j.select(*[F.coalesce(new_salary, F.col("salary")).alias(c) if c == "salary" else F.col(c) for c in EMPLOYEE_COLUMNS])


def onboarding_messages(employee: DataFrame, changes: DataFrame) -> DataFrame:
    """One notice per insert seq: a welcome for accepted hires, or why the insert was refused.

    ``duplicate_id`` when the id is already employed or an earlier insert
    named it. The earlier-insert test joins on (emp_id, first seq), a key
    that never concentrates one id's inserts in one task.
    """
    ins = _ops(changes, "insert").dropDuplicates(["seq"])
    first = ins.where(F.col("emp_id").isNotNull()).groupBy("emp_id").agg(F.min("seq").alias("seq"))
    accepted = first.join(employee.select("emp_id"), "emp_id", "left_anti").withColumn("_ok", F.lit(True))
    j = ins.join(accepted, ["emp_id", "seq"], "left")
    status = (
        F.when(F.col("emp_id").isNull(), "missing_id").when(F.col("_ok").isNull(), "duplicate_id").otherwise("applied")
    )
    message = F.when(status == "applied", F.concat(F.lit("Welcome "), F.col("first_name"), F.lit(" !")))
    return j.select("seq", "emp_id", status.alias("status"), message.alias("message"))


ONBOARDING_MESSAGES_SQL = """
WITH ins AS (SELECT DISTINCT ON (seq) * FROM employee_change WHERE op = 'insert'),
first_ins AS (SELECT emp_id, MIN(seq) AS seq FROM ins WHERE emp_id IS NOT NULL GROUP BY emp_id)
SELECT i.seq, i.emp_id,
  CASE WHEN i.emp_id IS NULL THEN 'missing_id'
       WHEN i.emp_id IN (SELECT emp_id FROM employee) THEN 'duplicate_id'
       WHEN i.seq <> (SELECT f.seq FROM first_ins f WHERE f.emp_id = i.emp_id) THEN 'duplicate_id'
       ELSE 'applied' END AS status,
  CASE WHEN i.emp_id IS NOT NULL AND i.emp_id NOT IN (SELECT emp_id FROM employee)
        AND i.seq = (SELECT f.seq FROM first_ins f WHERE f.emp_id = i.emp_id)
       THEN 'Welcome ' || i.first_name || ' !' END AS message
FROM ins i
"""

INSERT_EMPLOYEES_SQL = """
WITH ins AS (
  SELECT emp_id, first_name, salary, dept_id,
         ROW_NUMBER() OVER (PARTITION BY emp_id ORDER BY seq) AS rn
  FROM (SELECT DISTINCT ON (seq) * FROM employee_change WHERE op = 'insert' AND emp_id IS NOT NULL)
)
SELECT * FROM employee
UNION ALL
SELECT emp_id, first_name, NULL::VARCHAR, NULL::VARCHAR, NULL::INTEGER, NULL::VARCHAR, dept_id, NULL::INTEGER,
       NULL::VARCHAR, NULL::INTEGER, NULL::VARCHAR, NULL::VARCHAR, salary, NULL::BOOLEAN, NULL::DATE, NULL::BOOLEAN
FROM ins WHERE rn = 1 AND emp_id NOT IN (SELECT emp_id FROM employee)
"""

UPDATE_SALARIES_SQL = """
WITH s AS (
  SELECT emp_id, salary, ROW_NUMBER() OVER (PARTITION BY emp_id ORDER BY seq DESC) AS rn
  FROM employee_change WHERE op = 'salary' AND emp_id IS NOT NULL
)
SELECT e.* REPLACE (CASE WHEN s.emp_id IS NOT NULL THEN s.salary ELSE e.salary END AS salary)
FROM employee e LEFT JOIN (SELECT * FROM s WHERE rn = 1) s ON e.emp_id = s.emp_id
"""

TRANSFER_EMPLOYEES_SQL = """
WITH s AS (
  SELECT c.emp_id, c.dept_id, ROW_NUMBER() OVER (PARTITION BY c.emp_id ORDER BY c.seq DESC) AS rn
  FROM employee_change c WHERE c.op = 'transfer' AND c.emp_id IS NOT NULL
    AND c.dept_id IN (SELECT dept_id FROM department)
)
SELECT e.* REPLACE (CASE WHEN s.emp_id IS NOT NULL THEN s.dept_id ELSE e.dept_id END AS dept_id)
FROM employee e LEFT JOIN (SELECT * FROM s WHERE rn = 1) s ON e.emp_id = s.emp_id
"""

DELETE_EMPLOYEES_SQL = """
SELECT * FROM employee
WHERE emp_id NOT IN (SELECT emp_id FROM employee_change WHERE op = 'delete' AND emp_id IS NOT NULL)
"""

MARITAL_STATUS_RAISE_SQL = """
WITH s AS (
  SELECT emp_id, marital_status, ROW_NUMBER() OVER (PARTITION BY emp_id ORDER BY seq DESC) AS rn
  FROM employee_change WHERE op = 'marital' AND emp_id IS NOT NULL
)
SELECT e.* REPLACE (
  CASE WHEN s.emp_id IS NOT NULL THEN s.marital_status ELSE e.marital_status END AS marital_status,
  CASE WHEN s.marital_status = 'Married' THEN CAST(CAST(e.salary AS BIGINT) * 110 // 100 AS INTEGER)
       ELSE e.salary END AS salary)
FROM employee e LEFT JOIN (SELECT * FROM s WHERE rn = 1) s ON e.emp_id = s.emp_id
"""

ANNUAL_RAISE_SQL = """
WITH r AS (
  SELECT job_role, SUM(salary) // NULLIF(COUNT(salary), 0) AS avg_salary
  FROM employee WHERE attrition = false AND job_role IS NOT NULL GROUP BY job_role
)
SELECT e.* REPLACE (
  CASE WHEN e.attrition = false AND e.job_role IS NOT NULL AND e.salary IS NOT NULL THEN
         CASE WHEN e.salary < r.avg_salary THEN CAST(CAST(e.salary AS BIGINT) * 115 // 100 AS INTEGER)
              ELSE CAST(CAST(e.salary AS BIGINT) * 110 // 100 AS INTEGER) END
       ELSE e.salary END AS salary)
FROM employee e LEFT JOIN r ON e.job_role = r.job_role
"""

# ---------------------------------------------------------------- the whole feed, in seq order


def _presence_before(changes: DataFrame, employee: DataFrame, chunk_seqs: int) -> DataFrame:
    """Annotate each change (non-NULL emp_id, one row per seq) with ``_present``: does the id exist just before it?

    Existence only changes at inserts and deletes: after an insert the id
    exists (added, or already there), after a delete it does not. So it is
    the kind of the last insert/delete before the change, or, before any,
    whether the id is in the starting snapshot.

    The "last before" is a prefix scan. It runs in two levels so that an id
    with a huge number of changes is split: a running max within
    (emp_id, seq range), plus a carry-in from the earlier ranges of the same
    id, computed over one summary row per range.
    """
    ch = (
        changes.where(F.col("emp_id").isNotNull())
        .withColumn("_chunk", seq_range(chunk_seqs))
        .repartition("emp_id", "_chunk")
        .dropDuplicates(["emp_id", "_chunk", "seq"])
    )
    event = F.when(F.col("op").isin("insert", "delete"), F.struct(F.col("seq"), F.col("op")))
    w_in = Window.partitionBy("emp_id", "_chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    ch = ch.withColumn("_in_chunk", F.max(event).over(w_in))

    per_chunk = ch.groupBy("emp_id", "_chunk").agg(F.max(event).alias("_chunk_last"))
    w_carry = Window.partitionBy("emp_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select("emp_id", "_chunk", F.max("_chunk_last").over(w_carry).alias("_carry"))
    start = employee.select("emp_id").distinct().withColumn("_e0", F.lit(True))
    carry = carry.join(start, "emp_id", "left")

    j = ch.join(carry, ["emp_id", "_chunk"])
    prev = F.coalesce(F.col("_in_chunk"), F.col("_carry"))
    present = F.when(prev.isNotNull(), prev.getField("op") == F.lit("insert")).otherwise(F.coalesce(F.col("_e0"), F.lit(False)))
    return j.withColumn("_present", present).withColumn("_e0", F.coalesce(F.col("_e0"), F.lit(False))).drop(
        "_in_chunk", "_carry", "_chunk"
    )


def _status(op: Column, present: Column, dept_ok: Column) -> Column:
    return (
        F.when(op == "insert", F.when(present, "duplicate_id").otherwise("applied"))
        .when(~present, "unknown_employee")
        .when((op == "transfer") & ~dept_ok, "unknown_department")
        .otherwise("applied")
    )


def annotate_changes(
    employee: DataFrame, department: DataFrame, changes: DataFrame, chunk_seqs: int = DEFAULT_CHUNK_SEQS
) -> DataFrame:
    """Every change with a non-NULL emp_id, one row per seq, with its replay ``status``.

    Also carries ``_present`` (the id exists just before the change),
    ``_e0`` (the id is in the starting snapshot) and ``_dept_ok`` (a
    transfer's department exists): everything the new snapshot is derived
    from. Jobs write this table once and derive both the statuses and the
    snapshot from the written copy.
    """
    dept_ids = department.select("dept_id").distinct().withColumn("_dept_ok", F.lit(True))
    ann = _presence_before(changes, employee, chunk_seqs)
    ann = ann.join(dept_ids, "dept_id", "left").withColumn("_dept_ok", F.coalesce(F.col("_dept_ok"), F.lit(False)))
    return ann.withColumn("status", _status(F.col("op"), F.col("_present"), F.col("_dept_ok")))


def employee_change_status(
    employee: DataFrame, department: DataFrame, changes: DataFrame, chunk_seqs: int = DEFAULT_CHUNK_SEQS
) -> DataFrame:
    """The outcome of every change (one row per seq) when the feed is replayed in seq order.

    ``missing_id``: no emp_id. ``duplicate_id``: an insert whose id exists at
    that point. ``unknown_employee``: any other change to an id that does not
    exist at that point (a second delete included). ``unknown_department``:
    a transfer to a NULL or unknown department. Otherwise ``applied``.
    """
    missing = (
        changes.where(F.col("emp_id").isNull())
        .dropDuplicates(["seq"])
        .select("seq", "op", "emp_id", F.lit("missing_id").alias("status"))
    )
    ann = annotate_changes(employee, department, changes, chunk_seqs)
    return ann.select("seq", "op", "emp_id", "status").unionByName(missing)


def apply_employee_changes(
    employee: DataFrame, department: DataFrame, changes: DataFrame, chunk_seqs: int = DEFAULT_CHUNK_SEQS
) -> DataFrame:
    """The employee snapshot after replaying the whole feed in ascending seq order.

    insert adds a row (emp_id, first_name, salary, dept_id) if the id does
    not exist at that point; salary, transfer (to an existing department)
    and marital set their column on every row of the id; marital to exactly
    ``Married`` also raises salary by 10%, truncated, each time; delete
    removes every row of the id. Changes to absent ids do nothing.

    Per id, the final rows are either its original rows (if it was never
    deleted) or the row of its last accepted insert, updated by the last
    salary, transfer and marital change after that point, with one 10% raise
    per ``Married`` change after the last salary was set.
    """
    ann = annotate_changes(employee, department, changes, chunk_seqs)
    return snapshot_from_annotated(employee, ann, chunk_seqs)


def seq_range(chunk_seqs: int) -> Column:
    return F.call_function("div", F.col("seq"), F.lit(chunk_seqs).cast("long"))


def _count_after(events: DataFrame, cuts: DataFrame) -> DataFrame:
    """Per emp_id, how many of its events (emp_id, seq, _chunk) have a seq above its ``_cut``.

    Events are first counted per (emp_id, seq range). Ranges wholly above the
    cut add their count; only the one range that holds the cut is looked at
    row by row, on a (emp_id, range) key. So an id with a huge number of
    events is never gathered in one task.
    """
    ranges = events.groupBy("emp_id", "_chunk").agg(
        F.count(F.lit(1)).alias("_n"), F.min("seq").alias("_lo"), F.max("seq").alias("_hi")
    )
    r = ranges.join(cuts, "emp_id")
    whole = r.where(F.col("_lo") > F.col("_cut")).groupBy("emp_id").agg(F.sum("_n").alias("_whole"))
    straddling = r.where((F.col("_lo") <= F.col("_cut")) & (F.col("_hi") > F.col("_cut"))).select(
        "emp_id", "_chunk", "_cut"
    )
    partial = (
        events.join(straddling, ["emp_id", "_chunk"])
        .where(F.col("seq") > F.col("_cut"))
        .groupBy("emp_id")
        .agg(F.count(F.lit(1)).alias("_part"))
    )
    return whole.join(partial, "emp_id", "full_outer").select(
        "emp_id", (F.coalesce("_whole", F.lit(0)) + F.coalesce("_part", F.lit(0))).alias("_raises")
    )


def snapshot_from_annotated(employee: DataFrame, ann: DataFrame, chunk_seqs: int = DEFAULT_CHUNK_SEQS) -> DataFrame:
    """The new employee snapshot from the starting one and the annotated changes (see :func:`annotate_changes`)."""
    op, seq = F.col("op"), F.col("seq")
    applied_insert = (op == "insert") & (F.col("status") == "applied")
    summary = ann.groupBy("emp_id").agg(
        F.max(F.when(op.isin("insert", "delete"), F.struct(seq, op))).alias("last_insdel"),
        F.max(op == "delete").alias("has_delete"),
        F.max("_e0").alias("e0"),
        F.max(F.when(applied_insert, F.struct(seq, "first_name", "salary", "dept_id"))).alias("base"),
        F.max(F.when(op == "salary", F.struct(seq, "salary"))).alias("last_salary"),
        F.max(F.when((op == "transfer") & F.col("_dept_ok"), F.struct(seq, "dept_id"))).alias("last_transfer"),
        F.max(F.when(op == "marital", F.struct(seq, "marital_status"))).alias("last_marital"),
    )
    base_seq = F.coalesce(F.col("base.seq"), F.lit(-1).cast("long"))

    def after_base(c: str) -> Column:
        """Whether the last change of a kind came after the row's starting point."""
        return F.coalesce(F.col(f"{c}.seq") > base_seq, F.lit(False))

    summary = summary.select(
        "*",
        base_seq.alias("_base_seq"),
        F.greatest(base_seq, F.when(after_base("last_salary"), F.col("last_salary.seq"))).alias("_salary_set_at"),
    )

    married = ann.where((op == "marital") & (F.col("marital_status") == F.lit("Married"))).select(
        "emp_id", "seq", seq_range(chunk_seqs).alias("_chunk")
    )
    raises = _count_after(married, summary.select("emp_id", F.col("_salary_set_at").alias("_cut")))
    summary = summary.join(raises, "emp_id", "left").withColumn("_raises", F.coalesce(F.col("_raises"), F.lit(0)))

    # Original rows: kept unless the id was ever deleted, then updated.
    j = employee.join(summary.withColumn("_hit", F.lit(True)), "emp_id", "left")
    hit = F.col("_hit").isNotNull()
    salary0 = F.when(F.col("last_salary").isNotNull(), F.col("last_salary.salary")).otherwise(F.col("salary"))
    upd = {
        "salary": F.when(hit, raise_repeatedly(salary0, F.col("_raises"))).otherwise(F.col("salary")),
        "dept_id": F.when(hit & F.col("last_transfer").isNotNull(), F.col("last_transfer.dept_id")).otherwise(
            F.col("dept_id")
        ),
        "marital_status": F.when(hit & F.col("last_marital").isNotNull(), F.col("last_marital.marital_status")).otherwise(
            F.col("marital_status")
        ),
    }
    kept = j.where(~F.coalesce(F.col("has_delete"), F.lit(False))).select(
        *[upd[c].alias(c) if c in upd else F.col(c) for c in EMPLOYEE_COLUMNS]
    )

    # Rows added by the last accepted insert of ids that exist at the end.
    final_present = F.when(
        F.col("last_insdel").isNotNull(), F.col("last_insdel.op") == F.lit("insert")
    ).otherwise(F.col("e0"))
    added_src = summary.where(final_present & F.col("base").isNotNull())
    salary_new0 = F.when(after_base("last_salary"), F.col("last_salary.salary")).otherwise(F.col("base.salary"))
    new_vals = {
        "emp_id": F.col("emp_id"),
        "first_name": F.col("base.first_name"),
        "salary": raise_repeatedly(salary_new0, F.col("_raises")),
        "dept_id": F.when(after_base("last_transfer"), F.col("last_transfer.dept_id")).otherwise(F.col("base.dept_id")),
        "marital_status": F.when(after_base("last_marital"), F.col("last_marital.marital_status")),
    }
    added = added_src.select(
        *[
            (new_vals[c] if c in new_vals else F.lit(None)).cast(EMPLOYEE_SCHEMA[c].dataType).alias(c)
            for c in EMPLOYEE_COLUMNS
        ]
    )
    return kept.unionByName(added)


# ---------------------------------------------------------------- jobs over a folder of tables


def _published(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return publish(spark, df, name)


def insert_employees_job(spark: SparkSession, base: str) -> DataFrame:
    """Hires from the feed added to the snapshot under ``base``; written to a new folder."""
    t = HRTables(spark, base)
    return _published(spark, insert_employees(t.employee, t.employee_change), "insert_employees")


def update_salaries_job(spark: SparkSession, base: str) -> DataFrame:
    t = HRTables(spark, base)
    return _published(spark, update_salaries(t.employee, t.employee_change), "update_salaries")


def transfer_employees_job(spark: SparkSession, base: str) -> DataFrame:
    t = HRTables(spark, base)
    return _published(spark, transfer_employees(t.employee, t.employee_change, t.department), "transfer_employees")


def delete_employees_job(spark: SparkSession, base: str) -> DataFrame:
    t = HRTables(spark, base)
    return _published(spark, delete_employees(t.employee, t.employee_change), "delete_employees")


def marital_status_raise_job(spark: SparkSession, base: str) -> DataFrame:
    t = HRTables(spark, base)
    return _published(spark, marital_status_raise(t.employee, t.employee_change), "marital_status_raise")


def annual_raise_job(spark: SparkSession, base: str) -> DataFrame:
    t = HRTables(spark, base)
    return _published(spark, annual_raise(t.employee), "annual_raise")


def onboarding_messages_job(spark: SparkSession, base: str) -> DataFrame:
    t = HRTables(spark, base)
    return onboarding_messages(t.employee, t.employee_change)


def apply_employee_changes_job(spark: SparkSession, base: str) -> DataFrame:
    """Replay the feed on the snapshot; write the new snapshot and the per-change statuses."""
    t = HRTables(spark, base)
    out = new_output_dir(spark, "apply_employee_changes")
    return replay_and_publish(spark, t.employee, t.department, t.employee_change, out)


def replay_and_publish(
    spark: SparkSession,
    employee: DataFrame,
    department: DataFrame,
    changes: DataFrame,
    out: str,
    chunk_seqs: int = DEFAULT_CHUNK_SEQS,
    mode: str = "errorifexists",
) -> DataFrame:
    """Replay ``changes`` on ``employee``; write statuses and the new snapshot under ``out``; return the snapshot.

    The annotated feed is written once (``out/annotated``) and both outputs
    are derived from that copy, so the seq-ordered scan runs once and a
    retried stage restarts from written data rather than from the feed.
    """
    annotated = publish(spark, annotate_changes(employee, department, changes, chunk_seqs), "", f"{out}/annotated", mode)
    missing = (
        changes.where(F.col("emp_id").isNull())
        .dropDuplicates(["seq"])
        .select("seq", "op", "emp_id", F.lit("missing_id").alias("status"))
    )
    publish(
        spark,
        annotated.select("seq", "op", "emp_id", "status").unionByName(missing),
        "",
        f"{out}/employee_change_status",
        mode,
    )
    return publish(spark, snapshot_from_annotated(employee, annotated, chunk_seqs), "", f"{out}/employee", mode)


def employee_change_status_job(spark: SparkSession, base: str) -> DataFrame:
    t = HRTables(spark, base)
    return employee_change_status(t.employee, t.department, t.employee_change)
