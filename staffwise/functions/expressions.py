"""Column expressions shared by every report and rule.

Each piece of business arithmetic lives in exactly one helper, so the
integer semantics of the HR schema (truncating averages, exact percentage
raises, three-valued flags) cannot drift between reports. All of them are
built-in Spark expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def active() -> Column:
    """An employee row is active when attrition is false; NULL is neither active nor a leaver.

    Never NULL, so it can be combined freely inside aggregates and conditions.
    """
    return F.coalesce(~F.col("attrition"), F.lit(False))


def active_filter() -> Column:
    """Row filter for active staff: ``attrition = false``, a predicate Parquet scans can push down."""
    return F.col("attrition") == F.lit(False)


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def long_div(numerator: Column, denominator: Column) -> Column:
    """Integral division truncated toward zero, NULL when the denominator is 0 or NULL."""
    return F.when(
        denominator != 0,
        F.call_function("div", numerator.cast("long"), denominator.cast("long")),
    )


def iavg(c: str | Column) -> Column:
    """Aggregate: truncating integer average of the non-NULL values of a column.

    The stored values are integers, so averages keep integer semantics
    (3 and 4 average to 3), as the HR reports have always shown them.
    NULL when no value is known.
    """
    return long_div(F.sum(col(c).cast("long")), F.count(col(c)))


def pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator as a double, NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(100.0)


MAX_SALARY = 2_147_483_647


def _storable(raised: Column, emp_id: str) -> Column:
    """The raised salary as an int; one past the integer range stops the job and names the employee."""
    refused = F.raise_error(F.concat(F.lit("raised salary does not fit an integer, emp_id "), F.coalesce(emp_id, F.lit("NULL"))))
    return F.when(F.abs(raised) > MAX_SALARY, refused).otherwise(raised.cast("int"))


def raise_by(salary: Column, percent: int, emp_id: str = "emp_id") -> Column:
    """Salary raised by a whole percentage, exact, truncated toward zero.

    ``salary * 1.15`` in floating point gives 114 for 100; integer arithmetic
    gives the exact 115. A result past the integer range cannot be stored:
    it stops the job with the employee's id, so that no salary is lost.
    """
    return _storable(F.call_function("div", salary.cast("long") * F.lit(100 + percent), F.lit(100)), emp_id)


def raise_repeatedly(salary: Column, times: Column, percent: int = 10, emp_id: str = "emp_id") -> Column:
    """``raise_by`` applied ``times`` times in a row, truncating after each step.

    Values below 10 in magnitude never grow under a 10% truncating raise, and
    anything at least 10 leaves the integer range within a few hundred steps,
    so the loop is bounded at 400 steps and stops once the value is past the
    integer range; such a salary stops the job, as in ``raise_by``.
    """
    steps = F.least(times.cast("int"), F.lit(400))
    grown = F.aggregate(
        F.sequence(F.lit(1), F.greatest(steps, F.lit(1))),
        salary.cast("long"),
        lambda acc, _: F.when(F.abs(acc) > MAX_SALARY, acc).otherwise(
            F.call_function("div", acc * F.lit(100 + percent), F.lit(100))
        ),
    )
    return F.when(times > 0, _storable(grown, emp_id)).otherwise(salary)
