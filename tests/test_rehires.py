"""Pairs of a former and a current employee, on made-up people."""

from __future__ import annotations

from staffwise.operators.rehires import likely_same_person
from staffwise.sources.tables import EMPLOYEE_SCHEMA


def test_only_people_with_like_names_and_equal_details_are_paired(spark):
    detail = {"gender": "Female", "age": 40, "state": "North", "distance_km": 7, "edu_id": 3, "marital_status": "Single"}

    def person(emp_id, first, last, attrition, **other):
        row = {"emp_id": emp_id, "first_name": first, "last_name": last, "attrition": attrition} | detail | other
        return tuple(row.get(f.name) for f in EMPLOYEE_SCHEMA)

    rows = [
        person("A", "Renée", "Miller", True),
        person("A", "Renée", "Miller", True, salary=5),
        person("B", "RENÉE", "Miler", False),  # one letter less
        person("C", "Renee", "Miller", False, age=None),  # no accent, age unknown
        person("D", "Renée", "Miller", False, age=41),  # another age
        person("E", "Renee", "Miler", False),  # two letters differ
        person("F", "Renée", "Miller", None),
        person("G", None, "Miller", False, state=None, marital_status=None),  # still four details
        person("H", "Renée", "Miller", False, age=None, state=None, edu_id=None),
        person("A", "Renée", "Miller", False),
        person("I", None, None, True),
    ]
    found = likely_same_person(spark.createDataFrame(rows, EMPLOYEE_SCHEMA))
    assert {tuple(r) for r in found.collect()} == {("A", "B"), ("A", "C"), ("A", "G")}


def test_only_what_a_key_leaves_open_is_moved(spark, capsys):
    likely_same_person(spark.createDataFrame([], EMPLOYEE_SCHEMA)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [key" in plan and "BroadcastHashJoin" not in plan
    # Each side moves its id, the other name, two details and the known ones.
    assert "a_id" in plan and "struct<emp_id" not in plan
