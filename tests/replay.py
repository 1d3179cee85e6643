"""A plain sequential replay of the change feed, one change at a time, for checking the Spark replay."""

from __future__ import annotations

from staffwise.sources.tables import EMPLOYEE_COLUMNS


def raise10(s):
    if s is None:
        return None
    v = s * 110
    return int(v / 100) if v >= 0 else -int(-v / 100)


def replay(employee_rows, dept_ids, changes):
    """employee_rows: list of dicts; changes: list of dicts. Returns (rows, statuses)."""
    rows = [dict(r) for r in employee_rows]
    seen = set()
    statuses = []
    for c in sorted(changes, key=lambda c: c["seq"]):
        if c["seq"] in seen:
            continue
        seen.add(c["seq"])
        eid, op = c["emp_id"], c["op"]
        if eid is None:
            statuses.append((c["seq"], op, eid, "missing_id"))
            continue
        mine = [r for r in rows if r["emp_id"] == eid]
        if op == "insert":
            if mine:
                status = "duplicate_id"
            else:
                new = {k: None for k in EMPLOYEE_COLUMNS}
                new.update(emp_id=eid, first_name=c["first_name"], salary=c["salary"], dept_id=c["dept_id"])
                rows.append(new)
                status = "applied"
        elif not mine:
            status = "unknown_employee"
        elif op == "transfer" and (c["dept_id"] is None or c["dept_id"] not in dept_ids):
            status = "unknown_department"
        else:
            status = "applied"
            if op == "salary":
                for r in mine:
                    r["salary"] = c["salary"]
            elif op == "transfer":
                for r in mine:
                    r["dept_id"] = c["dept_id"]
            elif op == "marital":
                for r in mine:
                    r["marital_status"] = c["marital_status"]
                    if c["marital_status"] == "Married":
                        r["salary"] = raise10(r["salary"])
            elif op == "delete":
                rows = [r for r in rows if r["emp_id"] != eid]
        statuses.append((c["seq"], op, eid, status))
    return rows, statuses
