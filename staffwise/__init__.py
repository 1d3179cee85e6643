"""Workforce analytics on Spark.

Reports, business rules, bulk changes, imports and integrity audits over a
human-resources schema (employees, reviews, career history, departments and
three small lookups), written as DataFrame jobs that Catalyst plans and that
scale with the size of the workforce.
"""

from staffwise.sources.tables import HRTables, load_tables

__all__ = ["HRTables", "load_tables"]
