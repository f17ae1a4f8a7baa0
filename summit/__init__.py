"""Per-group top records and table reconciliation as Spark DataFrame operators.

The library answers two questions over large tables of records:

* which whole record carries the largest measure in each group (for example
  the most frequent baby name of each year), with deterministic tie-breaking,
  and how to export those winners as CSV, labelled text or JSON;
* whether a result table agrees with the rows it should have been derived
  from, checked by row count, whole row, measure and set difference.

Every operator takes and returns DataFrames, so they compose with
``DataFrame.transform`` and leave planning to Catalyst. The most used entry
points are re-exported here.
"""

from summit.operators.compare import reconcile
from summit.operators.groups import group_max, matches_any_group_max, top_per_group
from summit.plans.jobs import reconcile_job, top_record_job
from summit.schema import BIRTH_COLUMNS, BIRTH_SCHEMA

__all__ = [
    "BIRTH_COLUMNS",
    "BIRTH_SCHEMA",
    "group_max",
    "matches_any_group_max",
    "reconcile",
    "reconcile_job",
    "top_per_group",
    "top_record_job",
]
__version__ = "0.1.0"
