"""The two end-to-end jobs: export the top record per group, and reconcile a result.

``top_record_job`` reads records, keeps the top record of each group, logs a
preview of the rendered lines and writes all lines as one CSV file. The
winners are persisted once because two sinks read them.

``reconcile_job`` derives the expected rows from a source table and checks a
result table against them; see :mod:`summit.operators.compare`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from summit.functions.render import delimited_line
from summit.operators.compare import Reconciliation, reconcile
from summit.operators.groups import matches_any_group_max, top_per_group
from summit.session import materialize_reliably
from summit.sources.csv import write_csv_folder, write_single_csv
from summit.sources.logs import preview


@dataclass
class TopRecordResult:
    """Outcome of :func:`top_record_job`."""

    winners: DataFrame
    csv_path: str
    preview: list[str]

    def release(self) -> None:
        self.winners.unpersist()


def top_record_job(
    records: DataFrame,
    output_prefix: str,
    keys: str | Sequence[str] = "year",
    measure: str = "number",
    preview_rows: int = 10,
    quoted: bool = False,
    folder: bool = False,
) -> TopRecordResult:
    """Keep the top record per group, log a preview and write ``<output_prefix>.csv``.

    ``winners`` holds the winning records unchanged plus ``line``, their
    comma-joined rendering. The file has the header and then one line per
    winner in any order: plain lines by default, or the quoted format with
    ``quoted=True`` so any text reads back unchanged. With ``folder=True`` the
    winners go to a folder ``<output_prefix>`` of quoted files instead, one from
    each task, which suits millions of groups.
    """
    columns = list(records.columns)
    winners = top_per_group(records, keys, measure)
    # Computed once for both sinks and the caller, with its lineage cut.
    winners = materialize_reliably(winners.select(*columns, delimited_line(columns).alias("line")))
    shown = [row["line"] for row in preview(winners.select("line"), preview_rows)]
    rows = winners.select(*columns)
    path = write_csv_folder(rows, output_prefix) if folder else write_single_csv(rows, output_prefix, quoted=quoted)
    return TopRecordResult(winners=winners, csv_path=path, preview=shown)


def expected_top_rows(
    source: DataFrame, keys: str | Sequence[str] = "year", measure: str = "number", rule: str = "any", tops: DataFrame | None = None
) -> DataFrame:
    """The rows a correct top-record result should hold.

    ``rule="any"`` keeps rows whose measure equals the maximum of any group
    (the looser rule of a lookup not correlated on the group); ``rule="own"``
    keeps the tied top rows of each row's own group. With ``tops``, the top record
    of each group of ``source``, the first rule need not look for the maxima again.
    """
    if rule == "any":
        return matches_any_group_max(source, keys, measure, tops=tops)
    if rule == "own":
        return top_per_group(source, keys, measure, ties="all")
    raise ValueError("rule must be 'any' or 'own'")


def reconcile_job(
    source: DataFrame,
    result: DataFrame,
    keys: str | Sequence[str] = "year",
    measure: str = "number",
    rule: str = "any",
    strict: bool = True,
    view_prefix: str | None = None,
    tops: DataFrame | None = None,
) -> Reconciliation:
    """Derive expected rows from ``source`` (see :func:`expected_top_rows`) and reconcile ``result`` with them."""
    return reconcile(expected_top_rows(source, keys, measure, rule, tops), result, keys, measure, strict, view_prefix=view_prefix)


def summary_of(rec: Reconciliation) -> DataFrame:
    """The check summary as a small DataFrame.

    Reports registered as views stay until they are released by their prefix;
    otherwise the reconciliation is released.
    """
    try:
        return rec.summary()
    finally:
        if not rec.views:
            rec.release()


__all__ = ["TopRecordResult", "top_record_job", "expected_top_rows", "reconcile_job", "summary_of"]
