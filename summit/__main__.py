"""Command-line entry point for the two jobs, for ``spark-submit`` or ``python -m summit``.

Examples::

    spark-submit --py-files summit.zip -m summit top-records \\
        --records s3a://bucket/births/ --format avro --output s3a://bucket/out/top_names

    python -m summit reconcile --source /data/extract.parquet \\
        --result /data/reported.parquet --rule any --reports /data/reconcile-run-1

``top-records`` writes ``<output>.csv`` and logs a preview of the lines.
``reconcile`` prints the check summary and, with ``--reports``, writes each
report (expected rows, counts, row diff, measure diff, symmetric diff) as a
Parquet table under that folder. In strict mode a count mismatch exits with
status 1 before any diff runs.
"""

from __future__ import annotations

import argparse
import sys

from summit.errors import ReconciliationError
from summit.plans.jobs import reconcile_job, top_record_job
from summit.schema import BIRTH_SCHEMA
from summit.session import build_session
from summit.sources.avro import read_avro
from summit.sources.csv import read_csv
from summit.sources.records import read_records, read_table


def _records(spark, path: str, fmt: str):
    if fmt == "avro":
        return read_avro(spark, path, BIRTH_SCHEMA)
    return read_records(spark, path, BIRTH_SCHEMA, fmt)


def _result(spark, name: str, fmt: str):
    """The table to check: files of any kind that the jobs write, or a catalog table."""
    if fmt in ("csv", "plain-csv"):
        return read_csv(spark, name, BIRTH_SCHEMA, quoted=fmt == "csv")
    return read_table(spark, name, BIRTH_SCHEMA) if fmt == "parquet" else _records(spark, name, fmt)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="summit", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    top = sub.add_parser("top-records", help="keep the top record per group and write one CSV file")
    top.add_argument("--records", required=True, help="record files: a path, folder or glob")
    top.add_argument("--format", default="parquet", choices=["parquet", "orc", "avro"])
    top.add_argument("--output", required=True, help="output prefix; <prefix>.csv is written")
    top.add_argument("--keys", default="year", help="comma-separated grouping columns")
    top.add_argument("--measure", default="number")
    top.add_argument("--preview", type=int, default=10, help="lines to log")
    top.add_argument("--quoted", action="store_true", help="quote values so every text reads back")
    top.add_argument("--folder", action="store_true", help="write a folder of quoted CSV files named by the prefix")

    rec = sub.add_parser("reconcile", help="check a result table against its source")
    rec.add_argument("--source", required=True)
    rec.add_argument("--result", required=True, help="a path, or the name of a catalog table")
    rec.add_argument("--result-format", choices=["parquet", "orc", "avro", "csv", "plain-csv"], help="as --format by default; csv is what top-records writes with --quoted or --folder, plain-csv what it writes otherwise")
    rec.add_argument("--format", default="parquet", choices=["parquet", "orc", "avro"])
    rec.add_argument("--keys", default="year")
    rec.add_argument("--measure", default="number")
    rec.add_argument("--rule", default="any", choices=["any", "own"])
    rec.add_argument("--strict", action="store_true")
    rec.add_argument("--reports", help="folder to write each report to as Parquet")

    args = parser.parse_args(argv)
    spark = build_session(f"summit-{args.command}")
    keys = [k.strip() for k in args.keys.split(",") if k.strip()]

    if args.command == "top-records":
        result = top_record_job(
            _records(spark, args.records, args.format),
            args.output,
            keys=keys,
            measure=args.measure,
            preview_rows=args.preview,
            quoted=args.quoted,
            folder=args.folder,
        )
        print(result.csv_path)
        return 0

    try:
        outcome = reconcile_job(
            _records(spark, args.source, args.format),
            _result(spark, args.result, args.result_format or args.format),
            keys=keys,
            measure=args.measure,
            rule=args.rule,
            strict=args.strict,
        )
    except ReconciliationError as exc:
        print(str(exc), file=sys.stderr)
        return 1
    try:
        if args.reports:
            base = args.reports.rstrip("/")
            outcome.expected.write.parquet(f"{base}/origin")
            outcome.counts.write.parquet(f"{base}/counts")
            outcome.row_diff.write.parquet(f"{base}/row_diff")
            outcome.measure_diff.write.parquet(f"{base}/measure_diff")
            outcome.symmetric_diff.write.parquet(f"{base}/symmetric_diff")
        for row in outcome.summary().collect():
            print(f"{row['check']}\t{row['rows']}")
    finally:
        outcome.release()
    return 0


if __name__ == "__main__":
    sys.exit(main())
