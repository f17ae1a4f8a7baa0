"""Log sinks: a bounded preview on the driver, or every row on the executors.

A preview takes at most ``n`` rows (Spark stops reading once it has them)
and logs them on the driver. Logging every row of a large result must not
funnel it through the driver, so :func:`log_rows` logs where the rows are,
one Arrow batch at a time inside the executors' Python workers, and only a
count comes back.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

LOGGER_NAME = "summit"


def _logger(name: str) -> logging.Logger:
    log = logging.getLogger(name)
    if not log.handlers and not logging.getLogger().handlers:
        handler = logging.StreamHandler(sys.stderr)
        handler.setFormatter(logging.Formatter("%(asctime)s %(name)s %(levelname)s %(message)s"))
        log.addHandler(handler)
    if log.level == logging.NOTSET:
        log.setLevel(logging.INFO)
    return log


def preview(df: DataFrame, n: int = 10, logger: str = LOGGER_NAME) -> list[Row]:
    """Log and return up to ``n`` rows, any ``n``: no order or randomness is promised."""
    rows = df.limit(n).collect()
    log = _logger(logger)
    for row in rows:
        log.info(row[0] if len(row) == 1 else str(row))
    return rows


def log_rows(df: DataFrame, column: str | None = None, logger: str = LOGGER_NAME) -> int:
    """Log every row on the executors; return how many were logged.

    With ``column`` its values are logged as text; without, each whole row
    is logged as a compact JSON object (null fields kept). The rows stay on
    the executors: each task logs its own Arrow batches to its worker's log
    and reports only its count.
    """

    def log_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Runs in the executors' Python workers: only standard modules and
        # pyarrow are used here, so the workers need not import this package.
        import logging as worker_logging
        import sys as worker_sys

        log = worker_logging.getLogger(logger)
        if not log.handlers:
            handler = worker_logging.StreamHandler(worker_sys.stderr)
            handler.setFormatter(worker_logging.Formatter("%(asctime)s %(name)s %(levelname)s %(message)s"))
            log.addHandler(handler)
            log.setLevel(worker_logging.INFO)
        for batch in batches:
            values = batch.column(0).to_pylist()
            for value in values:
                log.info(value)
            yield pa.RecordBatch.from_pydict({"n": [len(values)]}, schema=pa.schema([("n", pa.int64())]))

    if column is None:
        text = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    else:
        text = F.col(column).cast("string")
    counted = df.select(text.alias("_text")).mapInArrow(log_batches, "n long")
    total = counted.agg(F.sum("n")).first()[0]
    return int(total or 0)
