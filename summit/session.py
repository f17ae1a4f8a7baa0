"""Session defaults and the shared work folder.

Jobs that write intermediate or output files need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; the
library never picks a machine-local folder there. Only a local-mode session
without that setting gets a fresh private folder under the system temp dir.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings the operators are planned for: adaptive execution (runtime
# coalescing of the small post-aggregation shuffles and skew-join splitting),
# large scan splits (the per-row work of the scans is a two-column hash
# aggregate or a broadcast hash lookup, so fewer, bigger tasks cost less),
# UTC timestamps and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(512 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Remove checkpoint files of materialised results once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "summit", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    ``conf`` entries override the defaults; ``master`` is only set when given,
    so ``spark-submit`` keeps control of it on a cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one in local mode.

    The session's own ``spark.checkpoint.dir`` (or a directory already set on
    the SparkContext) wins. A local-mode session without one gets a new
    folder under the system temp dir; any other session must name one.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors; "
                "the library does not write to machine-local folders on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="summit-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def has_shared_checkpoint_dir(spark: SparkSession) -> bool:
    """Whether reliable checkpoints can be written (set on the session, or local mode)."""
    try:
        checkpoint_dir(spark)
        return True
    except RuntimeError:
        return False
    except AttributeError:
        # A Spark Connect session exposes no SparkContext to set one on.
        return False


def materialised_bytes(df: DataFrame) -> int:
    """Size of a persisted, materialised DataFrame as measured while caching it."""
    # A fresh plan picks up the cached relation's measured size, not an estimate.
    return int(df.select("*")._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def cache_measured(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Persist and compute ``df``; return it with its row count and measured bytes.

    A private projection of ``df`` is cached, not ``df`` itself, so neither
    the caller's DataFrame nor any other plan over the same input picks up
    this temporary cache entry.
    """
    cached = df.select("*").persist(StorageLevel.MEMORY_AND_DISK)
    rows = cached.count()
    return cached, rows, materialised_bytes(cached)


def freeze(cached: DataFrame) -> DataFrame:
    """Turn a persisted, computed DataFrame into one that no longer needs the cache.

    Its rows are checkpointed into the shared checkpoint folder and the cache
    entry is dropped, so it cannot serve stale rows to a later plan over the
    same input. Without a shared folder (a cluster session that names no
    ``spark.checkpoint.dir``) the persisted data is returned as it is.
    """
    if not has_shared_checkpoint_dir(cached.sparkSession):
        return cached
    # Writing a checkpoint recomputes its input unless it is cached, so it is
    # written from the cache, which is freed afterwards.
    checkpointed = cached.checkpoint(eager=True)
    cached.unpersist()
    return checkpointed


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Compute ``df`` once, cut its lineage, and return it with its row count.

    The rows are written to the shared checkpoint folder
    (``DataFrame.checkpoint``), so losing an executor later costs a re-read of
    those files, not a recomputation from the source tables. Without a shared
    folder the rows stay persisted to executor memory and disk.
    """
    cached, rows, _ = cache_measured(df)
    return freeze(cached), rows


def materialize_reliably(df: DataFrame) -> DataFrame:
    """``df`` computed once, as :func:`materialize_counted` does it."""
    return materialize_counted(df)[0]


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex}"
