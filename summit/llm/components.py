"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from summit.session import checkpoint_dir


#: Links that one task handles. A graph with fewer needs no shuffle.
TASK_LINKS = 1 << 20


def _minimum_links(links: DataFrame) -> DataFrame:
    """For each node a, its links (a, b) and the smallest node among a and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Links are rewired until each node hangs on its component's smallest node
    (alternating large-star and small-star steps), in a number of steps that
    grows with the logarithm of the longest path. Each state is written to the
    session's checkpoint folder. Loops and repeated links do no harm. A graph with at
    most ``TASK_LINKS`` links is handled in one task, without shuffles; no step
    adds links.
    """
    checkpoint_dir(links.sparkSession)
    # a > b throughout, so a link is stored once.
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    small = links.count() <= TASK_LINKS
    together = lambda rows: rows.coalesce(1) if small else rows
    state = None
    while True:
        both = together(links.union(links.select("b", "a")))
        large = _minimum_links(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        nearer = _minimum_links(large)
        rewired = together(nearer.select(F.col("b").alias("a"), F.col("m").alias("b")).union(nearer.select("a", F.col("m").alias("b"))))
        links = together(rewired.where("a <> b").distinct()).checkpoint()
        seen = together(links).agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
