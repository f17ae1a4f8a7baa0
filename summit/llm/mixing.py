"""Mix sources to target weights by Sainte-Lague apportionment.

The words of a mix are dealt out in blocks of equal size. Blocks go to the
sources, and within a source to its shards, by highest quotients
(votes / 1, votes / 3, votes / 5, ...), so every shard has a whole-numbered
quota and each source's words differ from its target by about half a block.
In a shard, a seed puts the documents in random order; the first blocks of that
order are taken. A quota above the shard's size starts the order again, so a
document is repeated at most ``max_repeats`` times.

The driver sees one total per source and shard: at most about 10,000 more than
there are sources. Shards hold document sizes, not texts, when only these are
asked for.

Defined cases: a null or empty text has size 0 and is never taken; the null source
is a source of its own, in last place; repeated rows count as documents of their
own; an empty table gives an empty result; input columns that carry a result
column's name are replaced.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

_ADDED = ("size", "source_size", "target", "taken")


def word_count(text: str | Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_targets(sizes: dict, weights: tuple, max_repeats: int) -> dict:
    """Words that each source shall give, adding up to the size of all sources.

    ``weights`` are dealt to the sources in code point order, again and again, null
    last. No target exceeds ``max_repeats`` times its source; the excess is shared
    by weight among the others until none does.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    targets, left, open_to = {}, float(sum(sizes.values())), set(names)
    while open_to:
        share = left / sum(weight[s] for s in sorted(open_to, key=names.index))
        full = {s for s in open_to if weight[s] * share > max_repeats * sizes[s]}
        if not full:
            return targets | {s: weight[s] * share for s in open_to}
        for s in full:
            targets[s] = float(max_repeats * sizes[s])
            left -= targets[s]
        open_to -= full
    return targets


def sainte_lague(votes: list[float], seats: int) -> list[int]:
    """Seats for each entry by highest quotients votes / (2 * seats + 1); ties go to the first."""
    if not seats or not any(votes):
        return [0] * len(votes)
    given = lambda divisor: [math.floor(v / divisor + 0.5) for v in votes]
    low, high = 0.0, 4 * sum(votes)  # nobody gets a seat at high
    for _ in range(200):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (low, middle) if sum(given(middle)) <= seats else (middle, high)
    out = given(high)
    queue = [(-v / (2 * n + 1), k) for k, (v, n) in enumerate(zip(votes, out, strict=True)) if v]
    heapq.heapify(queue)
    for _ in range(seats - sum(out)):
        _, k = queue[0]
        out[k] += 1
        heapq.heapreplace(queue, (-votes[k] / (2 * out[k] + 1), k))
    return out


def mix_sources(
    docs: DataFrame,
    weights: tuple = (5, 2, 1),
    max_repeats: int = 3,
    seed: int = 17,
    blocks: int = 1 << 20,
    shard_rows: int = 2_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` with size, source_size, target and taken (words the mix takes, repeats counted)."""
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in _ADDED]
    spark = docs.sparkSession
    kind = docs.schema[source_col].dataType.simpleString()

    # Shards per source, in proportion to its documents; counting these reads no text.
    counts = [tuple(r) for r in docs.groupBy(source_col).count().collect()]
    per_shard = max(shard_rows, sum(n for _, n in counts) // 10_000)
    plan = spark.createDataFrame([(s, math.ceil(n / per_shard)) for s, n in counts], f"mix_source {kind}, mix_shards long")
    in_source = F.col(source_col).eqNullSafe(F.col("mix_source"))
    shard = F.pmod(F.xxhash64(F.lit(seed), id_col), "mix_shards")
    sized = docs.select(*kept, word_count(text_col).alias("size")).join(F.broadcast(plan), in_source).withColumn("mix_shard", shard)

    shards = [tuple(r) for r in sized.groupBy("mix_source", "mix_shard").agg(F.sum("size")).collect()]
    shards.sort(key=lambda r: (r[0] is None, r[0] or "", r[1]))
    sizes = dict.fromkeys((s for s, _ in counts), 0)
    for name, _, size in shards:
        sizes[name] += size
    total = sum(sizes.values())
    targets = mix_targets(sizes, weights, max_repeats)
    block = max(1, total // blocks)
    names = list(targets)
    seats = dict(zip(names, sainte_lague([targets[s] for s in names], round(total / block)), strict=True))
    quotas = []
    for name in names:
        own = [r for r in shards if r[0] == name]
        for (_, shard, size), n in zip(own, sainte_lague([r[2] for r in own], seats[name]), strict=True):
            quotas.append((name, shard, size, min(n * block, max_repeats * size), sizes[name], targets[name]))
    quota = spark.createDataFrame(quotas, f"q_source {kind}, q_shard long, mix_size long, mix_quota long, source_size long, target double")
    dealt = sized.join(F.broadcast(quota), F.col("mix_source").eqNullSafe(F.col("q_source")) & (F.col("mix_shard") == F.col("q_shard")))

    order = Window.partitionBy("mix_source", "mix_shard").orderBy(F.xxhash64(F.lit(seed + 1), id_col), id_col, "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rest = F.expr("mix_quota % greatest(mix_size, 1)") - (F.sum("size").over(order) - F.col("size"))
    taken = F.expr("size * (mix_quota div greatest(mix_size, 1))") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return dealt.select(*kept, "size", "source_size", "target", taken.cast("long").alias("taken"))


def take_documents(mixed: DataFrame, text_col: str = "text", whole: bool = False) -> DataFrame:
    """The documents of a mix: a row for each whole repeat, and one for a last part.

    A part is the text's first words with their white space. ``n_chars``, where
    present, follows the text. Documents of which nothing is taken are left out.

    With ``whole``, no text is cut: the last part is the whole document if it has at
    least half of its words, and else left out. This moves the words taken from a
    shard by less than one document.
    """
    repeats = F.expr("transform(sequence(1, cast(ceil(taken / size) as int)), k -> least(size, taken - (k - 1) * size))")
    if whole:
        repeats = F.expr("array_repeat(size, cast(floor(taken / size + 0.5) as int))")
    rows = mixed.where("taken > 0").withColumn("mix_words", F.explode(repeats))
    # Pieces run from one word's end to the next, so white space stays as it was.
    ends = F.expr(f"array_join(slice(split(`{text_col}`, '(?<=[^\\\\x20\\\\x09-\\\\x0D])(?=[\\\\x20\\\\x09-\\\\x0D])'), 1, cast(mix_words as int)), '')")
    cut = rows.withColumn(text_col, F.when(F.col("mix_words") == F.col("size"), F.col(text_col)).otherwise(ends))
    if "n_chars" in cut.columns:
        cut = cut.withColumn("n_chars", F.length(text_col).cast(mixed.schema["n_chars"].dataType))
    return cut.drop("mix_words", *_ADDED)
