"""Interleave sources so that every stretch of the corpus follows target weights (Pfair scheduling).

Each source is cut into blocks of equal text volume.  A source with weight
``w`` may place its block ``i`` (from 0) no earlier than slot ``floor(i / w)``
and must place it before slot ``ceil((i + 1) / w)``.  Filling each slot with the
released block of the earliest deadline keeps every source within one block of
its due share at every slot.
"""

from __future__ import annotations

from heapq import heappop, heappush

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from gridlake.llm.common import stored, table

BLOCK_CHARS = 100_000
BUCKETS = 4096
OTHERS = "(others)"


def volume_weights(docs: DataFrame, exponent: float = 0.7) -> dict[str, float]:
    """A weight for every source: characters to the power ``exponent``, so small ones gain.

    Rows without a source are one further group, ``(others)``.  An empty table has no weights.
    """
    sizes = docs.groupBy(F.coalesce("source", F.lit(OTHERS)).alias("source")).agg(F.sum(_size()).alias("chars"))
    return {source: chars ** exponent for source, chars in sizes.orderBy("source").collect()}


def _size() -> Column:
    return F.length(F.coalesce("text", F.lit(""))) + 1


def schedule(weights: dict[str, float], blocks: dict[str, int]) -> list[tuple[str, int, int, int, int]]:
    """Place every block: ``mix, block, slot, release, deadline``, for ``blocks`` blocks of each source.

    A source whose blocks are used up keeps its slots, which stay empty.  Time
    and memory grow with the number of slots.
    """
    names = sorted(name for name, weight in weights.items() if weight > 0)
    # Weights as integers over one denominator, so that releases and deadlines are exact.
    ratios = [float(weights[name]).as_integer_ratio() for name in names]
    scale = max((below for _, below in ratios), default=1)  # all are powers of two
    parts = [above * (scale // below) for above, below in ratios]
    whole = sum(parts)
    counts, placed = [blocks.get(name, 0) for name in names], [0] * len(names)
    unfinished = sum(count > 0 for count in counts)
    ready, later, rows, slot = [], [(0, i) for i in range(len(names))], [], 0
    while unfinished > 1:
        while later and later[0][0] <= slot:
            i = heappop(later)[1]
            heappush(ready, (-(-(placed[i] + 1) * whole // parts[i]), i))
        deadline, i = heappop(ready)
        if placed[i] < counts[i]:
            rows.append((names[i], placed[i], slot, placed[i] * whole // parts[i], deadline))
            unfinished -= placed[i] + 1 == counts[i]
        placed[i] += 1
        heappush(later, (placed[i] * whole // parts[i], i))
        slot += 1
    for i, name in enumerate(names):  # the last source takes each slot as it is released
        for block in range(placed[i], counts[i]):
            release = block * whole // parts[i]
            slot = max(slot, release)
            rows.append((name, block, slot, release, -(-(block + 1) * whole // parts[i])))
            slot += 1
    return rows


def place_documents(docs: DataFrame, weights: dict[str, float], block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Give every document its block and slot: ``doc_id, source, row_key, mix, share, block, slot, release,
    deadline, copies, first_char, chars``.

    Identical rows of one document share an entry with their number in
    ``copies``.  Within a source, documents follow a random but repeatable
    order.  Their running volume is summed within small hash buckets and then
    over the buckets' totals, so no task holds a whole source.  Sources without
    a weight join ``(others)``, or the first weighted source if that has none.
    ``share`` is the source's part of all slots.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    weights = weights or {OTHERS: 1.0}
    spare = OTHERS if weights.get(OTHERS, 0) > 0 else min(n for n, w in weights.items() if w > 0)
    total = sum(w for w in weights.values() if w > 0)
    shares = F.broadcast(spark.createDataFrame(  # the driver holds the weights anyway
        [(n, w / total) for n, w in weights.items() if w > 0], "mix string, share double"))
    named = shares.select(F.col("mix").alias("source"), "mix")
    keyed = stored(
        docs.select("doc_id", "source", "text").join(F.broadcast(named), "source", "left")
        .select("doc_id", "source", F.coalesce("mix", F.lit(spare)).alias("mix"),
                F.xxhash64("doc_id", "text").alias("row_key"), _size().alias("chars"))
        .groupBy("doc_id", "source", "mix", "row_key", "chars").agg(F.count("*").alias("copies"))
        .withColumn("bucket", F.shiftrightunsigned("row_key", 64 - BUCKETS.bit_length() + 1)), "volumes")
    volume = F.col("chars") * F.col("copies")
    before = Window.partitionBy("mix", "bucket").orderBy("row_key", "doc_id", "source").rowsBetween(
        Window.unboundedPreceding, -1)
    chars = keyed.groupBy("mix").agg(F.sum(volume)).collect()
    slots = stored(spark.createDataFrame(schedule(weights, {mix: (size - 1) // block_chars + 1 for mix, size in chars}),
                                         "mix string, block long, slot long, release long, deadline long"), "schedule")
    totals = keyed.groupBy("mix", "bucket").agg(F.sum(volume).alias("total"))
    offsets = totals.select("mix", "bucket", F.coalesce(F.sum("total").over(
        Window.partitionBy("mix").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    first = F.col("base") + F.coalesce("inner", F.lit(0))
    blocks = (keyed.withColumn("inner", F.sum(volume).over(before)).join(offsets, ["mix", "bucket"])
              .withColumn("first_char", first).withColumn("block", F.floor(first / block_chars)))
    return blocks.join(slots, ["mix", "block"]).join(shares, "mix").select(
        "doc_id", "source", "row_key", "mix", "share", "block", "slot", "release", "deadline", "copies", "first_char", "chars")


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Sort ``docs`` into the mixed order: all rows and columns stay, read in order they follow the weights.

    Once a source has no blocks left the others close its gaps.  A third of
    equal rows stays spread: rows of one slot are ordered by a random key.  An
    empty table stays empty.
    """
    weights = weights or volume_weights(docs)
    if not weights:
        return docs
    slots = place_documents(docs, weights, block_chars).select(
        F.col("row_key").alias("_key"), F.col("source").alias("_source"), F.col("slot").alias("_slot")).distinct()
    mixed = (docs.withColumn("_row", F.xxhash64("doc_id", "text"))
             .join(slots, (F.col("_row") == F.col("_key")) & F.col("source").eqNullSafe(F.col("_source"))))
    return mixed.orderBy("_slot", F.rand(11)).select(*docs.columns)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The slot of every document in a mix that favours small sources; one row per document."""
    docs = table(spark, root, "documents")
    placed = place_documents(docs, volume_weights(docs))
    return (placed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("doc_id", "source", "mix", "share", "block", "slot", "release", "deadline"))
