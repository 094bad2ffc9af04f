"""Cutting a corpus into shards whose largest is as small as it can be.

Documents with equal texts form a group that stays together.  Groups are laid
out in one fixed order (by text hash) with running byte totals, and shards are
contiguous pieces of that order.  The smallest capacity that suffices is found
by a search that checks a candidate greedily: fill a shard until the next
group would not fit, then start another.  Each pass over the running totals
tests several capacities at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from slotpack.llm.common import read_documents, text_of

#: Running totals are built in this many ranges of the hash, as a power of two.
RANGE_BITS = 10
#: Capacities tested in one pass.
TESTED = 48
#: Slots of one shard are numbered in this many independent parts.
PARTS = 64
#: Bytes of text in a part, beyond which there are more parts.
PART_BYTES = 128 << 20


def running_totals(groups: DataFrame) -> DataFrame:
    """``(_group, _bytes)`` rows with ``_end``, the bytes up to and including the group."""
    span = F.shiftright("_group", 64 - RANGE_BITS)
    inner = groups.withColumn("_range", span).withColumn(
        "_end", F.sum("_bytes").over(W.partitionBy("_range").orderBy("_group")))
    ranges = groups.groupBy(span.alias("_range")).agg(F.sum("_bytes").alias("_sum"))
    starts = ranges.select("_range", (F.sum("_sum").over(W.orderBy("_range")) - F.col("_sum")).alias("_start"))
    return inner.join(starts, "_range").select("_group", (F.col("_end") + F.col("_start")).alias("_end"))


def _fill(totals: DataFrame, capacities: list[int], shards: int) -> list[list[int]]:
    """For each capacity, where greedily filled shards end (all but the last)."""
    ends = [[0] for _ in capacities]
    for _ in range(shards - 1):
        limits = [e[-1] + c for e, c in zip(ends, capacities)]
        reach = (totals.where(F.col("_end").between(min(e[-1] for e in ends), max(limits)))
                 .agg(*[F.max(F.when(F.col("_end") <= x, F.col("_end"))) for x in limits]).first())
        for e, r in zip(ends, reach):
            e.append(max(e[-1], r or 0))
    return [e[1:] for e in ends]


def smallest_capacity(totals: DataFrame, total: int, largest: int, shards: int) -> tuple[int, list[int]]:
    """The least capacity for which ``shards`` shards suffice, and the shard ends.

    It lies between the mean and the mean plus the largest group: with the
    latter every shard but the last is filled beyond the mean.
    """
    low, high = max(largest, -(-total // shards)), -(-total // shards) + largest
    while True:
        step = max(1, -(-(high - low) // TESTED))
        tried = list(range(low, high, step)) + [high]
        ends = _fill(totals, tried, shards)
        first = next(i for i, (c, e) in enumerate(zip(tried, ends))
                     if total - (e[-1] if e else 0) <= c)
        if step == 1 or first == 0:
            return tried[first], ends[first]
        low, high = tried[first - 1] + 1, tried[first]


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Each document with its ``size`` (UTF-8 bytes of the text plus 1), ``shard`` and ``slot``.

    Shards hold nearly equal bytes; equal texts share a shard.  Slots number a
    shard's documents from 0 without gaps.  A NULL text counts as empty.
    Repeated rows keep a slot each.  Input columns named like the new ones are
    replaced.  An empty table gives an empty result.
    """
    size = (F.octet_length(text_of(text)) + 1).cast("long")
    rows = docs.withColumn("size", size).withColumn("_group", F.xxhash64(text_of(text)))
    groups = rows.groupBy("_group").agg(F.sum("size").alias("_bytes")).persist()
    total, largest = groups.agg(F.sum("_bytes"), F.max("_bytes")).first()
    cuts: list[int] = []
    if total and shards > 1:
        totals = running_totals(groups).persist()
        _, ends = smallest_capacity(totals, total, largest, shards)
        cuts = [r[0] for r in totals.where(F.col("_end").isin(ends)).select("_group").collect()]
        totals.unpersist()
    groups.unpersist()
    parts = max(PARTS, (total or 0) // PART_BYTES)  # rows are numbered in parts of bounded size
    shard = sum((F.when(F.col("_group") > c, 1).otherwise(0) for c in cuts), F.lit(0))
    rows = (rows.withColumn("shard", shard.cast("int"))
            .withColumn("_part", F.pmod(F.xxhash64(F.col(id_col), F.lit(1)), F.lit(parts)).cast("int")))
    counts = rows.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select("shard", "_part", (F.sum("_n").over(
        W.partitionBy("shard").orderBy("_part")) - F.col("_n")).alias("_start"))
    place = F.row_number().over(W.partitionBy("shard", "_part").orderBy(id_col, "_group"))
    kept = [c for c in docs.columns if c.lower() not in ("size", "shard", "slot")]
    return (rows.withColumn("_place", place).join(starts, ["shard", "_part"])
            .select(*kept, "size", "shard", (F.col("_start") + F.col("_place") - 1).cast("long").alias("slot")))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    docs = read_documents(spark, folder)
    docs = docs.select("doc_id", "text", F.crc32(text_of().cast("binary")).alias("text_crc32"))
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
