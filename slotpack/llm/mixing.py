"""Mixing sources to target weights by entropy balancing.

Every source gets a token target.  Among all ways to give each document a
rate between 0 and ``cap`` copies that meet the targets, entropy balancing
takes the one closest (in relative entropy) to one copy each.  That optimum
tilts a document's rate exponentially with its length,
``min(cap, exp(dual * words))``, with one dual value per source.  The dual is
convex and is solved by Newton steps; each step is one aggregation over the
table of distinct (source, length) pairs, which stands for all documents
exactly.  Rates are then rounded into whole copies so that each source's total
stays within about one short document of its target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from slotpack.llm.common import count_words, cut_lineage, read_documents

#: Documents of one source and length are ranked in this many independent parts.
PARTS = 64


def _source_key(source: str) -> Column:
    """A key that is never NULL and keeps a NULL source apart from every name."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, cap: float) -> DataFrame:
    """Token targets from ``(_source, _total)`` rows.

    Sources take ``weights`` in turn, ordered by code point with NULL last, and
    share ``share`` times all tokens.  No target passes ``cap`` times its
    source's tokens; what lies above is shared again by weight.
    """
    order = W.orderBy(F.col("_source") == "", "_source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    table = cut_lineage(sizes.withColumn(
        "_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))))
    total = table.agg(F.sum("_total")).first()[0] or 0
    level, limit = 0.0, F.col("_total") * cap
    while True:
        full = F.col("_weight") * level >= limit
        held, weight = table.agg(F.sum(F.when(full, limit).otherwise(0.0)),
                                 F.sum(F.when(full, 0.0).otherwise(F.col("_weight")))).first()
        raised = (total * share - held) / weight if weight else level
        if raised <= level * (1 + 1e-15):
            break
        level = raised
    return table.withColumn("_target", F.least(limit, F.col("_weight") * level))


def tilted_rates(lengths: DataFrame, targets: DataFrame, cap: float,
                 tolerance: float = 1e-6, steps: int = 200) -> DataFrame:
    """The dual value per source, as ``targets`` with ``_dual``.

    ``lengths`` holds ``(_source, _size, _docs)``.  Newton steps are kept inside
    a bracket around the root and fall back to halving it, so each source
    converges; a failure to do so raises an error.
    """
    free = F.col("_target") < F.col("_total") * cap * (1 - 1e-12)
    state = (targets.where(F.col("_target") > 0)
             .withColumn("_free", free)
             .withColumn("_dual", F.when(free, F.lit(0.0)).otherwise(F.lit(math.inf)))
             .withColumn("_low", F.lit(-math.inf)).withColumn("_high", F.lit(math.inf))
             .withColumn("_gap", F.when(free, F.lit(math.inf)).otherwise(F.lit(0.0))))
    for _ in range(steps):
        rate = _rate(cap)
        tokens = F.col("_docs") * F.col("_size") * rate
        sums = (lengths.join(state.select("_source", "_dual", "_mean"), "_source")
                .groupBy("_source")
                .agg(F.sum(tokens).alias("_tokens"),
                     F.sum(F.when(rate < cap, tokens * F.col("_size") / F.col("_mean")).otherwise(0.0))
                     .alias("_slope")))
        gap = F.col("_tokens") - F.col("_target")
        low = F.when(gap < 0, F.col("_dual")).otherwise(F.col("_low"))
        high = F.when(gap > 0, F.col("_dual")).otherwise(F.col("_high"))
        newton = F.col("_dual") - F.try_divide(gap, F.col("_slope"))
        halved = (F.when(low == -math.inf, high - 1 - F.abs(high))
                  .when(high == math.inf, low + 1 + F.abs(low)).otherwise((low + high) / 2))
        moved = F.when((F.col("_slope") > 0) & (newton > low) & (newton < high), newton).otherwise(halved)
        done = ~F.col("_free") | (F.abs(gap) <= F.col("_target") * tolerance)
        state = cut_lineage(state.join(sums, "_source").select(
            "_source", "_total", "_target", "_mean", "_free",
            F.when(done, F.col("_dual")).otherwise(moved).alias("_dual"),
            low.alias("_low"), high.alias("_high"),
            F.when(done, 0.0).otherwise(F.abs(gap)).alias("_gap")))
        if not state.where("_gap > 0").head(1):
            return state
    raise RuntimeError(f"entropy balancing did not converge in {steps} Newton steps")


def _rate(cap: float) -> Column:
    return F.least(F.lit(float(cap)), F.exp(F.col("_dual") * F.col("_size") / F.col("_mean")))


def _round_source(key, lengths):
    """Whole copies for each length of one source, longest first.

    The words lost or won by rounding one length are carried to the next, so
    the source ends within about half of its shortest texts of the target.
    """
    import numpy as np

    lengths = lengths.sort_values("_size", ascending=False)
    carried, copies = 0.0, np.zeros(len(lengths), dtype="int64")
    for i, (size, docs, rate, most) in enumerate(zip(
            lengths["_size"], lengths["_docs"], lengths["_rate"], lengths["_most"])):
        wanted = docs * rate * size + carried
        copies[i] = min(max(round(wanted / size), 0), most)
        carried = wanted - copies[i] * size
    return lengths.assign(_copies=copies)[["_source", "_size", "_docs", "_copies"]]


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                cap: int = 2, id_col: str = "doc_id", source: str = "source",
                text: str = "text") -> DataFrame:
    """Each document with the number of copies that the mix takes of it.

    Adds ``size`` (words), ``source_size``, ``target`` (words of its source)
    and ``copies`` (0 to ``cap``); input columns of those names are replaced.
    NULL or wordless texts have size 0 and are taken once.  A NULL source is a
    source of its own.  Repeated rows count as rows.  An empty table gives an
    empty result.  The same rows give the same copies in every run.

    The table of (source, length) pairs bounds what one task rounds: it has at
    most one row for each text length that occurs in a source.
    """
    part = F.pmod(F.xxhash64(F.col(id_col)), F.lit(PARTS)).cast("int")
    rows = (docs.withColumn("size", count_words(F.col(text)))
            .withColumn("_source", _source_key(source)).withColumn("_part", part))
    parts = cut_lineage(rows.groupBy("_source", "size", "_part").agg(F.count(F.lit(1)).alias("_n"))
                        .withColumnRenamed("size", "_size"))
    lengths = cut_lineage(parts.groupBy("_source", "_size").agg(F.sum("_n").alias("_docs")))
    sizes = lengths.groupBy("_source").agg(
        F.sum(F.col("_docs") * F.col("_size")).alias("_total"),
        (F.sum(F.col("_docs") * F.col("_size")) / F.sum("_docs")).alias("_mean"))
    targets = source_targets(sizes, weights, share, cap)
    worded = lengths.where("_size > 0")
    duals = tilted_rates(worded, targets, cap)
    rounded = (worded.join(duals.select("_source", "_dual", "_mean"), "_source")
               .select("_source", "_size", "_docs", _rate(cap).alias("_rate"),
                       (F.col("_docs") * cap).alias("_most"))
               .groupBy("_source")
               .applyInPandas(_round_source, "_source string, _size long, _docs long, _copies long"))
    # Copies beyond an equal number for each document go to the first ones of every part.
    spare = F.col("_copies") % F.col("_docs")
    before = F.sum("_n").over(W.partitionBy("_source", "_size").orderBy("_part"))
    plan = (parts.join(rounded, ["_source", "_size"])
            .withColumn("_before", before)
            .select("_source", F.col("_size").alias("size"), "_part",
                    F.floor(F.col("_copies") / F.col("_docs")).alias("_each"),
                    (F.floor(spare * F.col("_before") / F.col("_docs"))
                     - F.floor(spare * (F.col("_before") - F.col("_n")) / F.col("_docs"))).alias("_more")))
    rank = F.row_number().over(
        W.partitionBy("_source", "size", "_part").orderBy(F.xxhash64(F.col(id_col), F.lit(1)), id_col))
    known = targets.select("_source", F.col("_total").alias("source_size"), F.col("_target").alias("target"))
    kept = [c for c in docs.columns if c.lower() not in ("size", "source_size", "target", "copies")]
    return (rows.join(plan, ["_source", "size", "_part"], "left")
            .withColumn("copies", F.coalesce(
                F.col("_each") + F.when(rank <= F.col("_more"), 1).otherwise(0), F.lit(1)).cast("int"))
            .select(*kept, "size", "_source", "copies")
            .join(known, "_source")
            .select(*kept, "size", "source_size", "target", "copies"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1 takes."""
    docs = read_documents(spark, folder).select("doc_id", "source", "text")
    return (mix_sources(docs)
            .select("doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target",
                    (F.col("size") * F.col("copies")).cast("long").alias("taken")))
