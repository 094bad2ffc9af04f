"""Near-duplicate documents: HyperMinHash sketches, banding, exact verification.

A document's set holds its distinct five-word windows.  The sketch keeps, for
each of 128 buckets, the smallest hash of the set in a compressed register:
the count of its leading zeros and the ten bits after them.  Runs of four
registers form bands; documents that agree in a band are candidates, and
chains of candidates form families.  Pages made from one template often agree in
a band without being alike, so larger families are split first: a chain then
needs a band in common and registers that allow the threshold.

Documents with equal sets are collapsed to one first.  Families are compared
block by block inside tasks: registers give the estimated similarity, and pairs
that could reach the threshold are confirmed on the full sets.  A task tests
only pairs that are not connected yet and returns the links that connect them,
never all pairs, so no link between components is lost and hot groups stay
cheap to move.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotpack.llm.common import read_documents, stored
from slotpack.llm.components import connected_components
from slotpack.llm.hashing import WordNumbers, mixed, numbers_of, windows, words_of

SHINGLE = 5
BUCKETS_LOG2 = 7
BUCKETS = 1 << BUCKETS_LOG2
MANTISSA = 10
BAND = 4
#: Larger families are split by their registers before texts are compared.
SMALL_FAMILY = 256
#: Sketches of one band that a task compares; more are compared as pairs of blocks.
SKETCHES = 16_384
#: Window hashes that a block of texts holds on average.
BLOCK_SHINGLES = 4_000_000


def shingles(text: str | None, known: WordNumbers) -> np.ndarray:
    """The sorted distinct window hashes of a text."""
    return np.unique(windows(numbers_of(words_of(text), known), SHINGLE))


def _donors() -> np.ndarray:
    """For each bucket, the order in which it asks others for a value while it is empty."""
    rng = np.random.default_rng(5)
    return np.stack([np.append(i, rng.permutation(BUCKETS)) for i in range(BUCKETS)])


DONORS = _donors()


def registers(hashes: np.ndarray) -> np.ndarray:
    """The compressed registers of a non-empty sorted set of hashes.

    An empty bucket takes the register of another, chosen by a fixed random
    order, so that small sets fill all bands and equal registers still occur
    with the probability of the sets' Jaccard similarity.
    """
    bucket = hashes >> np.uint64(64 - BUCKETS_LOG2)
    first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    rest = (hashes[first] << np.uint64(BUCKETS_LOG2)).astype(np.float64)
    fraction, exponent = np.frexp(rest)
    value = np.full(BUCKETS, -1, np.int32)
    value[bucket[first].astype(np.int64)] = ((64 - exponent) << MANTISSA) + (
        fraction * (2 << MANTISSA)).astype(np.int64) % (1 << MANTISSA)
    if len(first) < BUCKETS:
        donor = DONORS[np.arange(BUCKETS), (value >= 0)[DONORS].argmax(1)]
        value = value[donor]
    return value.astype(np.uint16)


def bands(sketch: np.ndarray) -> np.ndarray:
    """One hash for every run of ``BAND`` registers."""
    rows = sketch.astype(np.uint64).reshape(-1, BAND)
    out = np.arange(len(rows), dtype=np.uint64)
    for i in range(BAND):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return out.view(np.int64)


#: Chance of equal registers from different minima: the mantissa bits and, mostly, small differences in zeros.
COLLISION = 1 / 3 / (1 << MANTISSA)


def similarity(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity to each of ``others``, corrected for chance collisions."""
    equal = (others == sketch).mean(1)
    return np.maximum(0, (equal - COLLISION) / (1 - COLLISION))


def least_estimate(percent: int) -> float:
    """The estimate that a pair of ``percent`` similarity stays above (by 4.5 standard errors)."""
    limit = percent / 100
    return limit - 4.5 * np.sqrt(limit * (1 - limit) / BUCKETS)


def link_sketches(sketches: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each sketch, the place of the first one that it reaches over pairs that may be similar enough.

    Each sketch is compared only with those that no earlier one has reached, so
    groups of true near-copies cost little more than one comparison a member.
    """
    least, root = least_estimate(percent), np.arange(len(sketches))
    left = np.arange(len(sketches))
    while len(left):
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            i = reached.pop()
            close = ((similarity(sketches[i], sketches[left]) >= least)
                     & (100 * np.minimum(sizes[left], sizes[i]) >= percent * np.maximum(sizes[left], sizes[i])))
            root[left[close]] = first
            reached.extend(left[close])
            left = left[~close]
    return root


def link_members(sets: list[np.ndarray], split: int, percent: int) -> list[tuple[int, int]]:
    """Links that connect all members whose similarity reaches ``percent`` directly or over others.

    Members before ``split`` form one block and the rest another, whose inner
    pairs are compared elsewhere; with ``split`` 0 all pairs are compared.
    Estimates rule out only pairs far below the threshold (by 4.5 standard errors).
    """
    sketches = np.stack([registers(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    group = np.arange(len(sets))
    least = least_estimate(percent)
    links = []
    for i in range(max(1, split), len(sets)):
        end = split or i
        close = similarity(sketches[i], sketches[:end])
        possible = (close >= least) & (100 * np.minimum(sizes[:end], sizes[i])
                                       >= percent * np.maximum(sizes[:end], sizes[i]))
        for j in sorted(np.flatnonzero(possible), key=lambda j: -close[j]):
            if group[i] == group[j]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def sketch_documents(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """``(id, n_shingles, sum, sketch)``; equal sets have equal ``n_shingles`` and ``sum``."""
    def run(batches):
        known = WordNumbers()
        for rows in batches:
            sets = [shingles(t, known) for t in rows[text]]
            yield pd.DataFrame({
                id_col: rows[id_col], "n_shingles": [len(s) for s in sets],
                "sum": np.array([mixed(s).sum() for s in sets], np.uint64).view(np.int64),
                "sketch": [registers(s).tobytes() if len(s) else None for s in sets]})

    rows = docs.select(id_col, text)
    return rows.mapInPandas(run, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, "
                                 "n_shingles long, sum long, sketch binary")


def _by_group(rows: DataFrame, links, schema: str) -> DataFrame:
    """``links`` applied to each ``group`` of the rows, which one task reads after another."""
    def run(batches):
        held = []
        for batch in batches:
            for _, group in batch.groupby("group", sort=False):
                if held and held[-1]["group"].iloc[0] != group["group"].iloc[0]:
                    yield links(pd.concat(held))
                    held = []
                held.append(group)
        if held:
            yield links(pd.concat(held))

    return rows.repartition("group").sortWithinPartitions("group").mapInPandas(run, schema)


def _in_blocks(members: DataFrame, blocks: DataFrame, key: str) -> DataFrame:
    """Adds ``group`` and ``side`` to members: the blocks of each ``key`` meet in pairs, a single one alone.

    ``blocks`` has the number of blocks for each key.
    """
    return (members.join(blocks, key).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("group", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")))
            .withColumn("side", (F.col("own") > F.col("other")).cast("int"))
            .drop("own", "other", "blocks"))


def _band_rows(batches):
    for rows in batches:
        found = [bands(np.frombuffer(s, np.uint16)) for s in rows["sketch"]]
        yield pd.DataFrame({"id": np.repeat(rows["id"].to_numpy(), BUCKETS // BAND),
                            "band": np.concatenate([np.zeros(0, np.int64), *found])})


def candidate_families(sketches: DataFrame, percent: int, small: int = SMALL_FAMILY,
                       block: int = SKETCHES) -> DataFrame:
    """``(id, component)`` of documents that may have a near-duplicate, from ``(id, n_shingles, sketch)`` rows.

    Documents that agree in a band form chains.  Chains of more than ``small``
    members are split: their members stay together when pairs join them that share
    a band and whose registers allow a similarity of ``percent``.
    """
    heads = stored(sketches.select("id", "sketch").mapInPandas(_band_rows, "id long, band long"), "bands")
    hubs = heads.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    chains = stored(connected_components(heads.join(hubs, "band").select(
        F.col("id").alias("a"), F.col("hub").alias("b"))).withColumnRenamed("node", "id"), "chains")
    large = stored(chains.groupBy("component").count().where(F.col("count") > small).select("component"), "large")
    if large.isEmpty():
        return chains
    rows = heads.join(chains.join(large, "component", "left_semi"), "id", "left_semi")
    blocks = rows.groupBy("band").count().where("count > 1").select(
        "band", F.ceil(F.col("count") / block).alias("blocks"))
    placed = _in_blocks(rows, blocks, "band").hint("merge").join(sketches, "id").select(
        "group", "id", "n_shingles", "sketch")

    def links(rows):
        ids = rows["id"].to_numpy()
        table = np.frombuffer(b"".join(rows["sketch"]), np.uint16).reshape(-1, BUCKETS)
        root = link_sketches(table, rows["n_shingles"].to_numpy(), percent)
        linked = root != np.arange(len(root))
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})

    split = connected_components(_by_group(placed, links, "a long, b long")).withColumnRenamed("node", "id")
    return chains.join(large, "component", "left_anti").select("id", "component").union(split)


def _confirmed(members: DataFrame, percent: int) -> DataFrame:
    """``(a, b)`` links from ``(group, side, id, text)`` rows."""
    def links(rows):
        known, rows = WordNumbers(), rows.sort_values(["side", "id"])
        sets = [shingles(t, known) for t in rows["text"]]
        ids = rows["id"].to_numpy()
        split = int((rows["side"] == 0).sum()) if (rows["side"] == 1).any() else 0
        found = link_members(sets, split, percent)
        return pd.DataFrame({"a": [ids[i] for i, _ in found], "b": [ids[j] for _, j in found]}, dtype="int64")

    return _by_group(members, links, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", percent: int = 75,
                    block: int = 2048, small: int = SMALL_FAMILY) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row.

    Documents are linked when their sets of distinct five-word windows have a
    Jaccard similarity of at least ``percent``; components follow links, and the
    smallest id of each is kept.  A text of under five words is one window; NULL
    and wordless texts have none and stay alone.  Of rows that repeat an id, all
    share a component.  Ids are integers and never NULL.  Other columns are not
    used.  An empty table gives an empty result.

    Families of more than ``small`` different sets are first split by their
    registers.  Those of more than ``block`` sets, or of long texts, are compared as
    pairs of blocks, so a task holds at most two blocks.
    """
    sketches = stored(sketch_documents(docs, id_col, text).withColumnRenamed(id_col, "id"), "sketches")
    worded = sketches.where("n_shingles > 0")
    classes = worded.groupBy("n_shingles", "sum").agg(F.min("id").alias("first"))
    copies = worded.join(classes, ["n_shingles", "sum"]).where("id <> first").select(
        F.col("id").alias("a"), F.col("first").alias("b"))
    different = worded.join(classes, ["n_shingles", "sum"]).where("id = first").select("id", "n_shingles", "sketch")
    lengths = sketches.groupBy("id").agg(F.sum("n_shingles").alias("n_shingles"))
    families = stored(candidate_families(different, percent, small).join(lengths, "id"), "families")
    blocks = families.groupBy("component").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / block, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    placed = _in_blocks(families, blocks, "component").select("id", "group", "side")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    # The member list grows with the documents, so it is never broadcast.
    members = placed.hint("merge").join(texts, "id").select("group", "side", "id", "text")
    links = _confirmed(members, percent)
    found = connected_components(links.union(copies))
    return (sketches.join(found, sketches["id"] == found["node"], "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(read_documents(spark, folder))
