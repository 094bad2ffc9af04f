"""Near-duplicate documents by SimHash: an inverted index of fingerprint bytes.

A fingerprint has 64 bits, one byte for each of eight positions.  Two
fingerprints that differ in at most four bits differ in at most four bytes, so
they share at least four bytes by position.  The index lists fingerprints by
the bytes they have at three positions; twenty choices of three positions are
enough for every pair with four shared bytes to meet in a list.  Within a list
the shared bytes of each pair are tallied, pairs below four are dropped, and
the rest are verified bit by bit.

Equal fingerprints are one entry of the index, however many documents have
them.  A crowded list is dealt over several tasks as pairs of blocks, and a
task returns only the links that connect what is not connected yet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from slotpack.llm.common import read_documents, stored
from slotpack.llm.components import connected_components
from slotpack.llm.hashing import words_of

SHINGLE = 4
SEED = 42
BYTES = 8
#: Shingles of one text are hashed and counted in runs of this many.
RUN = 1 << 18


def covering_triples() -> list[tuple[int, ...]]:
    """Triples of byte positions such that any four positions contain one of them.

    The positions are dealt over three groups in a ring.  Triples inside a group,
    and those with two positions in a group and one in the next, will do.
    """
    group = [i % 3 for i in range(BYTES)]
    shapes = {(g, g, g) for g in range(3)} | {tuple(sorted((g, g, (g + 1) % 3))) for g in range(3)}
    return [t for t in combinations(range(BYTES), 3) if tuple(sorted(group[i] for i in t)) in shapes]


TRIPLES = covering_triples()


def fingerprint(text: str | None) -> int:
    """The text's fingerprint: each bit that more than half of the shingles' hashes have; 0 without words."""
    words = words_of(text)
    if not words:
        return 0
    width = min(SHINGLE, len(words))
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = np.append(0, ends[:-1] + 1)[:len(words) - width + 1].tolist()
    ends = ends[width - 1:].tolist()
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(begins), RUN):
        hashes = np.fromiter((xxh64_intdigest(line[a:b], SEED) for a, b in
                              zip(begins[at:at + RUN], ends[at:at + RUN])), np.uint64)
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(begins), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """``(id, bits)`` with the fingerprint as a signed number."""
    def run(batches):
        for rows in batches:
            bits = np.array([fingerprint(t) for t in rows["text"]], np.uint64)
            yield pd.DataFrame({"id": rows["id"], "bits": bits.view(np.int64)})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    return rows.mapInPandas(run, "id long, bits long")


def shared_bytes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """At how many positions fingerprints have equal bytes."""
    return ((a ^ b)[..., None].view(np.uint8) == 0).sum(-1)


def close(a: np.ndarray, b: np.ndarray, bits: int) -> np.ndarray:
    """Which pairs share enough bytes and differ in at most ``bits`` bits."""
    enough = shared_bytes(a, b) >= BYTES - bits
    enough[enough] = np.bitwise_count((a ^ b)[enough]) <= bits
    return enough


def _large_list(held: pd.DataFrame, bits: int) -> Iterator[tuple[int, int]]:
    """Links, as places in ``held``, that connect all close members of one list, sorted by side.

    Members of side 1 meet those of side 0 only, if there are both.
    """
    prints = held["bits"].to_numpy().view(np.uint64)
    split = int((held["side"] == 0).sum()) if held["side"].nunique() == 2 else 0
    group = np.arange(len(prints))
    for i in range(max(1, split), len(prints)):
        others = np.flatnonzero(close(prints[i], prints[:split or i], bits))
        for g, first in zip(*np.unique(group[others], return_index=True)):
            if g != group[i]:
                yield i, others[first]
        if len(others):
            group[np.isin(group, np.append(group[others], group[i]))] = group[i]


def links_in_lists(members: DataFrame, bits: int, small: int = 16) -> DataFrame:
    """``(a, b)`` links from ``(list, side, bits)`` rows that are sorted by list within partitions."""
    def links(rows: pd.DataFrame):
        of, prints = rows["list"].to_numpy(), rows["bits"].to_numpy().view(np.uint64)
        first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        sizes = np.diff(np.append(first, len(of)))
        few = np.repeat((sizes <= small), sizes) & (rows["side"].to_numpy() < 0)
        a, b = [], []
        for lag in range(1, small):  # all pairs of the small lists, one distance at a time
            at = np.flatnonzero((of[lag:] == of[:-lag]) & few[lag:])
            at = at[close(prints[at], prints[at + lag], bits)]
            a.append(prints[at])
            b.append(prints[at + lag])
        for start, size in zip(first.tolist(), sizes.tolist()):
            if not few[start] and size > 1:
                held = rows.iloc[start:start + size].sort_values("side")
                pairs = list(_large_list(held, bits))
                own = held["bits"].to_numpy().view(np.uint64)
                a.append(own[[i for i, _ in pairs]])
                b.append(own[[j for _, j in pairs]])
        return pd.DataFrame({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})

    def run(batches):
        rest = None
        for rows in batches:
            rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
            last = rows["list"] == rows["list"].iloc[-1] if len(rows) else []
            rest = rows[last]
            if len(rows) > len(rest):
                yield links(rows[~last])
        if rest is not None and len(rest):
            yield links(rest)

    return members.mapInPandas(run, "a long, b long")


def near_fingerprints(docs: DataFrame, id_col: str = "doc_id", text: str = "text", bits: int = 4,
                      block: int = 4096) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row.

    Documents whose fingerprints differ in at most ``bits`` (up to 4) bits are
    linked; a component's id is the smallest document id in it.  Shingles are four
    words, repeats included; a shorter text is one shingle.  NULL, empty and
    wordless texts have fingerprint 0 and are linked like any other.  Rows that
    repeat an id count as one document each.  Ids are integers and never NULL.
    Other columns are not used.  An empty table gives an empty result.

    A list of more than ``block`` fingerprints is compared as pairs of blocks.
    """
    if not 0 <= bits <= 4:
        raise ValueError("the index finds fingerprints that differ in up to 4 bits")
    prints = stored(fingerprints(docs, id_col, text), "fingerprints")
    first = stored(prints.groupBy("bits").agg(F.min("id").alias("first")), "different-fingerprints")
    key = F.array(*[sum((F.shiftrightunsigned("bits", 8 * p).bitwiseAND(255) * 256 ** i for i, p in enumerate(t)),
                        F.lit(n * 256 ** 3)) for n, t in enumerate(TRIPLES)])
    entries = first.select("bits", F.explode(key).alias("list"))
    crowded = entries.groupBy("list").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block).select(
        "list", F.ceil(F.col("n") / block).alias("blocks"))
    placed = entries.join(crowded, "list", "left")
    own = F.pmod(F.xxhash64("bits"), F.col("blocks"))
    whole = placed.where("blocks is null").select("list", F.lit(-1).alias("side"), "bits")
    dealt = (placed.where("blocks is not null").withColumn("own", own)
             .select("list", "bits", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select(F.xxhash64("list", F.least("own", "other"), F.greatest("own", "other")).alias("list"),
                     (F.col("own") > F.col("other")).cast("int").alias("side"), "bits"))
    members = whole.union(dealt).repartition("list").sortWithinPartitions("list")
    found = connected_components(links_in_lists(members, bits))
    groups = first.join(found, first["bits"] == found["node"], "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("group"))
    smallest = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    known = groups.join(smallest, "group").select("bits", "component_id")
    return prints.join(known, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and component of every document."""
    return near_fingerprints(read_documents(spark, folder))
