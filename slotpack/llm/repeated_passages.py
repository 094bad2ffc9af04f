"""Removing long byte strings that occur more than once in a corpus.

A byte goes when any ``LENGTH``-byte string that covers it also starts anywhere
else.  Strings are brought together by anchors: of all ``GRAM``-byte pieces of a
string, the one with the smallest hash (the leftmost, on ties).  Equal strings
have equal anchors at equal places, so only segments around anchors that occur
twice need to be compared, aligned at their anchors.

The comparison builds the order of all aligned suffixes column by column, from
the right: each round inserts one byte of every segment, rearranges the
segments stably by it and updates the common prefix of neighbours.  This is
the column-wise construction of a Burrows-Wheeler transform with its common
prefixes, over segments that Spark's shuffle delivers as sorted files.  A
string that starts at a column is repeated where a neighbour shares at least
``LENGTH`` bytes.

Equal segments of different texts are repeated as a whole, so only one of each
is compared, however many copies there are.  An anchor with very many different
segments would still fill one task.  Their strings are counted by hash instead.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from slotpack.llm.common import read_documents, stored, text_of
from slotpack.llm.hashing import mixed

LENGTH = 200
GRAM = 40
#: Starts of pieces within one string.
REACH = LENGTH - GRAM + 1
#: Texts are hashed in stretches of this many strings; the position takes 20 bits.
STRETCH = 1 << 18
#: Segments that one construction handles; an anchor with more different ones has its strings counted.
SEGMENTS = 20_000

_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, for every place in a stretch."""
    factors = np.full(STRETCH + LENGTH, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _stretch_anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWERS[:len(data)], out=sums[1:])
    pieces = len(data) - GRAM + 1
    hashes = mixed((sums[GRAM:] - sums[:-GRAM]) * _INVERSES[:pieces])
    place = np.uint64((1 << 20) - 1)
    ranked = np.full(-(-pieces // REACH) * REACH, np.iinfo(np.uint64).max)
    ranked[:pieces] = hashes & ~place | np.arange(pieces, dtype=np.uint64)
    table = ranked.reshape(-1, REACH)
    ahead = np.minimum.accumulate(table, 1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], 1)[:, ::-1].ravel()
    strings = len(data) - LENGTH + 1
    anchor = (np.minimum(behind[:strings], ahead[REACH - 1:REACH - 1 + strings]) & place).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    last = np.append(first[1:], strings) - 1
    return hashes[anchor[first]].view(np.int64), anchor[first], first, last


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and place of each anchor, with the first and last string start that it serves."""
    found = [(np.zeros(0, np.int64),) * 4]
    for at in range(0, len(data) - LENGTH + 1, STRETCH):
        hashes, *places = _stretch_anchors(data[at:at + STRETCH + LENGTH - 1])
        found.append((hashes, *[p + at for p in places]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def repeated_starts(groups: np.ndarray, before: np.ndarray, segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The first and last string start in each segment that another segment of its group repeats.

    ``groups`` is sorted; ``before`` is the number of bytes ahead of the anchor.
    Starts count from the beginning of the segment; -1 where there is none.
    """
    n, width, none = len(segments), REACH - 1 + LENGTH, 256
    lengths = np.array([len(s) for s in segments])
    shift = REACH - 1 - before
    row = np.repeat(np.arange(n), lengths)
    column = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + shift[row]
    table = np.full((width, n), none, np.int16)
    table[column, row] = np.frombuffer(b"".join(segments), np.uint8)
    group = np.cumsum(np.append(False, groups[1:] != groups[:-1])).astype(np.int64) * 257
    order, common = np.arange(n), np.zeros(n + 1, np.int64)
    low, high = np.full(n, -1), np.full(n, -1)
    for c in range(width - 1, -1, -1):
        key = group[order] + table[c][order]
        moved = np.argsort(key, kind="stable") if (key[1:] < key[:-1]).any() else np.arange(n)
        key, left, right = key[moved], moved[:-1], moved[1:]
        same = (key[1:] == key[:-1]) & (key[1:] % 257 != none)
        shared = common[right]
        apart = np.flatnonzero(same & (right != left + 1))
        if len(apart):
            shared[apart] = np.minimum.reduceat(
                common, np.stack([left[apart] + 1, right[apart] + 1], 1).ravel())[::2]
        common = np.concatenate([[0], np.where(same, shared + 1, 0), [0]])
        order = order[moved]
        if c < REACH:
            found = order[(common[:-1] >= LENGTH) | (common[1:] >= LENGTH)]
            low[found] = c
            high[found] = np.where(high[found] < 0, c, high[found])
    hit = low >= 0
    return np.where(hit, low - shift, -1), np.where(hit, high - shift, -1)


def _anchor_rows(batches):
    for rows in batches:
        hashes, counts, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for key, text in zip(rows["key"], rows["text"]):
            found, times = np.unique(anchors(_bytes(text))[0], return_counts=True)
            hashes.append(found)
            counts.append(times)
            keys.append(np.full(len(found), key))
        yield pd.DataFrame({"hash": np.concatenate(hashes), "key": np.concatenate(keys),
                            "n": np.concatenate(counts)})


def _segment_rows(batches):
    """Each different segment of a text once; strings repeated within it also as ready spans."""
    for rows in batches:
        out = []
        for key, text, wanted in zip(rows["key"], rows["text"], rows["hashes"]):
            data = _bytes(text)
            whole = data.tobytes()
            hashes, place, first, last = anchors(data)
            seen = {}
            for i in np.flatnonzero(np.isin(hashes, wanted)):
                a, b = int(first[i]), int(last[i]) + LENGTH
                seen.setdefault((int(hashes[i]), int(place[i]) - a, whole[a:b]), []).append(a)
            for (h, ahead, segment), starts in seen.items():
                out.append((h, key, starts[0], ahead, segment))
                if len(starts) > 1:
                    out.extend((None, key, a, a + len(segment), None) for a in starts)
        yield pd.DataFrame(out, columns=["hash", "key", "start", "ahead", "segment"]).astype({"hash": "Int64"})


def _compared(batches):
    """Spans of repeated strings in segments of a single carrier, from segments sorted by anchor."""
    def spans(rows):
        low, high = repeated_starts(rows["hash"].to_numpy(np.int64), rows["ahead"].to_numpy(np.int64),
                                    list(rows["segment"]))
        hit, start = (low >= 0) & (rows["carriers"].to_numpy() == 1), rows["start"].to_numpy()
        return pd.DataFrame({"key": rows["key"].to_numpy()[hit], "start": (start + low)[hit],
                             "end": (start + high + LENGTH)[hit]})

    held = None
    for rows in batches:
        held = rows if held is None else pd.concat([held, rows], ignore_index=True)
        while len(held) >= SEGMENTS:
            hashes = held["hash"].to_numpy()
            cut = np.searchsorted(hashes, hashes[SEGMENTS - 1], "left") or np.searchsorted(hashes, hashes[0], "right")
            if cut == len(held):
                break
            yield spans(held[:cut])
            held = held[cut:].reset_index(drop=True)
    if held is not None and len(held):
        yield spans(held)


def _string_rows(batches):
    """A hash of each string in the segments, with its place where the segment has a single carrier."""
    for rows in batches:
        out = [(blake2b(segment[i:i + LENGTH], digest_size=16).digest(), key if carriers == 1 else None, start + i)
               for segment, carriers, key, start in zip(rows["segment"], rows["carriers"], rows["key"], rows["start"])
               for i in range(len(segment) - LENGTH + 1)]
        yield pd.DataFrame(out, columns=["string", "key", "start"]).astype({"key": "Int64"})


def different_segments(segments: DataFrame) -> DataFrame:
    """Each segment once, with its number of carriers; ``key`` and ``start`` tell the place of a single one."""
    return segments.where("segment IS NOT NULL").groupBy("hash", "ahead", "segment").agg(
        F.count("*").alias("carriers"), F.max("key").alias("key"), F.max("start").alias("start"))


def _copied(segments: DataFrame, different: DataFrame) -> DataFrame:
    """The spans of all segments that have several carriers."""
    place = ["hash", "ahead", F.sha2("segment", 256).alias("digest")]
    copied = different.where("carriers > 1").select(*place).hint("merge")
    return (segments.where("segment IS NOT NULL")
            .select(*place, "key", "start", (F.col("start") + F.length("segment")).alias("end"))
            .join(copied, ["hash", "ahead", "digest"], "left_semi").select("key", "start", "end"))


def _counted(crowded: DataFrame) -> DataFrame:
    """The spans of repeated strings in segments of a single carrier, found by counting."""
    strings = stored(crowded.select("segment", "carriers", "key", "start").mapInPandas(
        _string_rows, "string binary, key long, start long"), "strings")
    repeated = strings.groupBy("string").count().where("count > 1").hint("merge")
    return (strings.where("key IS NOT NULL").join(repeated, "string", "left_semi")
            .select("key", "start", (F.col("start") + LENGTH).alias("end")))


def merged(spans: list) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                 max_segments: int = SEGMENTS) -> DataFrame:
    """``(key, spans)``: byte ranges to remove, for texts that have any.

    ``key`` is ``xxhash64(id, text)``; rows equal in both share it, and each makes
    the other's strings repeated.  NULL texts are empty.  ``max_segments`` is the
    number of different segments of one anchor that a task compares; it does not
    change the result.
    """
    rows = docs.select(F.xxhash64(F.col(id_col), text_of(text)).alias("key"), text_of(text).alias("text"))
    found = rows.mapInPandas(_anchor_rows, "hash long, key long, n long")
    wanted = (found.withColumn("all", F.sum("n").over(W.partitionBy("hash"))).where("all > 1")
              .groupBy("key").agg(F.collect_set("hash").alias("hashes"), F.max("n").alias("n")))
    segments = stored(rows.join(wanted.drop("n"), "key").mapInPandas(
        _segment_rows, "hash long, key long, start long, ahead long, segment binary"), "segments")
    different = stored(different_segments(segments), "different-segments")
    # Stored, so that Spark knows its size and broadcasts it only while it is small.
    crowds = stored(different.groupBy("hash").count().where(F.col("count") > max_segments).select("hash"), "crowds")
    compared = (different.join(crowds, "hash", "left_anti").repartition("hash").sortWithinPartitions("hash")
                .mapInPandas(_compared, "key long, start long, end long"))
    inside = segments.where("segment IS NULL").select("key", "start", F.col("ahead").alias("end"))
    return (compared.union(_counted(different.join(crowds, "hash", "left_semi")))
            .union(_copied(segments, different)).union(inside)
            .groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans")))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                    max_segments: int = SEGMENTS) -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)`` for every row; ``kept`` holds the bytes that stay.

    Matches never cross texts.  NULL texts are empty.  Texts under ``LENGTH``
    bytes stay whole.  Other columns are not used.  An empty table gives an
    empty result.
    """
    def run(batches):
        for rows in batches:
            out = []
            for key, body, spans in zip(rows[id_col], rows["text"], rows["spans"]):
                data = _bytes(body).tobytes()
                gone = merged([(s["start"], s["end"]) for s in spans] if spans is not None else [])
                edges = [0, *[x for span in gone for x in span], len(data)]
                out.append((key, len(data), sum(b - a for a, b in gone), len(gone),
                            b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))))
            yield pd.DataFrame(out, columns=[id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    rows = docs.select(id_col, text_of(text).alias("text"), F.xxhash64(F.col(id_col), text_of(text)).alias("key"))
    return rows.join(find_repeats(docs, id_col, text, max_segments), "key", "left").select(id_col, "text", "spans").mapInPandas(
        run, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, "
             "n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once strings of 200 bytes that occur twice are removed."""
    return without_repeats(read_documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
