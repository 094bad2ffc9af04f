"""Phrases whose words stand together more often than their parts would suggest.

The words of a language form a weighted de Bruijn graph: nodes are runs of
three words, edges are runs of four that join two overlapping nodes.  Only the
longest run at each word is counted in the texts.  A node's count is the flow
through it: the edges that leave it, plus the runs that end there.  A node whose
flow goes (nearly) all through one edge lies on an unary path; it is compacted
into that edge and is no phrase of its own.

Most runs of a large corpus are rare.  A first pass counts hashes of runs in
buckets, a few bits for each run.  A run in a bucket that stays below the wanted
count is surely rare, and the second pass cuts it short before anything moves.
What is left is counted by its text, so the counts are exact.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotpack.llm.common import UPPER, read_documents, stored, text_of
from slotpack.llm.hashing import mixed

LONGEST = 4
#: Runs of these numbers of words are counted in buckets first.
HASHED = (2, 3)
#: Texts are read in blocks of about this many bytes.
BLOCK = 1 << 20
#: A task sorts about this many bucket numbers at once.
SORTED = 1 << 22
#: Buckets are merged in parts of ``2 ** PART`` and number ``2 ** MOST`` at most.
PART, MOST = 19, 31
#: This many neighbouring buckets share a bit of the filter, which thus has 32 MB at most.
SHARED = 8
#: Letters in lower case, tabs as spaces, and all ends of pieces as line feeds.
SIGNS = bytes.maketrans(f"{UPPER}\t.,;:!?\v\f\r".encode(), f"{UPPER.lower()} ".encode() + b"\n" * 9)
BASE = 0x9E3779B97F4A7C15


class Words:
    """The words of some texts: where each begins and stops in ``signs``, and the piece that holds it.

    One space follows each word, so that a run of words in a piece is one stretch of ``signs``.
    """

    def __init__(self, texts: list[bytes]):
        signs = np.frombuffer(b"\n".join([*texts, b""]).translate(SIGNS), np.uint8)
        ends = signs == 10
        gap = ends | (signs == 32)
        edges = np.flatnonzero(np.diff(gap, prepend=True))
        start, end = edges[::2], edges[1::2]
        self.piece = np.cumsum(ends, dtype=np.int32)[start]
        gap[end] = False
        self.signs = signs[~gap]
        self.stop = np.cumsum(end - start + 1) - 1
        self.begin = self.stop - (end - start)

    def together(self, width: int) -> np.ndarray:
        """Whether each word and the ``width - 1`` after it are in one piece."""
        return self.piece[width - 1:] == self.piece[:1 - width]

    def prepare(self) -> None:
        """Sums that give the hash of any stretch at once."""
        size = len(self.signs) + 1
        power = np.cumprod(np.full(size, BASE, np.uint64))
        self.sums = np.zeros(size, np.uint64)
        np.cumsum(self.signs * power[:-1], out=self.sums[1:])
        self.inverse = np.cumprod(np.full(size, pow(BASE, -1, 1 << 64), np.uint64))[self.begin]

    def buckets(self, at: np.ndarray, width: int, bits: int) -> np.ndarray:
        """The bucket, out of ``2 ** bits``, of the run of ``width`` words at each of the given words."""
        hashes = (self.sums[self.stop[at + width - 1]] - self.sums[self.begin[at]]) * self.inverse[at]
        return (mixed(hashes) >> np.uint64(64 - bits)).astype(np.uint32)

    def runs(self, width: np.ndarray) -> pa.Array:
        """The text of the run of ``width`` words at each word."""
        size = self.stop[np.arange(len(width)) + width - 1] - self.begin
        offsets = np.append(0, np.cumsum(size))
        signs = self.signs[np.arange(offsets[-1]) + np.repeat(self.begin - offsets[:-1], size)]
        return pa.LargeStringArray.from_buffers(len(width), pa.py_buffer(offsets), pa.py_buffer(signs))


def _blocks(batches):
    """``(lang, Words)`` of the texts, a block at a time."""
    for batch in batches:
        held, size = defaultdict(list), defaultdict(int)
        for i in range(0, batch.num_rows, 500):
            rows = batch.slice(i, 500)
            for lang, text in zip(rows["lang"].to_pylist(), rows["text"].to_pylist()):
                held[lang].append(text)
                size[lang] += len(text)
                if size[lang] >= BLOCK:
                    size[lang] = 0
                    yield lang, Words(held.pop(lang))
        for lang, texts in held.items():
            yield lang, Words(texts)


def _packed(buckets: list[np.ndarray], bits: int, min_count: int) -> pa.RecordBatch:
    """``(part, gaps)``: sorted bucket numbers as gaps, none more than ``min_count`` times.

    The gaps' low bytes come first and their high bytes, nearly all zero, last: so they compress well.
    """
    found = np.concatenate(buckets)
    found.sort()
    found = np.append(found[:min_count], found[min_count:][found[min_count:] != found[:-min_count]])
    parts = np.split(found, np.searchsorted(found, np.arange(1, 1 << bits - PART, dtype=np.uint32) << np.uint32(PART)))
    gaps = [np.diff(p & np.uint32((1 << PART) - 1), prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()
            for p in parts]
    return pa.RecordBatch.from_pydict({"part": pa.array([i for i, g in enumerate(gaps) if g], pa.int32()),
                                       "gaps": pa.array([g for g in gaps if g], pa.binary())})


def frequent_buckets(texts: DataFrame, bits: int, min_count: int) -> np.ndarray:
    """One bit for every ``SHARED`` buckets: whether one of them holds ``min_count`` runs or more.

    ``texts`` has ``lang`` and the binary ``text``.  Buckets hold runs of all languages.
    """
    def count(batches):
        held, size = [], 0
        for _, words in _blocks(batches):
            words.prepare()
            for width in HASHED:
                held.append(words.buckets(np.flatnonzero(words.together(width)), width, bits))
                size += len(held[-1])
            if size >= SORTED:
                yield _packed(held, bits, min_count)
                held, size = [], 0
        if size:
            yield _packed(held, bits, min_count)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        found = np.concatenate([np.cumsum(np.frombuffer(g, np.uint8).reshape(4, -1).T.copy().view(np.uint32),
                                          dtype=np.int64) for g in rows["gaps"]])
        many = np.bincount(found, minlength=1 << PART) >= min_count
        return pd.DataFrame({"part": rows["part"][:1], "bits": [np.packbits(
            many.reshape(-1, SHARED).any(axis=1), bitorder="little").tobytes()]})

    parts = (texts.withColumn("lang", F.lit("")).mapInArrow(count, "part int, gaps binary")
             .groupBy("part").applyInPandas(merge, "part int, bits binary"))
    bitmap = np.zeros((1 << bits - PART, (1 << PART) // SHARED // 8), np.uint8)
    for row in parts.collect():
        bitmap[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()


def candidate_runs(docs: DataFrame, lang: str, text: str, min_count: int) -> DataFrame:
    """``(lang, run, n)``: at every word the longest run, of up to four words, that may be frequent.

    Equal runs are partly added up in ``n``.  No run found ``min_count`` times or more is cut short.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), text_of(text).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = min(max((size // 16).bit_length(), PART), MOST)
    min_count = max(min_count, 1)
    likely = docs.sparkSession.sparkContext.broadcast(frequent_buckets(texts, bits, min_count))

    def run(batches):
        for name, words in _blocks(batches):
            words.prepare()
            width = np.ones(len(words.begin), np.int64)
            whole = width > 0
            for k in range(2, LONGEST + 1):
                whole = whole[:-1] & whole[1:] & words.together(k)
                if k in HASHED:
                    at = np.flatnonzero(whole)
                    bit = words.buckets(at, k, bits) // SHARED
                    whole[at] = likely.value[bit >> 3] >> (bit & 7) & 1
                width[:len(whole)] += whole
            found = pc.value_counts(words.runs(width))
            yield pa.RecordBatch.from_arrays([pa.repeat(name, len(found)), found.field(0).cast(pa.string()),
                                              found.field(1)], ["lang", "run", "n"])

    return texts.mapInArrow(run, "lang string, run string, n long")


def count_phrases(docs: DataFrame, lang: str, text: str, min_count: int) -> DataFrame:
    """``(lang, phrase, words, f)`` of every run of one to four words found ``min_count`` times or more.

    The row of no words counts all words of its language.  Each shorter level adds
    up the one above: the flow through a node, runs that end there included.
    """
    level = candidate_runs(docs, lang, text, min_count).groupBy("lang", "run").agg(F.sum("n").alias("n"))
    found = []
    for width in range(LONGEST, -1, -1):
        if width < LONGEST:
            level = level.groupBy("lang", F.substring_index("run", " ", width).alias("run")).agg(F.sum("n").alias("n"))
        found.append(level.where(F.col("n") >= min_count).select(
            "lang", F.col("run").alias("phrase"), F.lit(width).alias("words"), F.col("n").alias("f")))
    # Shorter runs are taken from their own level.  Selecting them only here keeps the levels' plans equal,
    # so that each level is shuffled once.
    length = F.when(F.col("phrase") == "", 0).otherwise(F.regexp_count("phrase", F.lit(" ")) + 1)
    return stored(reduce(DataFrame.union, found), "phrases").where(F.col("words") == length)


def _big(value: Column) -> Column:
    """A count for products that may pass 64 bits."""
    return value.cast("decimal(19,0)")


def uncompacted(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases of two words or more that no longer phrase holds in ``percent`` of their occurrences.

    It is enough to look one word further in both directions: a still longer
    phrase is never more frequent than the one between.
    """
    longer = phrases.where("words > 2")
    first = F.expr("substring_index(phrase, ' ', words - 1)")
    rest = F.expr("substring(phrase, locate(' ', phrase) + 1)")
    flow = longer.select("lang", F.explode(F.array(first, rest)).alias("phrase"), "f").groupBy("lang", "phrase").agg(
        F.max("f").alias("through"))
    return (phrases.where("words > 1").join(flow, ["lang", "phrase"], "left")
            .where(F.col("through").isNull() | (_big(F.col("through")) * 100 < _big(F.col("f")) * percent))
            .drop("through"))


def collocations(docs: DataFrame, min_count: int = 30, percent: int = 80, top: int = 2000,
                 lang: str = "lang", text: str = "text") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of each language.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line
    breaks, pieces into words at spaces and tabs.  A phrase has two to four words
    and occurs ``a >= min_count`` times.  Cutting it in two parts with counts
    ``l`` and ``r`` gives the score ``floor(2000000 * a / (l + r))``; the cut with
    the lowest score counts, the first of equals.  ``n`` is the language's number
    of words.  Phrases that stand within one longer phrase in ``percent`` of their
    occurrences are left out.

    A NULL language is ``und``; NULL and empty texts have no words.  Equal rows
    count each time.  Other columns are not used.  An empty table gives an empty
    result.
    """
    phrases = count_phrases(docs, lang, text, min_count)
    own = uncompacted(phrases, percent)
    cuts = own.select("lang", "phrase", F.col("f").alias("a"),
                      F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn(
        "right", F.expr("substring(phrase, length(left) + 2)"))
    counts = phrases.select("lang", "phrase", "f")
    cuts = (cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"])
                .join(counts.toDF("lang", "right", "r"), ["lang", "right"])
                .withColumns({"a20": _big(F.col("a")) * 2_000_000, "parts": _big(F.col("l")) + _big(F.col("r"))}))
    best = cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(F.expr("a20 div parts").alias("score"), "k", "l", "r")).alias("cut"))
    totals = phrases.where("words = 0").select("lang", F.col("f").alias("n"))
    return (best.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").join(totals, "lang")
            .withColumn("rank", F.expr("row_number() over (partition by lang order by score desc, a desc, phrase)"))
            .where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most cohesive phrases of each language of the documents."""
    return collocations(read_documents(spark, folder))
