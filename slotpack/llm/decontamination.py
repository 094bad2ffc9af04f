"""Finding benchmark questions in documents, re-parameterised ones included.

Numbers, names and units become typed placeholders; several of one kind in a
row are one.  Windows of five such template words are joined by hash between
documents and benchmark items.  A document holds an item when matching windows
at neighbouring offsets cover enough of the item's words, and the placeholders
are filled consistently: equal values in the item stand for equal values in the
document.  Words may so be added, left out or exchanged within an item.

Names are told by their capital letter.  So that letter case never hides an
item, windows of its plain words in lower case are joined the same way, and
either kind of window suffices.

A bitmap of fixed size with one bit for each benchmark window spares the join
nearly all document windows.  It only ever lets too many pass.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotpack.llm.common import bind, read_documents, stored
from slotpack.llm.hashing import WordNumbers, mixed, numbers_of, windows

WINDOW = 5
#: Words of a window that must be literal, so that placeholders alone never match.
LITERAL = 2
#: Words that may be added to or left out of an item in all: matches whose offsets differ by no more count together.
DRIFT = 8
#: Size of the bitmap, as a power of two: 4 M bits, whatever the benchmark's size.
BITMAP_BITS = 22

PLAIN, NUMBER, NAME, UNIT = range(4)
NUMERIC = re.compile(rb"[+-]?[$]?[0-9][0-9.,:/]*(%|[A-Za-z]{1,3})?$")
#: Measures that may be exchanged when a question is varied.
UNITS = frozenset(
    b"km cm mm mi ft kg mg lb lbs oz ml kb mb gb hz kw kwh mph meters metres miles feet inches grams kilograms "
    b"pounds liters litres seconds minutes hours days weeks months years dollars euros cents percent degrees".split())


class TemplateWords(WordNumbers):
    """Numbers of words without outer punctuation; the two low bits tell the kind."""

    def number(self, word: bytes) -> int:
        core = word.strip(b".,;:!?\"'()[]")
        letters = core.decode("utf-8", "surrogatepass")
        lower = letters.lower().encode("utf-8", "surrogatepass")
        kind = (NUMBER if NUMERIC.match(core) else UNIT if lower in UNITS
                else NAME if letters[:1].isupper() and letters[1:].islower() else PLAIN)
        return super().number(lower) & ~3 | kind


NO_WINDOWS = (np.zeros(0, np.int64),) * 3


def text_windows(text: str | None, known: TemplateWords,
                 bitmap: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, place and first placeholder value (0 for a literal word) of every usable window.

    First those of template words, then those of plain words, whose places are
    negative: -1 for the first word, -2 for the second.  With a bitmap, only
    windows whose bit is set.
    """
    words = numbers_of((text or "").encode("utf-8", "surrogatepass").split(), known)
    if len(words) < WINDOW:
        return NO_WINDOWS
    found = windows(words | np.uint64(3), WINDOW)
    place = np.arange(len(found))
    if bitmap is not None:
        place = np.flatnonzero(bitmap[_bit(found)])
    literal = found[place].view(np.int64), -1 - place, np.zeros(len(place), np.int64)
    return tuple(np.concatenate(x) for x in zip(_template_windows(words, bitmap), literal))


def _template_windows(words: np.ndarray, bitmap: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    kind = words & np.uint64(3)
    start = np.flatnonzero(np.append(True, (kind[1:] == PLAIN) | (kind[1:] != kind[:-1])))
    if len(start) < WINDOW:
        return NO_WINDOWS
    plain = kind[start] == PLAIN
    before = np.append(0, np.cumsum(plain))
    place = np.flatnonzero(before[WINDOW:] - before[:-WINDOW] >= LITERAL)
    found = windows(np.where(plain, words[start], kind[start]), WINDOW)[place]
    if bitmap is not None:
        likely = bitmap[_bit(found)]
        found, place = found[likely], place[likely]
    if not len(found):
        return NO_WINDOWS
    within = np.arange(len(words)) - np.repeat(start, np.diff(np.append(start, len(words))))
    values = np.add.reduceat(mixed(words + within.astype(np.uint64)), start)
    return found.view(np.int64), place, np.where(plain, np.uint64(0), values)[place].view(np.int64)


def _bit(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def _windows_of(docs: DataFrame, id_col: str, text: str, bitmap=None) -> DataFrame:
    def run(batches):
        known = TemplateWords()
        for rows in batches:
            parts, counts = [NO_WINDOWS], []
            for body in rows[text]:
                found = text_windows(body, known, bitmap and bitmap.value)
                parts.append(found)
                counts.append(len(found[0]))
            hashes, places, values = (np.concatenate(x) for x in zip(*parts))
            yield pd.DataFrame({"hash": hashes, "place": places, "value": values,
                                "key": np.repeat(rows[id_col].to_numpy(), counts)})

    rows = docs.select(id_col, text).where(F.col(id_col).isNotNull())
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInPandas(run, f"hash long, place int, value long, key {kind}")


def _covered(places: Column) -> Column:
    """One for any window, and one for each further word that the windows at the places cover."""
    return bind(F.array_sort(F.array_distinct(places)), lambda p: F.aggregate(
        F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))),
        F.lit(1 - WINDOW), lambda total, n: total + n))


def _fillings(matches: list) -> list[tuple[int, int]]:
    """The placeholder values of an item with those that stand for them in the document.

    A window of the item that matches at several offsets counts at the one
    where most windows match.
    """
    support = Counter(m["place"] - m["item_place"] for m in matches)
    best = {}
    for m in matches:
        shift = m["place"] - m["item_place"]
        rank = support[shift], m["item_value"] == m["value"], shift, m["item_value"], m["value"]
        best[m["item_place"]] = max(rank, best.get(m["item_place"], rank))
    return [rank[3:] for rank in best.values() if rank[3]]


def _consistent(min_consistent: float):
    def run(batches):
        for rows in batches:
            fillings = [_fillings(m) for m in rows.pop("matches")]
            rows["verbatim"] = [all(a == b for a, b in f) if template else coverage == 1
                                for f, template, coverage in zip(fillings, rows.pop("template"), rows["coverage"])]
            yield rows[[len({a for a, _ in f}) >= len(set(f)) * min_consistent for f in fillings]]

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id",
               text: str = "text", min_coverage: float = 0.75, min_consistent: float = 0.75) -> DataFrame:
    """``(doc_id, item_id, coverage, verbatim)`` for every item that a document holds.

    ``coverage`` is the share of the item that matching windows cover: the share
    of its windows, where those broken by a change between matches count too,
    less the changed words;
    ``verbatim`` tells whether all placeholders kept their values, in any letter case.  Rows with a
    NULL id, NULL texts and items of under five words match nothing.  Rows
    that repeat an id count together as one document or item.  Other columns
    are not used.  Empty tables give an empty result.
    """
    spark = docs.sparkSession
    items = stored(_windows_of(benchmark, item_col, text).distinct(), "benchmark-windows")
    bits = items.select(F.shiftrightunsigned("hash", 64 - BITMAP_BITS).alias("bit")).distinct().toPandas()
    bitmap = np.zeros(1 << BITMAP_BITS, bool)
    bitmap[bits["bit"].to_numpy(np.int64)] = True
    found = _windows_of(docs, id_col, text, spark.sparkContext.broadcast(bitmap))
    template = F.col("place") >= 0
    lengths = (items.groupBy(F.col("key").alias("item"), template.alias("template"))
               .agg(_covered(F.collect_set("place")).alias("length")))
    other = items.select("hash", F.col("key").alias("item"), F.col("place").alias("item_place"),
                         F.col("value").alias("item_value"))
    band = F.floor((F.col("place") - F.col("item_place")) / DRIFT)
    near = (found.join(other, "hash").where(template == (F.col("item_place") >= 0))
            .withColumn("band", F.explode(F.array(band, band + 1)))
            .groupBy("key", "item", template.alias("template"), "band")
            .agg(F.collect_set(F.struct("item_place", "place", "item_value", "value")).alias("matches"))
            .join(lengths, ["item", "template"])
            .select("key", "item", "template", "matches",
                    (_covered(F.col("matches.item_place")) / F.col("length")).alias("coverage"))
            .where(F.col("coverage") >= min_coverage))
    kinds = {c: near.schema[c].dataType.simpleString() for c in ("key", "item")}
    return (near.mapInPandas(_consistent(min_consistent),
                             f"key {kinds['key']}, item {kinds['item']}, coverage double, verbatim boolean")
            .groupBy(F.col("key").alias(id_col), F.col("item").alias(item_col))
            .agg(F.max("coverage").alias("coverage"), F.max("verbatim").alias("verbatim")))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
