"""A toxicity score from logistic regression trained by FTRL-proximal.

Features are hashed words, their stems (the first four and five bytes), pairs
of neighbouring stems and pairs with one word between.
Every coordinate has its own learning rate, and L1 regularisation leaves most
weights at zero, so the model is a short list of coordinates that is sent to
every task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotpack.llm.common import crc_remainder, read_documents
from slotpack.llm.hashing import WordNumbers, mixed, numbers_of, words_of

#: Features are hashed into 2**BITS coordinates, which bounds the model.
BITS = 20
#: Bytes of a word that make its stem.
STEM = 5
ALPHA, BETA, L1, L2 = 0.3, 1.0, 6.0, 1.0
EPOCHS = 6


def coordinates(text: str | None, known: WordNumbers) -> np.ndarray:
    """The coordinates of a text's words, word pairs and skip pairs, repeats included.

    Stems (the first bytes of words) and pairs of them are further features.
    """
    words = words_of(text)
    full = numbers_of(words, known)
    start = np.array(words, dtype="S8").view("<u8")
    stem = start & np.uint64((1 << 8 * STEM) - 1)
    short = (start & np.uint64((1 << 8 * (STEM - 1)) - 1)) + np.uint64(1 << 60)
    parts = [full, stem, short]
    for x, seed in ((full, 0x2545F4914F6CDD1D), (stem, 0)):
        parts += [x[:-1] * np.uint64(0x9E3779B97F4A7C15) + x[1:] + np.uint64(seed),
                  x[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + x[2:] + np.uint64(seed)]
    found = mixed(np.concatenate(parts)) >> np.uint64(64 - BITS)
    return found.astype(np.int64)


def features(text: str | None, known: WordNumbers) -> np.ndarray:
    """The distinct coordinates of a text; coordinate 0 is the constant."""
    return np.unique(np.append(coordinates(text, known), 0))


def train(examples: list[tuple[np.ndarray, int]], epochs: int = EPOCHS) -> np.ndarray:
    """FTRL-proximal over the examples in order; returns the weight of every coordinate."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(i):
        zi = z[i]
        return np.where(np.abs(zi) <= L1, 0.0,
                        (np.sign(zi) * L1 - zi) / ((BETA + np.sqrt(n[i])) / ALPHA + L2))

    for _ in range(epochs):
        for i, label in examples:
            w = weights(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            rate = (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / ALPHA
            z[i] += g - rate * w
            n[i] += g * g
    return weights(np.arange(1 << BITS))


def _train_part(rows: pd.DataFrame) -> pd.DataFrame:
    known = WordNumbers()
    rows = rows.sort_values(["order", "label", "text"], na_position="first")
    w = train([(features(t, known), y) for t, y in zip(rows["text"], rows["label"])])
    used = np.flatnonzero(w)
    return pd.DataFrame({"coordinate": used, "weight": w[used]})


def fit(examples: DataFrame, part_rows: int = 8_000) -> np.ndarray:
    """Weights averaged over models that are trained on about ``part_rows`` examples each.

    ``examples`` has ``order`` (a number that shuffles), ``text`` and ``label``
    (0 or 1, not NULL).  Without examples every weight is 0.
    """
    parts = max(1, round(examples.count() / part_rows))
    rows = (examples.withColumn("part", F.pmod("order", F.lit(parts)))
            .groupBy("part").applyInPandas(_train_part, "coordinate long, weight double")
            .groupBy("coordinate").agg((F.sum("weight") / parts).alias("weight")).collect())
    w = np.zeros(1 << BITS)
    for r in rows:
        w[r["coordinate"]] = r["weight"]
    return w


def score(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, score)``: each text's probability of being toxic; NULL texts count as empty."""
    used = np.flatnonzero(weights)
    model = docs.sparkSession.sparkContext.broadcast((used, weights[used]))

    def run(batches):
        known, w = WordNumbers(), np.zeros(1 << BITS)
        w[model.value[0]] = model.value[1]
        for rows in batches:
            sums = np.full(len(rows), w[0])
            for i, text_of_row in enumerate(rows[text]):
                found = coordinates(text_of_row, known)
                found = found[w[found] != 0]
                sums[i] += w[np.unique(found[found != 0])].sum()
            yield pd.DataFrame({id_col: rows[id_col], "score": 1 / (1 + np.exp(-np.clip(sums, -35, 35)))})

    rows = docs.select(id_col, text)
    return rows.mapInPandas(run, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, score double")


def toxic_scores(docs: DataFrame, labels: DataFrame, sample: int = 48_000) -> DataFrame:
    """Every document's id, ``held_out``, ``score`` and ``predicted``.

    The model learns from labelled documents whose CRC-32 of the id is not 0
    modulo 5.  Of more than ``sample`` of these, it takes a random share of that
    expected size, chosen by hash of the id; only their ids and labels are
    broadcast.  Rows with a NULL label are not used, and of an id with several
    labels the highest counts.  Labels, language and source never enter a
    score.  NULL and empty texts get the score of a text without words.  An
    empty table gives an empty result.
    """
    held_out = crc_remainder("doc_id", 5) == 0
    known = (labels.where(F.col("toxic").isNotNull() & ~held_out)
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label")))
    share = min(1.0, sample / max(1, known.count()))
    order = F.xxhash64("doc_id", F.lit(7))
    chosen = known.where(F.pmod(order, F.lit(1_000_000)) < int(share * 1_000_000))
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.shiftright(order, 20).alias("order"), "text", "label")
    return score(docs, fit(examples)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the ``labels`` table."""
    return toxic_scores(read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
