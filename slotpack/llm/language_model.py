"""A hidden Markov language model over words.

Latent states emit words and follow each other; ``Baum-Welch`` trains them.
Every task runs the forward-backward recursion over its part of the corpus and
returns expected counts, which Spark adds up for each word.  Texts are scored
with the scaled forward recursion, which gives the exact probability of the
whole sequence.

The most frequent training words (``HEAD``, a fixed number) have emissions of
their own.  Each other word belongs to one of 256 ending classes: a state emits
the class, and the class emits the word by its smoothed training count.  The
probability of a text then splits into the sequence part, computed where the
text lies, and one factor for each rare word, which comes from a join with the
table of all word counts.  The head words never enter that join, so no key of
it is frequent.
"""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotpack.llm.common import crc_remainder, read_documents, stored
from slotpack.llm.hashing import WordNumbers, numbers_of, words_of

#: Words with emissions of their own.
HEAD = 50_000
#: Classes of the other words, by the last three bytes.
CLASSES = 256
STATES = 8
ROUNDS = 6
#: Words of a training sequence; longer texts are cut, which bounds the memory of the recursion.
SPAN = 64
#: The weight of the overall distribution in each state's emissions.
SMOOTHING = 0.02
#: Sequences that one step of the recursion handles side by side.
SIDE = 8192


class ClassedWords(WordNumbers):
    """Word numbers whose low 8 bits are the word's ending class."""

    def number(self, word: bytes) -> int:
        return super().number(word) & ~0xFF | crc32(word[-3:]) & 0xFF


#: The mark that ends each text; it is no word, since it contains a space.
END = b" end"


def _numbers(text: str | None, known: ClassedWords) -> np.ndarray:
    return numbers_of([*words_of(text), END], known).view(np.int64)


def count_tokens(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over all texts, the end marks included."""
    def run(batches):
        known = ClassedWords()
        for rows in batches:
            word, n = np.unique(np.concatenate([_numbers(t, known) for t in rows["text"]]), return_counts=True)
            yield pd.DataFrame({"word": word, "n": n})

    return docs.select("text").mapInPandas(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _symbols(numbers: np.ndarray, head: np.ndarray) -> np.ndarray:
    """Head words as their place in ``head``, others as ``len(head)`` plus their class."""
    if not len(head):
        return numbers & 0xFF
    at = np.minimum(np.searchsorted(head, numbers), len(head) - 1)
    return np.where(head[at] == numbers, at, len(head) + (numbers & 0xFF))


def encode(docs: DataFrame, id_col: str, head: Broadcast, counts: np.ndarray) -> DataFrame:
    """Each text as packed 16-bit symbols, with its rare words and what its frequent words add up to.

    ``docs`` has the id, ``text`` and ``learn``; ``row`` numbers the rows.
    """
    def run(batches):
        known, logs = ClassedWords(), np.append(np.log10(counts + 1.0), np.zeros(CLASSES))
        for rows in batches:
            out = []
            for text in rows["text"]:
                numbers = _numbers(text, known)
                symbols = _symbols(numbers, head.value)
                rare, times = np.unique(numbers[symbols >= len(head.value)], return_counts=True)
                out.append((len(numbers), logs[symbols].sum(), len(numbers) - times.sum(),
                            symbols.astype(np.uint16).tobytes(), rare, times))
            yield pd.DataFrame(out, columns=["n_tokens", "head_base", "head_known", "symbols", "rare", "times"]).assign(
                **{c: rows[c] for c in (id_col, "learn", "row")})[
                    [id_col, "learn", "row", "n_tokens", "head_base", "head_known", "symbols", "rare", "times"]]

    rows = docs.select(id_col, "learn", F.monotonically_increasing_id().alias("row"), "text")
    return rows.mapInPandas(run, (
        f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, learn boolean, row long, n_tokens long, "
        "head_base double, head_known long, symbols binary, rare array<long>, times array<long>"))


def expected_counts(symbols: np.ndarray, start, move, emit):
    """Forward-backward over sequences of ``SPAN`` symbols (rows, -1 after the end).

    Returns expected counts of first states, transitions and emissions.
    """
    n, length = symbols.shape
    states = len(start)
    live = symbols >= 0
    seen = np.where(live[:, :, None], emit[symbols], np.float32(1))
    ahead = np.empty((length, n, states), np.float32)
    scale = np.empty((length, n, 1), np.float32)
    state = np.broadcast_to(start, (n, states))
    for t in range(length):
        state = (state if t == 0 else state @ move) * seen[:, t]
        scale[t] = state.sum(1, keepdims=True)
        state = ahead[t] = state / scale[t]
    after = np.ones((n, states), np.float32)
    moves, share = np.zeros((states, states)), np.empty((length, n, states), np.float32)
    share[-1] = ahead[-1]
    for t in range(length - 1, 0, -1):
        pulled = seen[:, t] * after / scale[t]
        moves += (ahead[t - 1] * live[:, t, None]).T @ pulled
        after = pulled @ move.T
        share[t - 1] = ahead[t - 1] * after
    first = share[0].sum(0)  # every sequence has a first symbol
    at, share = symbols.T[live.T], share[live.T]
    emits = np.stack([np.bincount(at, share[:, s], len(emit)) for s in range(states)], 1)
    return first, moves * move, emits


def _sequences(batches):
    """The texts of a task cut into rows of ``SPAN`` symbols, ``SIDE`` at a time."""
    held, count = [], 0
    for rows in batches:
        for packed in rows["symbols"]:
            text = np.frombuffer(packed, np.uint16).astype(np.int32)
            padded = np.full(-(-len(text) // SPAN) * SPAN, -1, np.int32)
            padded[:len(text)] = text
            held.append(padded.reshape(-1, SPAN))
            count += len(held[-1])
            if count >= SIDE:
                together = np.concatenate(held)
                for i in range(0, count - count % SIDE, SIDE):
                    yield together[i:i + SIDE]
                held, count = [together[count - count % SIDE:]], count % SIDE
    if count:
        yield np.concatenate(held)


def baum_welch(encoded: DataFrame, totals: np.ndarray, rounds: int = ROUNDS, states: int = STATES):
    """Trains start, transition and emission probabilities on all encoded texts.

    ``totals`` holds each symbol's count.  States start as copies of the overall
    distribution with fixed random changes and mostly follow themselves.
    """
    size = len(totals)
    rng = np.random.default_rng(1)
    overall = (totals + 0.5) / (totals + 0.5).sum()
    emit = overall[:, None] * rng.uniform(0.3, 1.7, (size, states))
    emit /= emit.sum(0)
    start = np.full(states, 1 / states)
    move = np.full((states, states), 0.02 / states) + np.eye(states) * 0.98
    columns = [f"s{i}" for i in range(states)]
    for _ in range(rounds):
        model = encoded.sparkSession.sparkContext.broadcast(
            tuple(x.astype(np.float32) for x in (start, move, emit)))

        def run(batches, model=model):
            sums = np.zeros((size + states + 1, states))
            for symbols in _sequences(batches):
                first, moves, emits = expected_counts(symbols, *model.value)
                sums[:size] += emits
                sums[size:-1] += moves
                sums[-1] += first
            used = np.flatnonzero(sums.any(1))
            yield pd.DataFrame(sums[used].astype(np.float32), columns=columns).assign(row=used.astype(np.int32))

        found = (encoded.mapInPandas(run, ", ".join(f"{c} float" for c in columns) + ", row int")
                 .groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toPandas())
        sums = np.zeros((size + states + 1, states))
        sums[found["row"]] = found[columns]
        emit = (1 - SMOOTHING) * sums[:size] / np.maximum(sums[:size].sum(0), 1e-9) + SMOOTHING * overall[:, None]
        emit /= emit.sum(0)
        move = sums[size:-1] + 0.1
        move /= move.sum(1, keepdims=True)
        start = sums[-1] + 0.1
        start /= start.sum()
        model.unpersist()
    return start, move, emit


def forward_log10(texts: list[np.ndarray], start, move, emit) -> np.ndarray:
    """The log10 probability of each symbol sequence, by the scaled forward recursion.

    Sequences advance side by side, longest first, so that those still running
    stay at the front.
    """
    order = np.argsort([-len(t) for t in texts], kind="stable")
    lengths = np.array([len(texts[i]) for i in order])
    flat = np.concatenate([texts[i] for i in order])
    begin = np.cumsum(lengths) - lengths
    total = np.zeros(len(texts))
    state = np.broadcast_to(start, (len(texts), len(start)))
    running = len(texts)
    for t in range(lengths[0]):
        while lengths[running - 1] <= t:
            running -= 1
        state = state[:running]
        state = (state if t == 0 else state @ move) * emit[flat[begin[:running] + t]]
        scale = state.sum(1)
        state = state / scale[:, None]
        total[:running] += np.log10(scale)
    out = np.empty(len(texts))
    out[order] = total
    return out


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id") -> DataFrame:
    """Exact log10 probabilities of all texts under a model trained on the rows where ``learn`` holds.

    Returns per document its id, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (single words with add-one counts) and ``score``.  Texts are
    lower-cased (A-Z), cut at white space and closed by an end mark.  A NULL
    text is empty: just the end mark.  Rows that repeat an id are scored each.
    Other columns are not used.  With nothing to learn from, every word is
    unknown.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(id_col, "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    vocabulary = stored(count_tokens(docs.where("learn")), "word-counts")
    tokens, types = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = vocabulary.orderBy(F.desc("n"), "word").limit(HEAD).toPandas().sort_values("word")
    head_words, head_counts = top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64)
    head = spark.sparkContext.broadcast(head_words)
    # Rare words by ending class: how many tokens and types each class has.
    classes = np.zeros((2, CLASSES))
    code = F.col("word").bitwiseAND(0xFF)
    for c, n, k in vocabulary.groupBy(code).agg(F.sum("n"), F.count(F.lit(1))).collect():
        classes[:, c] = n, k
    np.subtract.at(classes[0], head_words & 0xFF, head_counts)
    np.subtract.at(classes[1], head_words & 0xFF, 1)
    encoded = stored(encode(docs, id_col, head, head_counts), "encoded-texts")
    model = spark.sparkContext.broadcast(baum_welch(
        encoded.where("learn").select("symbols"), np.concatenate([head_counts, classes[0]])))

    def sequence_part(batches):
        for rows in batches:
            texts = [np.frombuffer(x, np.uint16) for x in rows["symbols"]]
            yield pd.DataFrame({"row": rows["row"], "sequence": forward_log10(texts, *model.value)})

    sequences = encoded.select("row", "symbols").mapInPandas(sequence_part, "row long, sequence double")
    # The denominator of a class: its tokens, its types and one unknown type.
    weight = F.array(*[F.lit(float(math.log10(x))) for x in classes.sum(0) + 1])
    rare = (encoded.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x"))
            .select("row", F.col("x.rare").alias("word"), F.col("x.times").alias("times"))
            .join(vocabulary, "word", "left")
            .select("row", F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0).alias("known"),
                    (F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1.0)).alias("log"),
                    (F.col("times") * F.get(weight, code.cast("int"))).alias("shared"))
            .groupBy("row").agg(F.sum("known").alias("known"), F.sum("log").alias("log"),
                                 F.sum("shared").alias("shared")))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    return encoded.drop("symbols").join(sequences, "row").join(rare, "row", "left").select(
        id_col, "n_tokens", (F.col("head_known") + zero("known")).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("head_base") + zero("log") - F.col("n_tokens") * math.log10(tokens + types + 1)).alias("base_score"),
        (F.col("sequence") + zero("log") - zero("shared")).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; every seventh one, by CRC-32 of the id, is held out."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    held_out = crc_remainder("doc_id", 7) == 2
    return score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
