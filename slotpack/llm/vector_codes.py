"""Short codes for vectors: one codebook entry for each of four parts, learned by exact k-means.

Each part of the vectors is held in metric trees.  A tree is built from the middle
by anchors: far-apart points that each gather the points nearest to them.  Large
anchors are split in the same way, and anchors are joined in pairs up to one root.
Every ball of a tree keeps its centre, radius, number of points and their sum.

A round of k-means goes down the trees with the list of codebook entries.  A ball
passes on only those that can be nearest to one of its points.  Once a single
entry is left, it owns the ball, whose kept sum and count are added at once.  All
sums are whole numbers, so the result does not depend on how the rows are dealt.

Trees are built once and stored.  Only the codebooks and, for each of their
entries, one sum and count pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotpack.llm.common import stored

PARTS = 4
SCALE = 1024
#: Scaled components stay below this, so that all squared distances fit 64 bits.
LARGEST = 1 << 27
#: Points of one tree at most, and of a ball that is not split further.
TREE = 4096
LEAF = 64


def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of whole-number rows; floating point is exact for small ones and much faster."""
    if max(np.abs(a).max(initial=0), np.abs(b).max(initial=0)) < 1 << 22:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of each point to each entry."""
    own = [(x.astype(np.int64) ** 2).sum(1) for x in (points, entries)]
    return own[0][:, None] - 2 * dot(points, entries) + own[1]


@dataclass
class Tree:
    """Balls over ``points[order]``; ball i holds the places ``begin[i]:end[i]``, the root comes last."""

    points: np.ndarray
    order: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    children: np.ndarray  # two balls each, -1 for a leaf

    def __post_init__(self):
        running = np.vstack([np.zeros(self.points.shape[1], np.int64), np.cumsum(self.points, 0, dtype=np.int64)])
        self.sums = running[self.end] - running[self.begin]
        self.counts = self.end - self.begin
        self.centres = self.sums / self.counts[:, None]
        self.radii = np.array([np.sqrt(((self.points[a:b] - c) ** 2).sum(1).max())
                               for a, b, c in zip(self.begin, self.end, self.centres)])

    def visit(self, book: np.ndarray) -> Iterator[tuple[int, int, np.ndarray | int]]:
        """``(ball, entry, None)`` for balls with one owner, ``(leaf, None, owners)`` for the other points."""
        balls, listed = np.array([len(self.begin) - 1]), np.ones((1, len(book)), bool)
        while len(balls):
            far = np.sqrt(((self.centres[balls][:, None] - book) ** 2).sum(2))
            nearest = np.where(listed, far, np.inf).min(1)
            # An entry further from the centre than the nearest one by over two radii is nearest to no point.
            listed = listed & (far <= ((nearest + 2 * self.radii[balls]) * (1 + 1e-9) + 1e-6)[:, None])
            owned, leaf = listed.sum(1) == 1, self.children[balls, 0] < 0
            for i in np.flatnonzero(owned):
                yield balls[i], int(listed[i].argmax()), None
            for i in np.flatnonzero(leaf & ~owned):
                left = np.flatnonzero(listed[i])
                held = self.points[self.begin[balls[i]]:self.end[balls[i]]]
                yield balls[i], None, left[squares(held, book[left]).argmin(1)]
            down = ~owned & ~leaf
            balls, listed = self.children[balls[down]].ravel(), listed[down].repeat(2, 0)

    def totals(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum and number of the points nearest to each entry."""
        sums, counts = np.zeros(book.shape, np.int64), np.zeros(len(book), np.int64)
        for ball, entry, owners in self.visit(book):
            if owners is None:
                sums[entry] += self.sums[ball]
                counts[entry] += self.counts[ball]
            else:
                np.add.at(sums, owners, self.points[self.begin[ball]:self.end[ball]])
                counts += np.bincount(owners, minlength=len(book))
        return sums, counts

    def owners(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each point, and its squared distance, in the order the points were given."""
        nearest = np.empty(len(self.points), np.int64)
        for ball, entry, owners in self.visit(book):
            nearest[self.begin[ball]:self.end[ball]] = entry if owners is None else owners
        error = ((self.points.astype(np.int64) - book[nearest]) ** 2).sum(1)
        out = np.empty((2, len(self.points)), np.int64)
        out[:, self.order] = nearest, error
        return out[0], out[1]


def anchors(points: np.ndarray) -> np.ndarray:
    """The anchor of each point: about as many anchors as points in each, every one far from those before."""
    at = ((points - points.mean(0)) ** 2).sum(1).argmax()
    distance, anchor = np.full(len(points), np.inf), np.zeros(len(points), np.int64)
    for k in range(int(np.ceil(np.sqrt(len(points))))):
        new = ((points - points[at]) ** 2).sum(1)
        anchor[new < distance] = k
        distance = np.minimum(distance, new)
        at = distance.argmax()
        if not distance[at]:
            break
    return anchor


def build(points: np.ndarray) -> Tree:
    """A metric tree over whole-number points (at least one)."""
    values = points.astype(float)
    begin, end, children, order = [], [], [], []

    def ball(a: int, b: int, kids=(-1, -1)) -> int:
        begin.append(a), end.append(b), children.append(kids)
        return len(begin) - 1

    def grow(rows: np.ndarray):
        """Nested pairs of row groups, joined from the anchors upwards."""
        anchor = anchors(values[rows]) if len(rows) > LEAF else np.zeros(len(rows), np.int64)
        if not anchor.any():
            return rows
        nests = [rows[anchor == k] for k in range(anchor.max() + 1) if (anchor == k).any()]
        centres = np.array([values[r].mean(0) for r in nests])
        radii = np.array([np.sqrt(((values[r] - c) ** 2).sum(1).max()) for r, c in zip(nests, centres)])
        sizes = np.array([len(r) for r in nests], float)
        nests = [grow(r) for r in nests]
        span = np.sqrt(((centres[:, None] - centres) ** 2).sum(2)) + radii[:, None] + radii
        np.fill_diagonal(span, np.inf)
        for _ in range(len(nests) - 1):  # join the two balls that fit into the smallest one
            i, j = divmod(int(span.argmin()), len(span))
            centre = (sizes[i] * centres[i] + sizes[j] * centres[j]) / (sizes[i] + sizes[j])
            radii[i] = max(np.linalg.norm(centre - centres[k]) + radii[k] for k in (i, j))
            nests[i], centres[i], sizes[i] = (nests[i], nests[j]), centre, sizes[i] + sizes[j]
            span[j], span[:, j], nests[j] = np.inf, np.inf, None
            gone = np.isinf(span[i])
            span[i] = np.where(gone, np.inf, np.linalg.norm(centres - centre, axis=1) + radii + radii[i])
            span[:, i] = span[i]
        return next(n for n in nests if n is not None)

    def lay(nest) -> int:
        """Number the balls so that each holds a run of places; children come before parents."""
        start = sum(map(len, order))
        if not isinstance(nest, tuple):
            order.append(nest)
            return ball(start, start + len(nest))
        kids = lay(nest[0]), lay(nest[1])
        return ball(start, end[kids[1]], kids)

    lay(grow(np.arange(len(points))))
    places = np.concatenate(order)
    return Tree(points[places], places, np.array(begin), np.array(end), np.array(children))


def whole_vectors(vectors: DataFrame, id_col: str, vector: str, label: str) -> DataFrame:
    """``(id, label, v)`` of the usable vectors, components scaled and rounded down."""
    scaled = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / SCALE))
    return vectors.where(usable & (F.size(vector) > 0)).select(
        F.col(id_col).alias("id"), F.col(label).alias("label"), scaled.cast("array<int>").alias("v"))


def plant(rows: DataFrame, width: int) -> DataFrame:
    """The stored trees: one row for up to ``TREE`` vectors, with one tree for each part."""
    fields = ("points", "order", "begin", "end", "children")

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), TREE):
                held = batch.iloc[at:at + TREE]
                parts = np.stack(held["v"]).astype(np.int32).reshape(len(held), PARTS, width)
                trees = [build(np.ascontiguousarray(parts[:, p])) for p in range(PARTS)]
                yield pd.DataFrame({"ids": [held["id"].to_numpy()], "labels": [held["label"].tolist()], **{
                    f: [[getattr(t, f).astype(np.int32).tobytes() for t in trees]] for f in fields}})

    label = rows.schema["label"].dataType.simpleString()
    return stored(rows.mapInPandas(run, f"ids array<long>, labels array<{label}>, " + ", ".join(
        f"{f} array<binary>" for f in fields)), "trees")


def trees_of(row, width: int) -> list[Tree]:
    """The trees of a stored row."""
    def whole(data, *shape):
        return np.frombuffer(data, np.int32).reshape(*shape)

    return [Tree(whole(row.points[p], -1, width), whole(row.order[p], -1), whole(row.begin[p], -1),
                 whole(row.end[p], -1), whole(row.children[p], -1, 2)) for p in range(PARTS)]


def improve(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry moves to the rounded-down mean of its parts."""
    width = books.shape[2]

    def run(batches):
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for row in batch.itertuples():
                for p, tree in enumerate(trees_of(row, width)):
                    more = tree.totals(books[p])
                    sums[p] += more[0]
                    counts[p] += more[1]
        part, entry = np.nonzero(counts)
        yield pd.DataFrame({"part": part, "entry": entry, "n": counts[part, entry],
                            **{f"s{i}": sums[part, entry, i] for i in range(width)}})

    columns = ["n", *[f"s{i}" for i in range(width)]]
    found = trees.select("points", "order", "begin", "end", "children").mapInPandas(
        run, "part int, entry int, " + ", ".join(f"{c} long" for c in columns))
    out = books.copy()
    for row in found.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in columns]).collect():
        out[row["part"], row["entry"]] = [row[c] // row["n"] for c in columns[1:]]
    return out


def vector_codes(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", label: str = "label",
                 entries: int = 256, rounds: int = 4) -> DataFrame:
    """``(id, label, code, error, label_error, codebooks_sha256)`` for every usable vector.

    Components are multiplied by 1024 and rounded down; vectors are cut into four
    equal parts.  A part's codebook starts as that part of the ``entries`` (up to 256)
    smallest ids and takes ``rounds`` rounds of k-means; ties go to the lower index and
    unused entries stay.  ``code`` has two hex digits for each part, ``error`` is the
    squared distance to the chosen entries, ``label_error`` its sum over the
    vectors of a label (NULL is a label).

    Left out are NULL and empty vectors, those with a NULL or non-finite component
    or one of 131,072 or more, whose distances could pass 64 bits.  All others must
    have one length, a multiple of four.  Rows that repeat an id each get a code.
    Other columns are not used.  An empty table gives an empty result.
    """
    rows = whole_vectors(vectors, id_col, vector, label)
    first = np.array([r["v"] for r in rows.orderBy("id", "v").limit(entries).collect()] or [[0] * PARTS], np.int64)
    if first.shape[1] % PARTS:
        raise ValueError(f"vectors of {first.shape[1]} components have no {PARTS} equal parts")
    width = first.shape[1] // PARTS
    books = np.ascontiguousarray(first.reshape(-1, PARTS, width).swapaxes(0, 1))
    trees = plant(rows, width)
    for _ in range(rounds):
        books = improve(trees, books)
    final = books

    def run(batches):
        for batch in batches:
            for row in batch.itertuples():
                found = [t.owners(final[p]) for p, t in enumerate(trees_of(row, width))]
                codes = np.stack([owner for owner, _ in found], 1).astype(np.uint8)
                yield pd.DataFrame({"id": row.ids, "label": pd.Series(list(row.labels), dtype=object),
                                    "code": [c.tobytes().hex() for c in codes], "error": sum(e for _, e in found)})

    kind = {c: rows.schema[c].dataType.simpleString() for c in ("id", "label")}
    coded = stored(trees.mapInPandas(run, f"id {kind['id']}, label {kind['label']}, code string, error long"), "codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, final.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias(id_col), F.col("label").alias(label), "code", "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, with its errors and the digest of the codebooks."""
    return vector_codes(spark.read.parquet(f"{folder}/embeddings.parquet")).drop("label")
