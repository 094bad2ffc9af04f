"""Collocations, SimHash components and vector codes against plain Python."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from helpers_llm import ODD, lower, prose, table, words
from slotpack.llm import fingerprints, vector_codes
from slotpack.llm.collocations import candidate_runs, collocations


def phrases_by_hand(rows, least, percent, top):
    counts = {}
    for lang, text in rows:
        seen = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            w = [x for x in re.split(r"[\x20\x09]+", piece) if x]
            seen.update(tuple(w[i:i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    out = []
    for lang, seen in counts.items():
        n = sum(c for p, c in seen.items() if len(p) == 1)
        can = {p: c for p, c in seen.items() if len(p) > 1 and c >= least}
        scored = []
        for p, a in can.items():
            if any(len(q) > len(p) and 100 * c >= percent * a
                   and any(q[i:i + len(p)] == p for i in range(len(q))) for q, c in can.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (seen[p[:k]] + seen[p[k:]]), k, seen[p[:k]], seen[p[k:]])
                                 for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def test_collocations_equal_plain_counting(spark):
    rng = random.Random(3)
    set_phrases = ["New  York City", "the end of the day", "ipso\tfacto", "à la carte, s'il"]
    rows = [(rng.choice(["en", "en", "fr", None]), " ".join(
        rng.choice([*set_phrases, "city", "the day", "york", ".", "Éa", prose(rng.randrange(40), 3, 9)])
        for _ in range(60))) for _ in range(30)]
    rows += [("en", t) for t in ODD] + [("en", "again and again " * 9)] * 3 + [("rare", "only a few words")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, f int, phrase int")
    for least, top in ((5, 2000), (12, 7)):
        got = collocations(docs, min_count=least, top=top).collect()
        assert sorted(tuple(r) for r in got) == phrases_by_hand(rows, least, 80, top)
    assert collocations(docs.limit(0)).count() == 0


def test_rare_runs_of_frequent_pairs_are_cut_before_they_are_counted(spark):
    """Sixty words in random order: all pairs are frequent, hardly any longer run is."""
    rng = random.Random(5)
    docs = spark.createDataFrame([("en", " ".join(f"w{rng.randrange(60)}" for _ in range(500))) for _ in range(160)],
                                 "lang string, text string")
    words_in = Counter()
    for row in candidate_runs(docs, "lang", "text", 9).collect():
        words_in[row["run"].count(" ") + 1] += row["n"]
    assert words_in.total() == 160 * 500
    assert words_in[2] > 60_000 and words_in[3] + words_in[4] < 8_000


def print_by_hand(text):
    w = words(lower(text))
    runs = [" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_by_hand(prints, ids):
    root = dict(zip(ids, ids))
    for i, a in zip(ids, prints):
        for j, b in zip(ids, prints):
            if (a ^ b).bit_count() <= 4 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


def test_fingerprints_and_components_equal_brute_force(spark):
    texts = [*ODD, "ONE", prose(1).upper(), prose(1)]
    texts += [f"{prose(k, 400)} {'x' * e}" for k in range(4) for e in range(8)]
    got = fingerprints.near_fingerprints(table(spark, texts)).collect()
    prints = [print_by_hand(t) for t in texts]
    assert {r["doc_id"]: r["fingerprint"] for r in got} == {i: f"{p:016x}" for i, p in enumerate(prints)}
    assert {r["doc_id"]: r["component_id"] for r in got} == components_by_hand(prints, range(len(texts)))
    assert fingerprints.near_fingerprints(table(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("block", [4096, 7])
def test_all_links_of_crowded_lists_are_found(spark, monkeypatch, block):
    """Fingerprints a few bits apart, in chains and clusters, given directly."""
    rng = random.Random(8)
    prints = [0, (1 << 64) - 1]
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(rng.choice([3, 40])):
            for _ in range(rng.choice([1, 3, 5])):
                at ^= 1 << rng.randrange(64)
            prints.append(at)
    ids = [7 * i % 1009 for i in range(len(prints))]
    rows = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in zip(ids, prints)], "id long, bits long")
    monkeypatch.setattr(fingerprints, "fingerprints", lambda docs, id_col, text: docs)
    got = fingerprints.near_fingerprints(rows, block=block).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == components_by_hand(prints, ids)


def codes_by_hand(rows):
    rows = sorted((i, [int(np.floor(1024 * x)) for x in v], g) for i, v, g in rows
                  if v and all(x is not None and np.isfinite(x) for x in v))
    width = len(rows[0][1]) // 4
    parts = np.array([v for _, v, _ in rows], object).reshape(len(rows), 4, width)
    books = parts[:256].swapaxes(0, 1).copy()

    def nearest(p):
        far = ((parts[:, p, None] - books[p]) ** 2).sum(2)
        return [min(range(len(f)), key=lambda k: (f[k], k)) for f in far], far.min(1)

    for _ in range(4):
        for p, owner in enumerate([nearest(p)[0] for p in range(4)]):
            for k in set(owner):
                own = [parts[i, p] for i, o in enumerate(owner) if o == k]
                books[p, k] = [sum(c) // len(own) for c in zip(*own)]
    found = [nearest(p) for p in range(4)]
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    errors = [sum(int(f[1][i]) for f in found) for i in range(len(rows))]
    by_label = Counter()
    for (_, _, g), e in zip(rows, errors):
        by_label[g] += e
    return {i: ("".join(f"{f[0][n]:02x}" for f in found), errors[n], by_label[g], digest)
            for n, (i, _, g) in enumerate(rows)}


@pytest.mark.parametrize("count, spread", [(900, 1), (40, 1), (400, 20_000)])
def test_vector_codes_equal_plain_k_means(spark, monkeypatch, count, spread):
    rng = np.random.default_rng(count)
    centres = rng.normal(size=(30, 8)) * spread
    vectors = [(centres[rng.integers(30)] + rng.normal(size=8) * rng.choice([0, 0.02])).astype(np.float32).tolist()
               for _ in range(count)]
    rows = [(int(3 * i), v, None if i % 5 == 0 else i % 3) for i, v in enumerate(vectors)]
    rows += [(1, None, 1), (4, [], 1), (7, [1.0] * 7 + [None], 1), (10, [float("nan")] * 8, 1),
             (13, [float("inf")] * 8, None)]
    data = spark.createDataFrame([(*r, 5) for r in rows],
                                 "vec_id long, embedding array<float>, label int, error int").repartition(3)
    got = {r["vec_id"]: (r["code"], r["error"], r["label_error"], r["codebooks_sha256"])
           for r in vector_codes.vector_codes(data).collect()}
    assert got == codes_by_hand(rows)
    assert vector_codes.vector_codes(data.limit(0)).count() == 0


def test_balls_hold_their_points_and_sums():
    points = np.random.default_rng(1).integers(-99, 99, (700, 3)).astype(np.int32)
    tree = vector_codes.build(points)
    assert (points[tree.order] == tree.points).all() and sorted(tree.order) == list(range(700))
    assert (tree.sums[-1] == points.sum(0)).all() and tree.counts[-1] == 700
    for a, b, (left, right) in zip(tree.begin, tree.end, tree.children):
        assert left < 0 or (tree.begin[left], tree.end[left], tree.end[right]) == (a, tree.begin[right], b)
