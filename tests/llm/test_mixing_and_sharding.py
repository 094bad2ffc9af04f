"""Source mixing and contiguous shards."""

import math
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from helpers_llm import ODD, prose, table, words
from slotpack.llm import mixing, sharding


def test_sources_meet_their_targets(spark):
    texts = [prose(i, 5 + i % 90) for i in range(400)] + ODD
    sources = ["big"] * 200 + [f"s{i % 4}" for i in range(200)] + [None] * len(ODD)
    docs = table(spark, texts, sources)
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(texts) and all(0 <= r["copies"] <= 2 for r in rows)
    assert all(r["size"] == len(words(texts[r["doc_id"]])) for r in rows)
    total = sum(r["size"] for r in rows)
    targets = {r["source"]: r["target"] for r in rows}
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-6 * total
    for source, target in targets.items():
        own = [r for r in rows if r["source"] == source]
        assert target <= 2 * own[0]["source_size"] + 1e-9
        assert abs(sum(r["copies"] * r["size"] for r in own) - target) <= 10
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert {(r["doc_id"], r["copies"]) for r in again} == {(r["doc_id"], r["copies"]) for r in rows}
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_targets_and_rates_equal_a_plain_search(spark):
    totals = {"a": 1000, "b": 40, "c": 7000, "d": 10, "e": 3000, "": 500}
    order = sorted(totals, key=lambda s: (s == "", s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    want, free, left = {}, set(totals), 1.5 * sum(totals.values())
    while True:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > 2 * totals[s]}
        if not full:
            break
        want |= {s: 2 * totals[s] for s in full}
        left, free = left - sum(2 * totals[s] for s in full), free - full
    want |= {s: weight[s] * level for s in free}
    sizes = spark.createDataFrame([(s, n, 5.0) for s, n in totals.items()], "_source string, _total long, _mean double")
    targets = mixing.source_targets(sizes, (5, 2, 1), 1.5, 2)
    assert {r["_source"]: r["_target"] for r in targets.collect()} == pytest.approx(want)
    # All texts of a source have 2 or 8 words; the rates they take are exp(dual * size / mean), at most 2.
    lengths = [(s, k, n // 10) for s, n in totals.items() for k in (2, 8)]
    duals = mixing.tilted_rates(spark.createDataFrame(lengths, "_source string, _size long, _docs long"), targets, 2)
    for r in duals.collect():
        taken = sum(k * n * min(2, math.exp(r["_dual"] * k / 5)) for s, k, n in lengths if s == r["_source"])
        assert taken == pytest.approx(want[r["_source"]], rel=1e-5)


def least_capacity(sizes, shards):
    def needed(capacity):
        count, room = 1, capacity
        for s in sizes:
            if s > room:
                count, room = count + 1, capacity
            room -= s
        return count
    return next(c for c in range(max(sizes), sum(sizes) + 1) if needed(c) <= shards)


def test_largest_shard_is_as_small_as_possible(spark):
    texts = [prose(i, 1 + i % 40) for i in range(120)] + [prose(3, 30)] * 9 + ODD
    docs = table(spark, texts)
    rows = sharding.assign_shards(docs, shards=5).withColumn(
        "group", F.xxhash64(F.coalesce("text", F.lit("")))).orderBy("group").collect()
    sizes = [sum(r["size"] for r in g) for _, g in groupby(rows, key=lambda r: r["group"])]
    by_shard = {s: [r for r in rows if r["shard"] == s] for s in range(5)}
    assert max(sum(r["size"] for r in g) for g in by_shard.values()) == least_capacity(sizes, 5)
    assert all(len({r["shard"] for r in g}) == 1 for _, g in groupby(rows, key=lambda r: r["group"]))
    for g in by_shard.values():
        assert sorted(r["slot"] for r in g) == list(range(len(g)))
    assert sharding.assign_shards(docs.limit(0)).count() == 0
