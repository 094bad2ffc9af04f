"""The whole chain from raw documents to shards on small tables."""

from collections import Counter

import corpus_pipeline
from helpers_llm import ODD, SCHEMA, prose

QUESTION = "a farmer called Tom has 12 sheep and buys 30 more sheep from Anna before the market closes at noon"


def run(spark, folder, rows):
    docs = spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(5, QUESTION)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    clean = [(i, prose(i), f"s{i % 2}") for i in range(40)]
    copies = [(100 + i, prose(7) + f" tail{i}", "s1") for i in range(5)] + [(200, prose(8), "s0"), (8, prose(8), "s0")]
    leaks = [(300, f"{prose(301)} {QUESTION} {prose(302)}", "s0"),
             (None, f"{prose(303)} {QUESTION.replace('Tom', 'Leo')} {prose(304)}", "s1")]
    poor = [(400 + i, t, None) for i, t in enumerate([*ODD, "be " * 200])]
    shared_ids = [(1, prose(501), "s0"), (None, prose(502), "s0"), (None, prose(503), None)]
    rows = run(spark, tmp_path, clean + copies + leaks + poor + shared_ids)
    kept = {prose(i) for i in [*range(40), 501, 502, 503]}
    texts = Counter(r["text"] for r in rows)
    # Of the group around document 7, any one member stays.
    group = {prose(7), *[t for _, t, _ in copies[:5]]}
    assert len(texts.keys() & group) <= 1
    assert texts.keys() - group <= kept - group
    # The mix asks for 150% of all words, at most two copies: few documents are left out.
    assert len(texts) >= 30 and max(texts.values()) == 2
    words = sum(len(r["text"].split()) for r in rows)
    assert abs(words - 1.5 * 120 * len(kept)) <= 0.05 * words
    sizes = Counter()
    for r in rows:
        sizes[r["shard"]] += r["size"]
    assert set(sizes) <= set(range(8)) and sum(sizes.values()) == sum(len(r["text"]) + 1 for r in rows)


def test_deduplicate_keeps_different_texts_with_equal_or_missing_ids(spark):
    rows = [(1, prose(1)), (1, prose(2)), (None, prose(3)), (2, prose(4)), (2, prose(4)), (3, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.deduplicate(spark, docs, "").collect()
    assert Counter(map(tuple, got)) == Counter(set(rows))


def test_an_empty_table_passes_through(spark, tmp_path):
    assert run(spark, tmp_path, []) == []
