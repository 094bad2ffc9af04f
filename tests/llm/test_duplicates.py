"""Near-duplicates, repeated passages and benchmark leaks against brute force."""

import random
from collections import Counter

import pytest

from helpers_llm import ODD, lower, prose, table, words
from slotpack.llm import decontamination, near_duplicates, repeated_passages


def edited(text, changes, seed):
    rng, w = random.Random(seed), text.split()
    for _ in range(changes):
        w[rng.randrange(len(w))] = f"new{rng.randrange(9)}"
    return " ".join(w)


def sets_of(text):
    w = words(lower(text))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def components(texts):
    sets, root = [sets_of(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_components_equal_brute_force(spark):
    texts = [*ODD, "ONE", prose(1).upper()]
    texts += [edited(prose(k), e % 7, e) for k in range(4) for e in range(12)] + [prose(k) for k in range(50, 60)]
    docs = table(spark, texts)
    for block, small in ((2048, 256), (5, 3)):  # small blocks make families meet in several groups
        got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs, block=block, small=small).collect()}
        assert [got[i]["component_id"] for i in range(len(texts))] == components(texts)
        assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(sets_of(t)) for t in texts]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_pages_of_one_template_form_no_large_family(spark):
    template = prose(1, 90)
    texts = [f"{template} {prose(k, 60)}" for k in range(100, 500)]
    texts += [f"{texts[7]} more", f"{texts[7]} more words"]
    sketches = near_duplicates.sketch_documents(table(spark, texts), "doc_id", "text").withColumnRenamed("doc_id", "id")
    sizes = {small: [r["count"] for r in near_duplicates.candidate_families(
        sketches, 75, small, block=150).groupBy("component").count().collect()] for small in (1000, 256)}
    assert max(sizes[1000]) > 256 and max(sizes[256]) < 20
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == components(texts)


@pytest.mark.parametrize("max_segments", [repeated_passages.SEGMENTS, 1])
def test_repeated_strings_equal_brute_force(spark, max_segments):
    shared = prose(77, 80)
    texts = [*ODD, f"{prose(1)} {shared} {prose(2)}", f"{prose(3)}{shared}", "be " * 150, "x" * 450, "x" * 199,
             prose(5), prose(5), f"{prose(6)[:260]}{prose(7)}{prose(6)[30:300]}", "é" * 130]
    data = [(t or "").encode() for t in texts]
    starts = Counter(b[i:i + 200] for b in data for i in range(len(b) - 199))
    got = {r["doc_id"]: r for r in repeated_passages.without_repeats(
        table(spark, texts), max_segments=max_segments).collect()}
    for k, b in enumerate(data):
        gone = {i + j for i in range(len(b) - 199) if starts[b[i:i + 200]] > 1 for j in range(200)}
        assert bytes(got[k]["kept"]) == bytes(x for i, x in enumerate(b) if i not in gone), k
        assert got[k]["n_removed"] == len(gone)
        assert got[k]["n_spans"] == sum(i - 1 not in gone for i in gone)


def test_equal_segments_of_many_texts_are_compared_once(spark):
    rows = [(7, key, 5 * key, 3, segment) for key in range(40) for segment in (b"same", b"own %d" % (key % 39))]
    segments = spark.createDataFrame(rows, "hash long, key long, start long, ahead long, segment binary")
    got = {bytes(r["segment"]): r["carriers"] for r in repeated_passages.different_segments(segments).collect()}
    assert got == {b"same": 40, b"own 0": 2} | {b"own %d" % i: 1 for i in range(1, 39)}


def test_leaks_include_varied_questions_and_spare_clean_documents(spark):
    question = "a farmer called Tom has 12 sheep and buys 30 more sheep from Anna before the market closes at noon"
    varied = question.replace("Tom", "Leo").replace("Anna", "Mia").replace("12", "45").replace("30", "7")
    mixed_up = "a farmer called Tom has 1 sheep and buys 2 more sheep from Tom before"
    docs = table(spark, [f"{prose(1)} {question} {prose(2)}", f"{prose(3)}\n{varied}", mixed_up, prose(4), *ODD])
    items = spark.createDataFrame([(5, question), (6, "too short"), (None, prose(4)), (8, None)],
                                  "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["verbatim"] for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {(0, 5): True, (1, 5): False}
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_include_questions_with_more_or_fewer_words(spark):
    question = "a farmer called Tom has 12 sheep and buys 30 more sheep from Anna before the market closes at noon"
    texts = [question.replace("Tom", "Jean Luc").replace("Anna", "Mary Ann Lee"), question.replace("buys", "then buys"),
             question.replace("more sheep", "sheep"), question.replace("12", "1 200").replace("market", "big market"),
             " ".join(question.split()[:13])]
    docs = table(spark, [f"{prose(i)} {t} {prose(i + 9)}" for i, t in enumerate(texts)])
    items = spark.createDataFrame([(5, question)], "item_id long, text string")
    got = {r["doc_id"]: r["verbatim"] for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {0: False, 1: True, 2: True, 3: False}


def test_leaks_are_found_in_any_letter_case(spark):
    question = "In May Tom and Anna of Green Hill Farm sold 12 sheep to Old Joe for the Spring Fair"
    heading = "The Seven Lakes Of Northern Österbotten And Their Many Old Names"
    texts = [question.lower(), question.upper(), heading, heading.lower(), question.replace("Tom", "Leo"),
             "In May Tom and Anna"]
    docs = table(spark, [f"{prose(i)} {t} {prose(i + 9)}" for i, t in enumerate(texts)])
    items = spark.createDataFrame([(5, question), (6, heading)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["verbatim"] for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {(0, 5): True, (1, 5): True, (2, 6): True, (3, 6): True, (4, 5): False}
