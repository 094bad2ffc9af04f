"""Quality rules, site boilerplate and secrets against plain Python."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from helpers_llm import ODD, prose, table, words
from slotpack.llm import lines, secrets


def counts(text):
    w = words(text)
    windows = Counter(zip(w, w[1:], w[2:]))
    covered = {i + k for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for k in range(3)}
    worded = [x for x in (text or "").split("\n") if words(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(worded) - len(set(worded)), len(covered))


def test_text_counts_match_plain_python(spark):
    texts = [*ODD, "a b c a b c a b", "a a a a a\n#x\n#x\n \n \n", prose(1), prose(2, 900, 9), prose(2, 900, 9)]
    got = {r["doc_id"]: tuple(r)[1:6] for r in lines.judge_quality(table(spark, texts)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert [got[i] for i in range(len(texts))] == [counts(t) for t in texts]


def test_frequent_lines_go_and_depleted_documents_are_rejected(spark):
    footer = "Read more on our site " + prose(0, 60)
    texts = [f"{prose(i)}\n{footer}" for i in range(1, 12)] + [f"{footer}\nonly {i}" for i in range(3)]
    docs = table(spark, texts, ["s"] * len(texts))
    verdicts = lines.judge_quality(docs, min_documents=5)
    assert {r["doc_id"] for r in verdicts.where("kept").collect()} == set(range(11))
    clean = lines.remove_frequent_lines(docs, verdicts).orderBy("doc_id")
    assert clean.columns == docs.columns
    assert [r["text"] for r in clean.collect()] == [prose(i) for i in range(1, 12)]


def test_frequent_lines_go_from_sources_of_any_size(spark):
    line = "Read more on our site"
    texts = [prose(i, 60) + (f"\n{line}" if i < 60 or 4000 <= i < 4006 or i >= 4036 else "") for i in range(4040)]
    docs = table(spark, texts, ["large"] * 4000 + ["small"] * 36 + ["few"] * 4)
    left = lines.remove_frequent_lines(docs, lines.judge_quality(docs))
    assert left.count() == 4040
    assert {r["source"] for r in left.where(F.col("text").contains(line)).collect()} == {"few"}


def test_copies_of_one_text_do_not_make_its_lines_frequent(spark):
    docs = table(spark, [f"{prose(1)}\n{prose(2)}"] * 30 + [prose(3)], ["s"] * 31)
    assert lines.judge_quality(docs, min_documents=5).where("kept").count() == 31


def test_site_boilerplate_is_dropped_per_site(spark):
    rows = [(i, f"http://a.org/{i}", f"Menu\n{prose(i)}") for i in range(10)] + [(99, None, "Menu\nother"), (98, "x", None)]
    pages = spark.createDataFrame(rows, "page_id int, url string, text string")
    got = {r["page_id"]: r for r in lines.drop_site_boilerplate(pages, lines.site_of(F.col("url"))).collect()}
    assert all(got[i]["clean_text"] == prose(i) and got[i]["n_dropped"] == 1 for i in range(10))
    assert got[99]["clean_text"] == "Menu\nother" and got[98]["clean_text"] is None
    assert lines.drop_site_boilerplate(pages.limit(0), F.col("url")).count() == 0


def test_page_lines_keep_visible_text(spark):
    html = "<html><style>p{}</style><body><nav><li>A</li><li>B</li></nav><p>one <b>two</b><br>three<!-- x --></body>"
    assert spark.range(1).select(lines.page_lines(F.lit(html))).first()[0] == "A\nB\none two\nthree"


def test_secret_spans_and_linked_parts(spark):
    # All credentials here are made up for the test.
    key = "wJalrXUtnFEMIK7MDENGbPxRfiCYEXAMPLEKEY"
    texts = [f"𝒳 user=bob {key} https://db.example.com/a", key, "token=secret: abcdefghijk", *ODD,
             "PASSWORD : 'abc' apikey=12345678 AKIA" + "A" * 12 + " " + "0a" * 16,
             f"AKIA{'B' * 12} {'x ' * 400}{key}"]
    got = {r["doc_id"]: r["spans"] for r in secrets.find_secrets(table(spark, texts)).select("doc_id", secrets.describe_spans(
        F.sort_array(F.concat("certain", "linked"))).alias("spans")).collect()}
    assert got[0] == "account:2:10,key:11:49,endpoint:50:74"
    assert got[1] == got[2] == "" and all(got[i] == "" for i in range(3, 9))
    assert got[9] == "assign:17:32,access:33:49,hex:50:82"
    assert got[10] == "access:0:16"


def spans_of(text, reach=300):
    """Certain and linked spans of an ASCII text by a plain scan and by comparing all its parts."""
    found = {k: [m.span() for m in re.finditer(p, text)] for k, p in (
        ("access", secrets.ACCESS), ("hex", secrets.HEX), ("account", secrets.ACCOUNT), ("key", secrets.KEY),
        ("endpoint", secrets.ENDPOINT))}
    assign = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    certain = [(*m.span(), "assign") for m in re.finditer(assign, text) if len(m[1]) >= 8]
    certain += [(a, b, "access") for a, b in found["access"] if b - a >= 16]
    certain += [(a, b, "hex") for a, b in found["hex"] if b - a >= 32]
    weak = [(a, b, k) for k in ("account", "key", "endpoint") for a, b in found[k]
            if not any(c < b and a < d for c, d, _ in certain)]
    names = [s for s, _, k in certain + weak if k in ("access", "account")]
    keys = [s for s, _, k in certain + weak if k in ("assign", "hex", "key")]
    near = lambda s, others: any(abs(s - o) <= reach for o in others)
    linked = [(a, b, k) for a, b, k in weak if (k == "account" or near(a, names)) and (k == "key" or near(a, keys))]
    order = lambda x: (x[0], secrets.KINDS.index(x[2]))
    return ",".join(f"{k}:{a}:{b}" for a, b, k in sorted(certain + linked, key=order))


def test_secret_spans_equal_a_comparison_of_all_parts(spark):
    # All credentials here are made up for the test.
    parts = ["user=bob", "login: carol.x", "wJalrXUtnFEMIK7MDENGbPx", "https://db.example.com/a", "secret=short",
             "token='abcdefgh12'", "AKIA" + "Q7" * 8, "AKIA12", "0123456789abcdef" * 2, "0a" * 9, "\n", "ssh://h:22/x"]
    rng = random.Random(3)
    texts = [" ".join(rng.choice(parts) if rng.random() < 0.12 else "word" * rng.randrange(1, 6)
                      for _ in range(rng.randrange(10, 150))) for _ in range(150)]
    got = {r["doc_id"]: r["spans"] for r in secrets.find_secrets(table(spark, texts)).select("doc_id", secrets.describe_spans(
        F.sort_array(F.concat("certain", "linked"))).alias("spans")).collect()}
    assert [got[i] for i in range(len(texts))] == [spans_of(t) for t in texts]
    assert sum("key:" in s for s in got.values()) > 20


def test_site_boilerplate_equals_plain_counting(spark):
    rng = random.Random(4)
    rows = [(i, f"h{rng.randrange(9) ** 2 // 9}", "\n".join(prose(rng.randrange(60) ** 2 // 60, 3) for _ in range(
        rng.randrange(5)))) for i in range(300)]
    got = {r["page_id"]: r["clean_text"] for r in lines.drop_site_boilerplate(
        spark.createDataFrame(rows, "page_id long, host string, text string"), F.col("host")).collect()}
    pages = {h: {t for _, x, t in rows if x == h} for _, h, _ in rows}
    carriers = {h: Counter(x for t in own for x in set(t.split("\n"))) for h, own in pages.items()}
    for i, h, text in rows:
        stays = [x for x in text.split("\n") if not (carriers[h][x] >= 2 and carriers[h][x] > 0.1 * len(pages[h]))]
        assert got[i].split("\n") == (stays or [""]), (i, text)


def test_a_line_on_every_page_of_a_small_site_is_boilerplate(spark):
    rows = [(i, f"Home | About us\n{prose(i)}\n{prose(99 + i)}", "small.example") for i in range(3)]
    rows += [(7, "Home | About us\nthe only page", "single.example")]
    pages = spark.createDataFrame(rows, "page_id long, text string, host string")
    got = {r["page_id"]: r["clean_text"] for r in lines.drop_site_boilerplate(pages, F.col("host")).collect()}
    assert got == {i: rows[i][1].split("\n", 1)[1] for i in range(3)} | {7: rows[3][1]}
