"""Small document tables that the tests build."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(seed, count=120, vocabulary=400):
    """Invented text; the same seed gives the same text."""
    rng = random.Random(seed)
    names = str.maketrans("0123456789", "abcdefghij")
    return " ".join(f"w{rng.randrange(vocabulary)}".translate(names) for _ in range(count))


def table(spark, texts, sources=None):
    """Documents 0, 1, ... with the texts, and columns whose names operators also use."""
    rows = [(i, t, "en", sources[i] if sources else f"s{i % 3}", len(t or ""), 7, "x")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA + ", size int, kept string")


#: NULL, empty, blank and very short texts, and one with characters beyond the basic plane.
ODD = [None, "", " \t\n ", "one", "two words", "𝒳 𝒴 𝒵 é ñ " * 3]
