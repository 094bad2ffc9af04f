"""Lines that many documents of a host share.

Two rules use the same count of distinct documents per host and line.
``judge_quality`` removes lines found in more documents of a host than a limit
allows and rejects documents that have too little left.
``drop_site_boilerplate`` removes lines found on more than a given share of a
site's pages.  Both work with built-in expressions only, and only hashes of
lines are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotpack.llm.common import SPACES, WORD, bind, read_documents, stored, text_of

#: Documents that carry one frequent line are spread over this many join keys.
PARTS = 32


def normalised(text: Column) -> Column:
    """Lower case with every number as 0; line breaks stay."""
    return F.lower(F.regexp_replace(text, r"[0-9]+", "0"))


def _line_hashes(text: Column) -> Column:
    """A hash of each normalised line; NULL for a line without words."""
    trimmed = F.transform(F.split(normalised(text), "\n"), lambda x: F.btrim(x, F.lit(SPACES)))
    return F.transform(trimmed, lambda x: F.when(x != "", F.xxhash64(x)))


def _line_words(text: Column) -> Column:
    """The number of words in each line."""
    return F.transform(F.split(text, "\n"), lambda x: F.regexp_count(x, F.lit(WORD)))


def _keyed(docs: DataFrame, host: Column, id_col: str, text: str) -> DataFrame:
    """Adds ``_host``, ``_text`` (hash of the text) and ``_key`` (hash of id, host and text)."""
    return (docs.withColumn("_host", F.coalesce(host, F.lit("")))
            .withColumn("_text", F.xxhash64(text_of(text)))
            .withColumn("_key", F.xxhash64(F.col(id_col), "_text", "_host")))


def shared_lines(rows: DataFrame, is_frequent: Column) -> DataFrame:
    """``(_key, _shared)``: the hashes of a document's lines that are frequent on its host.

    ``rows`` has ``_host``, ``_text``, ``_key`` and ``_hashes``.  ``is_frequent`` is
    a condition on ``_carriers`` (distinct texts of the host with the line) and
    ``_texts`` (distinct texts of the host).  A document counts once however
    often it is copied.  Documents without frequent lines have no row.
    """
    lines = rows.select("_host", "_text", "_key",
                        F.explode(F.array_distinct(F.array_compact("_hashes"))).alias("_line"))
    hosts = rows.groupBy("_host").agg(F.count_distinct("_text").alias("_texts"))
    frequent = (lines.groupBy("_host", "_line").agg(F.count_distinct("_text").alias("_carriers"))
                .where("_carriers > 1").join(hosts, "_host").where(is_frequent)
                .select("_host", "_line", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("_part")))
    return (lines.withColumn("_part", F.pmod("_key", F.lit(PARTS)).cast("int"))
            .join(frequent, ["_host", "_line", "_part"])
            .groupBy("_key").agg(F.collect_set("_line").alias("_shared")))


def _is_shared(line_hash: Column) -> Column:
    return F.coalesce(F.array_contains("_shared", line_hash), F.lit(False))


def _without_shared(text: Column, hashes: Column) -> Column:
    """The text without the lines whose hash is in ``_shared``."""
    left = F.array_compact(F.zip_with(F.split(text, "\n"), hashes, lambda x, h: F.when(~_is_shared(h), x)))
    return F.when(F.col("_shared").isNull(), text).otherwise(F.array_join(left, "\n"))


def text_quality(text: Column) -> Column:
    """Counts of words, their characters, symbols, repeated lines and repeated three-word windows."""
    words = F.when(F.btrim(text, F.lit(SPACES)) == "", F.array().cast("array<string>")).otherwise(
        F.split(F.btrim(text, F.lit(SPACES)), r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    return bind(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))


def _repeated_words(words: Column) -> Column:
    """Words covered by three-word windows that occur at least twice in the text.

    Windows are compared by 64-bit hash.  Sorting them with their positions
    puts equal ones side by side; the covered words are the union of the
    three-word spans that start at the repeated positions.
    """
    windows = F.when(F.size(words) < 3, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                    lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))

    def covered(hashes: Column) -> Column:
        order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = bind(order, lambda s: F.filter(
            F.transform(s, lambda x, k: F.when(
                (x["h"] == F.get(s, k + 1)["h"]) | (x["h"] == F.get(s, k - 1)["h"]), x["i"])),
            lambda i: i.isNotNull()))
        return bind(F.sort_array(starts), lambda p: F.aggregate(
            p, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"]))

    return bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", host: str = "source", text: str = "text",
                  min_documents: int = 50, max_share: float = 0.02, min_left: float = 0.3,
                  min_sharing: int = 5) -> DataFrame:
    """One row per document: its id, text counts, ``words_left``, ``depleted``, ``base_failed``, ``kept``.

    A line is removed where more than ``min_documents`` documents of its host
    carry it, however large the host is.  On small hosts fewer suffice: more than
    ``max_share`` of the documents, and at least ``min_sharing``.  A document is depleted when
    under ``min_left`` of its words remain.  It fails the base rule with under 50
    words, or with over half of its words in repeated three-word windows.  It is
    kept when it passes and is not depleted.

    NULL hosts form one host; NULL and empty texts have no words and fail.
    Rows that repeat an id are judged each by its own text.  An empty table
    gives an empty result.  ``_key`` and ``_shared`` let ``remove_frequent_lines``
    rewrite the texts.
    """
    rows = stored(_keyed(docs, F.col(host), id_col, text).select(
        id_col, "_host", "_text", "_key", _line_hashes(text_of(text)).alias("_hashes"),
        _line_words(text_of(text)).alias("_words"), text_quality(text_of(text)).alias("_quality")), "line-hashes")
    shared = shared_lines(rows, (F.col("_carriers") > min_documents) | (
        (F.col("_carriers") >= min_sharing) & (F.col("_carriers") > F.col("_texts") * max_share)))
    left = F.aggregate(F.zip_with("_hashes", "_words", lambda h, n: F.when(_is_shared(h), 0).otherwise(n)),
                       F.lit(0), lambda total, n: total + n)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (rows.join(shared, "_key", "left")
            .select(id_col, "_key", "_shared", "_quality.*", left.cast("long").alias("words_left"))
            .withColumn("depleted", F.col("words_left") < F.col("n_words") * min_left)
            .withColumn("base_failed", failed).withColumn("kept", ~failed & ~F.col("depleted")))


def remove_frequent_lines(docs: DataFrame, verdicts: DataFrame, id_col: str = "doc_id",
                          host: str = "source", text: str = "text") -> DataFrame:
    """The kept documents with frequent lines taken out of their texts.

    ``verdicts`` is what ``judge_quality`` gave for the same documents.  All
    columns stay; repeated rows stay repeated.
    """
    kept = verdicts.where("kept").select("_key", "_shared").dropDuplicates(["_key"])
    return (_keyed(docs, F.col(host), id_col, text).join(kept, "_key")
            .withColumn(text, _without_shared(F.col(text), _line_hashes(F.col(text)))).select(*docs.columns))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the quality verdict for every document."""
    return judge_quality(read_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "words_left", "depleted")


#: Tags that end a line of visible text.
BLOCK_TAGS = "address|article|aside|br|dd|div|dt|footer|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul"


def page_lines(html: Column) -> Column:
    """The visible text of a page, one line for each block element."""
    shown = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", "")
    spaced = F.regexp_replace(shown, r"\s+", " ")
    broken = F.regexp_replace(spaced, rf"(?i)</?(?:{BLOCK_TAGS})\b[^>]*>", "\n")
    plain = F.regexp_replace(broken, r"<[^>]*>", "")
    return F.btrim(F.regexp_replace(plain, r" *\n[ \n]*", "\n"), F.lit(SPACES))


def site_of(url: Column) -> Column:
    """The lower-case host name of a URL; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)),
                      F.lit(""))


def drop_site_boilerplate(pages: DataFrame, host: Column, id_col: str = "page_id", text: str = "text",
                          max_ratio: float = 0.1, min_pages: int = 2) -> DataFrame:
    """Pages with ``clean_text`` (no boilerplate lines), ``n_lines`` and ``n_dropped``.

    A line is boilerplate where the pages of its site that carry it make up
    more than ``max_ratio`` of the site's pages and number at least
    ``min_pages``.  Identical pages of a site count once.  NULL or empty texts
    have no lines.  Pages without a host form one site.  Input columns named
    like the new ones are replaced.  An empty table gives an empty result.
    """
    whole = pages.withColumn("_row", F.struct(*pages.columns))
    rows = stored(_keyed(whole, host, id_col, text).select(
        "_row", "_host", "_text", "_key", _line_hashes(text_of(text)).alias("_hashes")), "page-lines")
    shared = shared_lines(rows, (F.col("_carriers") >= min_pages) & (
        F.col("_carriers") > F.col("_texts") * max_ratio))
    kept = [F.col("_row")[c].alias(c) for c in pages.columns if c.lower() not in ("clean_text", "n_lines", "n_dropped")]
    return rows.join(shared, "_key", "left").select(
        *kept, _without_shared(F.col("_row")[text], F.col("_hashes")).alias("clean_text"),
        F.size(F.array_compact("_hashes")).alias("n_lines"), F.size(F.filter("_hashes", _is_shared)).alias("n_dropped"))


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page's visible text without the lines that its site repeats."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    pages = pages.select("page_id", "url", page_lines(F.col("html")).alias("text"))
    return drop_site_boilerplate(pages, site_of(F.col("url"))).select(
        "page_id", site_of(F.col("url")).alias("host"), "n_lines", "n_dropped", "clean_text")
