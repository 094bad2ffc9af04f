"""Finding secrets, and linking the parts of credentials that are scattered over a text.

Three kinds are reported wherever they stand: assignments (``password=...``),
cloud access identifiers and long hexadecimal strings.  Other parts are weak on
their own: account names, random-looking tokens, service addresses.  They are
reported only where complementary parts stand close by: a token or account
name beside its counterpart, an address beside both.  Only parts of texts that
hold both an identifier and a secret are joined, by text and distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotpack.llm.common import bind, read_documents, stored, text_of

#: Span kinds in the order that breaks ties between equal starts.
KINDS = ("assign", "access", "hex", "account", "key", "endpoint")

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGN_NAME = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
#: What a text must hold for a scan of that kind to be worth while.
LONG_HEX = r"[0-9a-f]{32}"

ACCOUNT = r"""\b(?i:user(?:name)?|login|client_?id|account_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
KEY = (r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z0-9+/_-]*[0-9])(?=[A-Za-z0-9+/_-]*[a-z])(?=[A-Za-z0-9+/_-]*[A-Z])"
       r"[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/=_-])")
ENDPOINT = r"\b[a-z][a-z0-9+.-]*://[A-Za-z0-9._-]+(?::[0-9]+)?(?:/[A-Za-z0-9._/-]*)?"

SPAN = "array<struct<start:int,end:int,kind:int>>"


def find_spans(text: Column, pattern: str, kind: str, accept, needs: str | None = None) -> Column:
    """Leftmost, non-overlapping matches as ``(start, end, kind)``, in code points.

    Each match is taken together with the text since the one before, and
    positions follow by adding up lengths.  ``accept`` tells from the matched
    text whether it counts.
    """
    step = rf"\G(?s)(.*?)({pattern})"
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(step), F.lit(1)).alias("gap"),
                         F.regexp_extract_all(text, F.lit(step), F.lit(2)).alias("match"))
    code = KINDS.index(kind)

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(code).alias("kind"))
        return F.struct(end.alias("at"), F.when(accept(x["match"]), F.concat(state["out"], F.array(span)))
                        .otherwise(state["out"]).alias("out"))

    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("out")), add,
                        lambda state: state["out"])
    return F.when(text.rlike(needs or pattern), found).otherwise(F.array().cast(SPAN))


def certain_spans(text: Column) -> Column:
    """Assignments with a value of 8 or more characters, identifiers of 16, hexadecimal strings of 32."""
    return F.concat(
        find_spans(text, ASSIGN, "assign", lambda m: F.length(F.regexp_replace(m, ASSIGN_NAME, "")) >= 8),
        find_spans(text, ACCESS, "access", lambda m: F.length(m) >= 16),
        find_spans(text, HEX, "hex", lambda m: F.length(m) >= 32, LONG_HEX))


def weak_spans(text: Column, certain: Column) -> Column:
    """Account names, tokens and addresses that touch no certain span."""
    always = lambda m: F.lit(True)
    found = F.concat(*[find_spans(text, p, k, always) for p, k in (
        (ACCOUNT, "account"), (KEY, "key"), (ENDPOINT, "endpoint"))])
    return F.filter(found, lambda x: ~F.exists(
        certain, lambda c: (c["start"] < x["end"]) & (x["start"] < c["end"])))


def _near(parts: DataFrame, others: DataFrame, reach: int) -> DataFrame:
    """The parts that start within ``reach`` of one of ``others`` in the same text."""
    cells = others.select(F.col("_key").alias("_k"), F.col("start").alias("_s"), F.explode(F.array(
        *[F.floor(F.col("start") / reach) + i for i in (-1, 0, 1)])).alias("_c"))
    return parts.join(cells, (F.col("_key") == F.col("_k")) & (F.floor(F.col("start") / reach) == F.col("_c"))
                      & (F.abs(F.col("start") - F.col("_s")) <= reach), "left_semi")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text: str = "text", reach: int = 300) -> DataFrame:
    """One row per document: its id, ``certain`` and ``linked`` spans, each sorted by start and kind.

    A span is ``(start, end, kind)`` with the end exclusive and ``kind`` an index
    into ``KINDS``.  Parts are linked within ``reach`` code points.  NULL texts are
    empty and have no spans.  Rows that repeat an id are searched each on its
    own.  Other input columns are not used.  An empty table gives an empty
    result.
    """
    body = text_of(text)
    rows = docs.select(F.col(id_col), F.xxhash64(F.col(id_col), body).alias("_key"), bind(body, lambda t: bind(
        certain_spans(t), lambda c: F.struct(F.sort_array(F.transform(c, lambda x: F.struct(
            x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))).alias("certain"),
            weak_spans(t, c).alias("weak")))).alias("_found"))
    rows = stored(rows.select(id_col, "_key", "_found.*"), "secret-parts")
    kind = {k: i for i, k in enumerate(KINDS)}
    has = lambda column, *kinds: F.exists(column, lambda x: x["kind"].isin([kind[k] for k in kinds]))
    parts = (rows.where(F.size("weak") > 0)
             .where(has("certain", "access") | has("weak", "account"))
             .where(has("certain", "assign", "hex") | has("weak", "key"))
             .select("_key", F.explode(F.concat("weak", F.transform("certain", lambda x: F.struct(
                 x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))).alias("_part"))
             .select("_key", "_part.*"))
    of = lambda *kinds: parts.where(F.col("kind").isin([kind[k] for k in kinds]))
    names, keys = of("access", "account"), of("assign", "hex", "key")
    linked = (_near(of("key"), names, reach).unionByName(_near(of("account"), keys, reach))
              .unionByName(_near(_near(of("endpoint"), names, reach), keys, reach))
              .groupBy("_key").agg(F.sort_array(F.collect_set(F.struct("start", "kind", "end"))).alias("linked")))
    return rows.join(linked, "_key", "left").select(
        id_col, "certain", F.coalesce("linked", F.array().cast("array<struct<start:int,kind:int,end:int>>"))
        .alias("linked"))


def describe_spans(spans: Column) -> Column:
    """``kind:start:end`` for each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secret spans of every document: counts and digest of the certain ones, and all spans."""
    count = lambda k: F.size(F.filter("certain", lambda x: x["kind"] == KINDS.index(k))).cast("long")
    return find_secrets(read_documents(spark, folder)).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(describe_spans(F.col("certain")).cast("binary"), 256).alias("base_sha256"),
        describe_spans(F.sort_array(F.concat("certain", "linked"))).alias("spans"),
        F.size("linked").cast("long").alias("n_linked"))
