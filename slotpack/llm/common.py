"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotpack.sources.catalog import checkpoint_root

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"
#: One word, as a Java regular expression.
WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def text_of(column: str = "text") -> Column:
    """The text with NULL read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def count_words(text: Column) -> Column:
    """The number of words, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def crc_remainder(key: str, modulus: int) -> Column:
    """CRC-32 of a key written as text, modulo ``modulus``: a stable way to hold rows out."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % modulus


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def cut_lineage(df: DataFrame) -> DataFrame:
    """A reliable checkpoint in the shared folder, for small tables that loops carry on."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written as a compressed table in the shared checkpoint folder and read back.

    Lost executors then cost a reread, not a recomputation.  The table stays
    until the checkpoint folder is cleared.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
