"""From raw documents to balanced training shards.

    quality         reject poor documents, remove lines that a source repeats
    deduplicate     keep one document of each group of near-duplicates
    decontaminate   drop documents that hold benchmark items
    mix             repeat or leave out documents so that sources meet their token targets
    shard           cut the result into eight shards of nearly equal bytes

Each stage takes all that the one before kept.  ``run`` stores every stage's
result in the shared checkpoint folder, so a lost executor costs no earlier
stage.  An empty table passes through all stages.  Documents whose ids are NULL or
shared with other texts are treated each by its own text; of rows equal in id
and text one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotpack.llm.common import read_documents, stored, text_of
from slotpack.llm.decontamination import find_leaks
from slotpack.llm.lines import judge_quality, remove_frequent_lines
from slotpack.llm.mixing import mix_sources
from slotpack.llm.near_duplicates import near_duplicates
from slotpack.llm.sharding import assign_shards

#: A column for the key that tells documents apart while two stages search them.
KEY = "_document_key"


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(KEY, F.xxhash64("doc_id", text_of()))


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the quality rules, without their frequent lines."""
    clean = remove_frequent_lines(docs, judge_quality(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, always the same one for the same documents."""
    rows = _keyed(docs)
    kept = near_duplicates(rows, KEY).where("kept").select(KEY)
    return rows.join(kept, KEY, "left_semi").dropDuplicates([KEY]).select(*docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    rows = _keyed(docs)
    leaks = find_leaks(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), KEY)
    return rows.join(leaks.select(KEY).distinct(), KEY, "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    return (mix_sources(docs).withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select(*docs.columns))


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their size, shard and slot."""
    return assign_shards(docs)


STAGES = [("quality", quality), ("deduplicate", deduplicate), ("decontaminate", decontaminate),
          ("mix", mix), ("shard", shard)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), f"stage-{name}")
    return STAGES[-1][1](spark, docs, folder)
