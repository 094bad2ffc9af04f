"""Reading raw input files with declared schemas."""

from __future__ import annotations

import json
import os

import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

# The raw taxi trip layout: 17 columns with their declared types.
RAW_TRIP_SCHEMA = T.StructType([
    T.StructField("vendorID", T.IntegerType()),
    T.StructField("tpepPickupDateTime", T.TimestampNTZType()),
    T.StructField("tpepDropoffDateTime", T.TimestampNTZType()),
    T.StructField("passengerCount", T.IntegerType()),
    T.StructField("tripDistance", T.DoubleType()),
    T.StructField("puLocationId", T.IntegerType()),
    T.StructField("doLocationId", T.IntegerType()),
    T.StructField("rateCodeId", T.IntegerType()),
    T.StructField("storeAndFwdFlag", T.StringType()),
    T.StructField("paymentType", T.StringType()),
    T.StructField("fareAmount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mtaTax", T.DoubleType()),
    T.StructField("improvementSurcharge", T.DoubleType()),
    T.StructField("tipAmount", T.DoubleType()),
    T.StructField("tollsAmount", T.DoubleType()),
    T.StructField("totalAmount", T.DoubleType()),
])
RAW_TRIP_COLUMNS = [f.name for f in RAW_TRIP_SCHEMA.fields]


class SchemaMismatch(ValueError):
    """Input files lack a declared column or hold one with another type."""


def mismatches(actual: T.StructType, declared: T.StructType) -> list[str]:
    """What keeps files of the ``actual`` schema from being read as the declared one."""
    found = {f.name: f.dataType for f in actual.fields}
    return [f"missing column {f.name}" if f.name not in found else
            f"column {f.name} is {found[f.name].simpleString()}, expected {f.dataType.simpleString()}"
            for f in declared.fields if found.get(f.name) != f.dataType]


def check_schema(df: DataFrame, declared: T.StructType, what: str = "input") -> DataFrame:
    """Fail when a declared column is missing or typed differently.

    Returns the declared columns in declared order; any other columns are
    kept after them.
    """
    problems = mismatches(df.schema, declared)
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    names = [f.name for f in declared.fields]
    return df.select(*names, *[c for c in df.columns if c not in names])


def file_schema(file: str) -> T.StructType:
    """The columns of one Parquet file, from its footer alone."""
    filesystem, path = pyarrow.fs.FileSystem.from_uri(file)
    with filesystem.open_input_file(path) as opened:
        footer = pyarrow.parquet.ParquetFile(opened)
        schema = from_arrow_schema(footer.schema_arrow, prefer_timestamp_ntz=True)
        # The old 96-bit timestamps are instants, though the footer gives them no zone.
        old = {footer.schema.column(i).name for i in range(len(footer.schema.names))
               if footer.schema.column(i).physical_type == "INT96"}
    return T.StructType([T.StructField(f.name, T.TimestampType() if f.name in old else f.dataType) for f in schema])


def check_files(df: DataFrame, declared: T.StructType) -> None:
    """Fail, and name the file, when any input file differs from the declared schema.

    Spark takes a table's schema from one file and reads columns that another lacks
    as NULL, so every footer is read, in a distributed job.  A single file needs
    no such job.
    """
    files = df.inputFiles()
    if len(files) < 2:
        return
    spark = df.sparkSession
    wanted = declared.json()

    def check(batches):
        schema = T.StructType.fromJson(json.loads(wanted))
        for names in batches:
            problems = ["; ".join(mismatches(file_schema(f), schema)) for f in names["file"]]
            yield names.assign(problem=problems)[[bool(p) for p in problems]]

    # A task takes about a hundred footers.
    names = spark.createDataFrame([(f,) for f in files], "file string").repartition(len(files) // 100 + 1)
    wrong = names.mapInPandas(check, "file string, problem string").orderBy("file").limit(10).collect()
    if wrong:
        raise SchemaMismatch("\n".join(f"{r['file']}: {r['problem']}" for r in wrong))


def read_declared(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Parquet files of a declared schema, each of them checked; other columns come after the declared ones."""
    found = spark.read.parquet(path)
    checked = check_schema(found, declared, path)
    check_files(found, declared)
    return checked


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table as stored, for inputs without a declared schema."""
    return spark.read.parquet(path)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Raw trip files, checked against the 17-column declared schema."""
    return read_declared(spark, path, RAW_TRIP_SCHEMA)


def table_path(root: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


# Device telemetry messages as delivered.
DEVICE_READING_SCHEMA = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("reading_ts", T.TimestampType()),
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("reading", T.DoubleType()),
    T.StructField("battery_pct", T.IntegerType()),
    T.StructField("status", T.StringType()),
])

# Registered devices as delivered.
DEVICE_SCHEMA = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("serial_no", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("installed_on", T.DateType()),
    T.StructField("retired_at", T.TimestampType()),
])

# Web-analytics hits as delivered.
SITE_HIT_SCHEMA = T.StructType([
    T.StructField("hit_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("visitor_id", T.LongType()),
    T.StructField("hit_ts", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("referrer", T.StringType()),
    T.StructField("load_ms", T.IntegerType()),
])


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Telemetry message files, checked against their declared schema."""
    return read_declared(spark, path, DEVICE_READING_SCHEMA)


def read_hits(spark: SparkSession, path: str) -> DataFrame:
    """Web-hit files, checked against their declared schema."""
    return read_declared(spark, path, SITE_HIT_SCHEMA)
