"""Publishing tables: versioned writes swapped in through the catalog.

Every overwrite writes a complete new version folder under the table's
folder and only then points the catalog name at it, by dropping and creating
the name: readers never see a mix, but a query that starts in that moment may
find no table.  A job stopped before it leaves an unreferenced folder and the
previous version stays current.  Earlier
versions are kept (old-version cleanup is a retention job, not done here).
"""

from __future__ import annotations

import re
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def warehouse_root(spark: SparkSession) -> str:
    """The session's table folder (``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session has none, a ``_checkpoints`` folder inside the
    warehouse is used and set on the context.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    root = conf or f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def stream_checkpoint_root(spark: SparkSession) -> str:
    """A checkpoint folder that stays the same across sessions, for stream progress.

    Spark places RDD checkpoints in a per-session subfolder of
    ``spark.checkpoint.dir``; a stream must find its progress again after a
    restart, so it uses the configured folder itself (or, when only the
    context was given a folder, that folder's parent).
    """
    sc = spark.sparkContext
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    return checkpoint_root(spark).rstrip("/").rsplit("/", 1)[0]


def new_version(root: str, name: str) -> str:
    """A new, unique version folder for table ``name`` under ``root``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{root}/{name}/v{stamp}-{uuid.uuid4().hex[:12]}"


def register(spark: SparkSession, name: str, path: str, partitioned: bool = False,
             fmt: str = "parquet", schema=None, partition_by: list[str] | None = None) -> None:
    """Point catalog name ``name`` at the table stored at ``path``.

    The schema is read from the files unless given (needed for a table
    that has no files yet).
    """
    if not _NAME.match(name):
        raise ValueError(f"bad table name {name!r}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if schema is None:
        spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{path}'")
    else:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        spark.sql(f"CREATE TABLE {name} ({cols}) USING {fmt}{parts} LOCATION '{path}'")
    if partitioned:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def write_version(df: DataFrame, name: str, root: str | None = None,
                  partition_by: list[str] | None = None, fmt: str = "parquet",
                  rebalance: bool = False) -> str:
    """Write ``df`` as a complete new version folder of table ``name``; return it.

    ``rebalance`` adds a ``REBALANCE`` on the partition columns before a
    partitioned write, so adaptive execution sizes the files: few large
    files per partition, with hot partitions split.  Worth it for day-level
    and packed tables (small next to the raw data); the raw ingest keeps
    its input order instead.
    """
    root = root or warehouse_root(df.sparkSession)
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    path = new_version(root, name)
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def publish(df: DataFrame, name: str, root: str | None = None,
            partition_by: list[str] | None = None, fmt: str = "parquet",
            rebalance: bool = False) -> str:
    """Write ``df`` as a new version of table ``name`` and register it.

    Returns the version folder.  The write is complete before the catalog
    name moves, so a rerun after a failure leaves exactly one current copy.
    """
    path = write_version(df, name, root, partition_by, fmt, rebalance)
    register(df.sparkSession, name, path, partitioned=bool(partition_by), fmt=fmt,
             schema=df.schema, partition_by=partition_by)
    return path


def _described(spark: SparkSession, name: str, field: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == field).collect()
    if not rows:
        raise ValueError(f"table {name} has no {field.lower()}")
    return rows[0]["data_type"]


def location(spark: SparkSession, name: str) -> str:
    """Storage folder of a catalog table."""
    return _described(spark, name, "Location")


def table_format(spark: SparkSession, name: str) -> str:
    """Storage format of a catalog table, such as ``parquet`` or ``orc``."""
    return _described(spark, name, "Provider").lower()


def refresh(spark: SparkSession, name: str) -> None:
    """Pick up files and partitions added to a table's folder."""
    spark.sql(f"REFRESH TABLE {name}")
    partitions = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(
        "col_name = '# Partition Information'").count()
    if partitions:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


# -- incremental changes to a stored table ------------------------------------------
#
# Both operations below are safe to repeat: a delivery is identified by a
# batch id (by default a hash of its input files' paths, sizes and
# modification times), and markers under the table's ``_batches`` folder
# record how far it got.  Folders whose names start with '_' are ignored by
# Spark's file readers, so staging and markers never show up as rows.


#: File-system calls that the driver makes side by side when it handles many files.
FILE_CALLS = 32


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists (any Hadoop file system)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        data = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode()


def batch_id_of(df: DataFrame) -> str:
    """A stable id for a delivery: hash of its input files' paths, sizes and times.

    The same rows copied to other files are another delivery; pass an id of
    your own where deliveries may be copied again.
    """
    import hashlib

    spark = df.sparkSession

    def state(file: str) -> str:
        fs, p = _fs(spark, file)
        st = fs.getFileStatus(p)
        return f"{file}|{st.getLen()}|{st.getModificationTime()}"

    with ThreadPoolExecutor(FILE_CALLS) as pool:
        parts = list(pool.map(state, sorted(df.inputFiles())))
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:24]


def append_batch(df: DataFrame, name: str, partition_by: list[str], batch_id: str) -> bool:
    """Append a delivery's rows to a partitioned table, once.

    The batch is first written in full to a staging folder; its files are
    then moved into the table's partition folders under names that carry
    the batch id.  A move that already happened is skipped, so a rerun after
    a stop finishes the job without duplicating rows, and a batch applied
    twice is stored once.  Only the partitions the batch has rows for are
    touched.  Returns False when the batch had already been applied.
    """
    spark = df.sparkSession
    root = location(spark, name).rstrip("/")
    done = f"{root}/_batches/{batch_id}.appended"
    if exists(spark, done):
        return False
    fmt = table_format(spark, name)
    staging, made_here = _stage(spark, root, f"{root}/_batches/{batch_id}.staged", batch_id,
                                lambda path: df.write.format(fmt).mode("errorifexists")
                                               .partitionBy(*partition_by).save(path))
    fs, sp = _fs(spark, staging)
    jvm = spark.sparkContext._jvm
    files = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.globStatus(
        _path(spark, f"{staging}/{'/'.join('*' for _ in partition_by)}/part-*")))
    base = fs.makeQualified(sp).toString().rstrip("/")
    moves = []
    for src in files:
        folder, fname = src.toString()[len(base) + 1:].rsplit("/", 1)
        moves.append((src, folder, f"{batch_id}-{fname}"))
    for folder in {folder for _, folder, _ in moves}:
        fs.mkdirs(_path(spark, f"{root}/{folder}"))

    def move(one) -> None:
        src, folder, fname = one
        dest = _path(spark, f"{root}/{folder}/{fname}")
        if not fs.rename(src, dest) and not fs.exists(dest):
            raise OSError(f"could not move {src} to {dest}; run the append again")

    with ThreadPoolExecutor(FILE_CALLS) as pool:
        list(pool.map(move, moves))
    _touch(spark, done)
    if made_here:
        remove_own(spark, staging)
    refresh(spark, name)
    return True


def _stage(spark: SparkSession, root: str, marker: str, batch_id: str, write) -> tuple[str, bool]:
    """The staging folder that ``marker`` names, or a new one written now.

    Each attempt writes a fresh folder and records its path in the marker only
    once the write is complete; a rerun reuses the recorded folder.  Returns the
    folder and whether this call made it.
    """
    if exists(spark, marker):
        return read_text(spark, marker).strip(), False
    staging = f"{root}/_staging/{batch_id}-{uuid.uuid4().hex[:12]}"
    write(staging)
    write_text(spark, marker, staging)
    return staging, True


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path is a file (not a folder)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def touched_partitions(delta: DataFrame, cols):
    """Predicate selecting the partitions whose values occur in ``delta``.

    ``cols`` is one partition column or a list of them.  The distinct value
    combinations (calendar months, times a fixed number of key buckets: a
    bounded list) are gathered so the predicate is a literal OR of
    equalities, which prunes partitions at planning time; a NULL value
    selects the NULL partition.
    """
    cols = [cols] if isinstance(cols, str) else list(cols)
    combos = [tuple(r) for r in delta.select(*cols).distinct().collect()]
    if not combos:
        return F.lit(False)

    def equals(c, v):
        return F.col(c).isNull() if v is None else F.col(c) == F.lit(v)

    if len(cols) == 1:
        known = [v for (v,) in combos if v is not None]
        cond = F.col(cols[0]).isin(known) if known else F.lit(False)
        return cond | F.col(cols[0]).isNull() if (None,) in combos else cond
    return reduce(lambda a, b: a | b,
                  [reduce(lambda a, b: a & b, [equals(c, v) for c, v in zip(cols, combo)])
                   for combo in combos])


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created during the current call."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def _overwrite(spark: SparkSession, name: str, staging: str, parts: list[str]) -> None:
    """Copy a staged result over the partitions it holds; repeating this changes nothing."""
    fmt = table_format(spark, name)
    (spark.read.schema(spark.table(name).schema).format(fmt).load(staging).write.format(fmt).mode("overwrite")
          .option("partitionOverwriteMode", "dynamic")
          .partitionBy(*parts).save(location(spark, name).rstrip("/")))


def finish_replacements(spark: SparkSession, name: str, parts: list[str]) -> None:
    """Complete a replacement that stopped after its result was staged.

    Every replacement does this before it reads the table, so at most one is
    pending and its staged result still fits the table.  Markers of pending
    replacements have a folder of their own, which finished ones leave, so a
    table's past does not slow it down.
    """
    root = location(spark, name).rstrip("/")
    fs, folder = _fs(spark, f"{root}/_pending")
    if not fs.exists(folder):
        return
    for marker in fs.listStatus(folder):
        path = marker.getPath().toString()
        staging = read_text(spark, path).strip()
        if staging:
            batch_id = marker.getPath().getName()
            if not applied(spark, name, batch_id):
                _overwrite(spark, name, staging, parts)
                _touch(spark, f"{root}/_batches/{batch_id}.applied")
            write_text(spark, path, "")  # made by an earlier run, so it is emptied and not removed
            refresh(spark, name)


def replace_partitions(spark: SparkSession, name: str, build, partition_col, batch_id: str) -> bool:
    """Replace only the partitions a delivery touches, once.

    ``build()`` returns the new content of every touched partition, computed
    from the table's current state.  It is written in full to a staging
    folder (named by a marker in ``_pending``), then copied over the touched
    partitions (marker ``.applied``), in the table's own format.  A replacement
    that stopped in between is completed by the next one on the table, whichever
    delivery that is, before it reads the table.  Returns False when the batch had
    already been applied.  One writer at a time may change a table.
    """
    parts = [partition_col] if isinstance(partition_col, str) else list(partition_col)
    root = location(spark, name).rstrip("/")
    finish_replacements(spark, name, parts)
    if applied(spark, name, batch_id):
        return False
    fmt, marker = table_format(spark, name), f"{root}/_pending/{batch_id}"
    staging, _ = _stage(spark, root, marker, batch_id, lambda path: build().write.format(fmt).mode("errorifexists")
                                                                           .partitionBy(*parts).save(path))
    _overwrite(spark, name, staging, parts)
    _touch(spark, f"{root}/_batches/{batch_id}.applied")
    remove_own(spark, marker)
    remove_own(spark, staging)
    refresh(spark, name)
    return True


def applied(spark: SparkSession, name: str, batch_id: str) -> bool:
    """Whether a replacement has been applied to the table."""
    return exists(spark, f"{location(spark, name).rstrip('/')}/_batches/{batch_id}.applied")


def carry_batches(spark: SparkSession, name: str, path: str) -> None:
    """Record in another version folder which batches table ``name`` already holds."""
    fs, folder = _fs(spark, f"{location(spark, name).rstrip('/')}/_batches")
    if fs.exists(folder):
        names = [f.getPath().getName() for f in fs.listStatus(folder)]
        with ThreadPoolExecutor(FILE_CALLS) as pool:
            list(pool.map(lambda n: _touch(spark, f"{path}/_batches/{n}"),
                          [n for n in names if n.endswith((".applied", ".appended"))]))


def empty_partitions(spark: SparkSession, name: str, column: str, values: list) -> None:
    """Leave no row in the partitions with these values of the first partition column.

    Each is overwritten with nothing; repeating this changes nothing.
    """
    table = spark.table(name)
    nothing = f"_no_rows_{uuid.uuid4().hex}"
    spark.createDataFrame([], table.drop(column).schema).createOrReplaceTempView(nothing)
    found = {r[0] for r in table.select(column).where(F.col(column).isin(values)).distinct().collect()} if values else ()
    parts = [r["col_name"] for r in spark.sql(f"DESCRIBE TABLE {name}").collect()]
    others = parts[parts.index("# col_name") + 2:]
    for value in sorted(found):
        spec = ", ".join([f"{column} = '{value}'", *others])
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT * FROM {nothing}")
    spark.catalog.dropTempView(nothing)
    refresh(spark, name)
