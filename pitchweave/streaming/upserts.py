"""An append-only upsert log that streaming jobs write from ``foreachBatch``.

Each micro-batch writes its changed rows into ``batch=<id>/<attempt>`` and then a commit
marker naming the attempt. A batch replayed after a restart finds its marker and writes
nothing, so no row is applied twice; an attempt that died before its marker is never
read. Readers take, per key, the row of the highest committed batch and drop rows
flagged as deleted. Nothing is ever removed, so a crash cannot lose committed data.

``compact`` keeps reads from growing with the log: it writes the current rows as a
committed base snapshot stamped with the last batch it covers, and readers then take
the newest base plus only the batches after it.

A table whose rows can be combined, such as pitches of which the earliest arrival counts,
gives readers and ``compact`` a ``merge``. Its batches then need to know nothing of each
other, and a streaming job needs no state in memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARK = "_COMMITTED_ATTEMPT"
Merge = Callable[[DataFrame], DataFrame]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _batch_dir(table_dir: str, batch_id: int) -> str:
    return f"{table_dir}/batch={batch_id:012d}"


def committed(spark: SparkSession, table_dir: str, batch_id: int) -> bool:
    fs, p = _fs(spark, f"{_batch_dir(table_dir, batch_id)}/{MARK}")
    return fs.exists(p)


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows once; a replay of a committed batch is a no-op."""
    spark = df.sparkSession
    if committed(spark, table_dir, batch_id):
        return
    attempt = f"attempt-{uuid.uuid4().hex}"
    base = _batch_dir(table_dir, batch_id)
    df.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(f"{base}/{attempt}")
    fs, p = _fs(spark, f"{base}/{MARK}")
    out = fs.create(p, False)
    out.write(bytearray(attempt.encode("utf-8")))
    out.close()


def _committed(spark: SparkSession, table_dir: str, prefix: str, after: int = -1) -> list[tuple[int, str]]:
    """(id, attempt path) of every committed ``<prefix><id>`` folder with an id above ``after``, in id order."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(prefix)) or int(name[len(prefix) :]) <= after:
            continue
        mfs, mark = _fs(spark, f"{table_dir}/{name}/{MARK}")
        if not mfs.exists(mark):
            continue
        stream = mfs.open(mark)
        reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream))
        attempt = reader.readLine()
        reader.close()
        found.append((int(name[len(prefix) :]), f"{table_dir}/{name}/{attempt}"))
    return sorted(found)


def committed_paths(spark: SparkSession, table_dir: str) -> list[str]:
    """The newest committed base, if any, and every committed batch after it."""
    bases = _committed(spark, table_dir, "base=")
    upto = bases[-1][0] if bases else -1
    batches = [path for _, path in _committed(spark, table_dir, "batch=", upto)]
    return ([bases[-1][1]] if bases else []) + batches


def batch_path(spark: SparkSession, table_dir: str, batch_id: int) -> str:
    """Folder that holds the rows of the committed batch ``batch_id``."""
    return next(path for bid, path in _committed(spark, table_dir, "batch=", batch_id - 1) if bid == batch_id)


def compact(
    spark: SparkSession, table_dir: str, key: Sequence[str], schema: str, deleted_col: str | None = None, merge: Merge | None = None
) -> int | None:
    """Write the current rows as a base covering every committed batch; returns its batch id.

    Deleted keys are left out of the base. A base for the same last batch is written once,
    so running compaction again, or after a crash before its marker, is safe; batches
    committed later are read on top of it.
    """
    batches = _committed(spark, table_dir, "batch=")
    if not batches:
        return None
    last = batches[-1][0]
    if any(bid == last for bid, _ in _committed(spark, table_dir, "base=")):
        return last
    current = read_current(spark, table_dir, key, schema, deleted_col, merge)
    attempt = f"attempt-{uuid.uuid4().hex}"
    base = f"{table_dir}/base={last:012d}"
    current.withColumn("_batch", F.lit(last).cast("long")).write.mode("errorifexists").parquet(f"{base}/{attempt}")
    fs, p = _fs(spark, f"{base}/{MARK}")
    out = fs.create(p, False)
    out.write(bytearray(attempt.encode("utf-8")))
    out.close()
    return last


def read_current(
    spark: SparkSession, table_dir: str, key: Sequence[str], schema: str, deleted_col: str | None = None, merge: Merge | None = None
) -> DataFrame:
    """Rows of the latest committed batch for every key, without deleted keys.

    An aggregate, combined map-side, picks each key's newest row, so a key rewritten
    by many batches never sends all its versions to one task. With ``merge``, that function
    makes one row per key from the rows of all batches instead. A single batch or base,
    which holds each key once, is read as it is.
    """
    paths = committed_paths(spark, table_dir)
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(*paths)
    columns = [c for c in rows.columns if c != "_batch"]
    if len(paths) == 1:
        latest = rows.select(*columns)
    elif merge:
        latest = merge(rows.select(*columns)).select(*columns)
    else:
        values = [c for c in columns if c not in key]
        newest = rows.groupBy(*key).agg(F.max(F.struct("_batch", *values)).alias("_n"))
        latest = newest.select(*[F.col(c) if c in key else F.col(f"_n.{c}").alias(c) for c in columns])
    if deleted_col:
        latest = latest.where(~F.col(deleted_col))
    return latest
