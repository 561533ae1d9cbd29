"""Reading the input tables and writing the study's own tables.

Output tables live under the shared folder that the cluster names in
``spark.checkpoint.dir``. Each write creates a new version folder; readers take the
newest. A rerun therefore replaces what readers see without the job ever deleting
a folder, and a job that dies half-way leaves the previous version intact.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from pitchweave.sources.schemas import SCHEMAS

_COMMIT_MARK = "_COMMITTED"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_pitches_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str = "game_pk",
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Scan a pitch table held in a database, split into parallel range reads.

    Filters applied to the result (such as the excluded date ranges) are pushed into
    the database's WHERE clause by Spark's JDBC source.
    """
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )


def read_pitches(spark: SparkSession, source: str, **options) -> DataFrame:
    """The pitch table from a data folder of Parquet tables or, for a ``jdbc:`` URL, a database.

    For a database pass ``table``, ``lower_bound``, ``upper_bound`` and ``num_partitions``
    (and optionally ``partition_column`` and ``properties``).
    """
    if source.startswith("jdbc:"):
        return read_pitches_jdbc(spark, source, **options)
    return read_table(spark, source, "pitch_log")


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Taken from ``spark.checkpoint.dir``. Only a local session without that setting
    gets a fresh folder of its own; a cluster without it is a configuration error,
    since a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running study jobs")
        root = tempfile.mkdtemp(prefix="pitchweave-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def write_version(
    df: DataFrame,
    name: str,
    *,
    partition_by: tuple[str, ...] = (),
    root: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> str:
    """Write ``df`` as a new version of table ``name`` and return the version's path."""
    spark = df.sparkSession
    base = root or f"{storage_root(spark)}/tables"
    version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{base}/{name}/{version}"
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    fs, jpath = _hadoop_fs(spark, f"{path}/{_COMMIT_MARK}")
    fs.create(jpath, False).close()
    return path


def write_bundle(parts: dict[str, DataFrame], name: str, *, root: str | None = None, fmt: str = "parquet") -> str:
    """Write several tables as one version of ``name`` (such as data and its vocabulary)."""
    first = next(iter(parts.values()))
    spark = first.sparkSession
    base = root or f"{storage_root(spark)}/tables"
    path = f"{base}/{name}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    for part, df in parts.items():
        df.write.mode("errorifexists").format(fmt).save(f"{path}/{part}")
    fs, jpath = _hadoop_fs(spark, f"{path}/{_COMMIT_MARK}")
    fs.create(jpath, False).close()
    return path


def latest_version(spark: SparkSession, name: str, *, root: str | None = None) -> str | None:
    """Path of the newest committed version of table ``name``, or None."""
    base = root or f"{storage_root(spark)}/tables"
    fs, jpath = _hadoop_fs(spark, f"{base}/{name}")
    if not fs.exists(jpath):
        return None
    versions = sorted(
        (s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()),
        reverse=True,
    )
    for v in versions:
        mark_fs, mark = _hadoop_fs(spark, f"{base}/{name}/{v}/{_COMMIT_MARK}")
        if mark_fs.exists(mark):
            return f"{base}/{name}/{v}"
    return None


def table_of(name: str, data_dir: str) -> str:
    """The name of the table ``name`` that is made from the input folder ``data_dir``."""
    return f"{name}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def files_state(spark: SparkSession, data_dir: str, name: str) -> str:
    """A digest of an input table's files, with their sizes and times: it changes when rows arrive or are replaced."""
    fs, jpath = _hadoop_fs(spark, f"{data_dir.rstrip('/')}/{name}.parquet")
    found, files = [], fs.listFiles(jpath, True)
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:16]


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern that a stream reads for one input table, stored as a file or as a folder of parts."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    fs, jpath = _hadoop_fs(spark, path)
    return (path, "*.parquet") if fs.getFileStatus(jpath).isDirectory() else (data_dir, f"{name}.parquet")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the storage root for one run's scratch output."""
    return f"{storage_root(spark)}/scratch/{purpose}-{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under ``spark.checkpoint.dir`` and read it back: its lineage ends there."""
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


__all__ = [
    "read_table",
    "read_pitches_jdbc",
    "read_pitches",
    "storage_root",
    "write_version",
    "write_bundle",
    "latest_version",
    "table_of",
    "files_state",
    "stream_source",
    "fresh_folder",
    "saved",
]
