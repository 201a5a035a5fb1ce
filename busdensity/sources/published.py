"""Versioned outputs that readers switch to atomically.

A published table is a folder of versions, ``<root>/v=<number>-<token>``.  A
version is written completely before Spark's commit protocol adds
``_SUCCESS``; readers take the highest version that has it.  Overwriting in
place would delete before writing and leave readers a gap, so nothing is ever
overwritten or deleted: every attempt writes a fresh folder, and a failed or
empty run simply adds no complete version, so the previous one stays live.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from busdensity import schemas
from busdensity.sources.tables import CSV_OPTIONS, CSV_READ_OPTIONS

log = logging.getLogger(__name__)

_PREFIX = "v="
# Layout of TIMESTAMP_NTZ values in published CSV files.
NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that a stream will read before anything is written to it."""
    fs, p, _ = _fs(spark, path)
    fs.mkdirs(p)


def _numbered(spark: SparkSession, parent: str, prefix: str) -> list[tuple[int, str]]:
    """(number, path) of every folder ``<prefix><number>[-<token>]`` under ``parent``, complete or not.

    In ascending order of numbers, attempts of one number by name.  One listing; no folder is opened.
    """
    fs, p, _ = _fs(spark, parent)
    names = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()] if fs.exists(p) else []
    numbers = [(name[len(prefix):].split("-", 1)[0], name) for name in names if name.startswith(prefix)]
    return [(n, f"{parent.rstrip('/')}/{name}") for n, name in sorted((int(n), name) for n, name in numbers if n.isdigit())]


def is_finished(spark: SparkSession, folder: str) -> bool:
    """True once Spark's commit wrote ``_SUCCESS`` into ``folder``."""
    fs, p, _ = _fs(spark, f"{folder}/_SUCCESS")
    return fs.exists(p)


def complete_folders(spark: SparkSession, parent: str, prefix: str) -> dict[int, str]:
    """Complete folders ``<prefix><number>[-<token>]`` under ``parent``, by number.

    When several attempts of one number completed, the first by name is used.
    """
    found: dict[int, str] = {}
    for number, path in _numbered(spark, parent, prefix):
        if number not in found and is_finished(spark, path):
            found[number] = path
    return found


def complete_folder(spark: SparkSession, parent: str, prefix: str, number: int) -> str | None:
    """The complete folder of one number; no other folder is opened."""
    return next((path for n, path in _numbered(spark, parent, prefix) if n == number and is_finished(spark, path)), None)


def newest_folder(spark: SparkSession, parent: str, prefix: str, below: int | None = None) -> tuple[int, str] | None:
    """(number, path) of the complete folder of the greatest number, under ``below`` if given.

    Folders are tried from the newest on, so how many are opened does not grow
    with how many there are.
    """
    tried = sorted(_numbered(spark, parent, prefix), key=lambda entry: (-entry[0], entry[1]))
    return next((entry for entry in tried if (below is None or entry[0] < below) and is_finished(spark, entry[1])), None)


def write_once(df: DataFrame, parent: str, prefix: str, number: int, fmt: str = "parquet",
               partition_by: list[str] | None = None) -> str:
    """Write ``df`` into a new folder ``<prefix><number>-<token>`` under ``parent``.

    The folder is new for every attempt, so nothing is ever overwritten or
    deleted; an attempt that dies leaves a folder without ``_SUCCESS`` that
    readers skip.
    """
    path = f"{parent.rstrip('/')}/{prefix}{number:020d}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).option("timestampNTZFormat", NTZ_FORMAT).csv(path)
    else:
        writer.parquet(path)
    return path


def version_path(root: str, version: int) -> str:
    """The plain folder name of a version (attempts add a ``-<token>`` suffix)."""
    return f"{root.rstrip('/')}/{_PREFIX}{version:020d}"


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write finished, ascending."""
    return sorted(complete_folders(spark, root, _PREFIX))


def latest_version(spark: SparkSession, root: str) -> int | None:
    newest = newest_folder(spark, root, _PREFIX)
    return None if newest is None else newest[0]


def is_complete(spark: SparkSession, root: str, version: int) -> bool:
    return complete_folder(spark, root, _PREFIX, version) is not None


def write_version(df: DataFrame, root: str, version: int, fmt: str = "csv") -> str:
    """Write ``df`` as a new attempt of version ``version`` of the table at ``root``."""
    return write_once(df, root, _PREFIX, version, fmt)


def publish(df: DataFrame, root: str, version: int, fmt: str = "csv",
            max_attempts: int = 5) -> bool:
    """Publish ``df`` as a new version; True once it is readable.

    A version that is already complete is left alone, so replaying a run
    changes nothing.  A failed attempt is retried in a fresh folder, up to
    ``max_attempts`` tries in total; after that the failure is reported and the
    previous version stays live.
    """
    spark = df.sparkSession
    if is_complete(spark, root, version):
        return True
    for attempt in range(1, max_attempts + 1):
        try:
            write_version(df, root, version, fmt)
            return True
        except Exception as exc:  # reported below; the old version stays live
            log.warning("publish attempt %d/%d of version %d under %s failed: %s",
                        attempt, max_attempts, version, root, exc)
    log.error("publishing version %d under %s failed; the previous version stays live",
              version, root)
    return False


def read_latest(spark: SparkSession, root: str, schema, fmt: str = "csv") -> DataFrame:
    """The newest complete version, or an empty frame when none exists."""
    newest = newest_folder(spark, root, _PREFIX)
    if newest is None:
        return spark.createDataFrame([], schema)
    path = newest[1]
    if fmt == "csv":
        return (spark.read.schema(schema).options(**CSV_READ_OPTIONS)
                .option("timestampNTZFormat", NTZ_FORMAT).csv(path))
    return spark.read.schema(schema).parquet(path)


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete published arrival snapshot.

    Labels are read as doubles and cast, so files that wrote them as ``12.0``
    read like those that wrote ``12``.
    """
    as_double = T.StructType([
        T.StructField(f.name, T.DoubleType())
        if f.name == "clusterAgglomerative" else f for f in schemas.SNAPSHOT.fields])
    rows = read_latest(spark, root, as_double)
    return rows.withColumn("clusterAgglomerative", F.col("clusterAgglomerative").cast("long"))


def read_clustered_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete clustered stop table."""
    return read_latest(spark, root, schemas.CLUSTERED_STOPS, fmt="parquet")


_BATCH_PREFIX = "batch="


def land_once(df: DataFrame, parent: str, batch_id: int,
              partition_by: list[str] | None = None) -> str:
    """Keep one micro-batch's rows under ``parent``, once per batch id, and return their folder.

    A replayed batch whose rows are already complete is skipped, so replays
    neither duplicate nor delete anything.
    """
    return (complete_folder(df.sparkSession, parent, _BATCH_PREFIX, batch_id)
            or write_once(df, parent, _BATCH_PREFIX, batch_id, partition_by=partition_by))


def read_landed(spark: SparkSession, parent: str, schema, subpath: str | None = None) -> DataFrame:
    """Rows of every complete landed batch under ``parent`` (optionally one subfolder of each)."""
    folders = complete_folders(spark, parent, _BATCH_PREFIX)
    paths = [f if subpath is None else f"{f}/{subpath}" for _, f in sorted(folders.items())]
    if subpath is not None:
        paths = [p for p in paths if _fs(spark, p)[0].exists(_fs(spark, p)[1])]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_landed_batches(spark: SparkSession, parent: str, schema, batch_ids: list[int]) -> DataFrame:
    """Rows of the given landed batches; no other batch is opened."""
    wanted, found = set(batch_ids), {}
    for number, path in _numbered(spark, parent, _BATCH_PREFIX) if wanted else []:
        if number in wanted and number not in found and is_finished(spark, path):
            found[number] = path
    if found.keys() != wanted:
        raise FileNotFoundError(f"{parent} lacks the batches {sorted(wanted - found.keys())}")
    return spark.read.schema(schema).parquet(*found.values()) if found else spark.createDataFrame([], schema)


def newest_landed_batch(spark: SparkSession, parent: str) -> int:
    """The number of the newest complete batch under ``parent``; -1 without any."""
    newest = newest_folder(spark, parent, _BATCH_PREFIX)
    return -1 if newest is None else newest[0]


def read_newest_landed(spark: SparkSession, parent: str, schema, below: int) -> DataFrame:
    """Rows of the newest complete batch under ``parent`` whose number is less than ``below``."""
    newest = newest_folder(spark, parent, _BATCH_PREFIX, below)
    return spark.createDataFrame([], schema) if newest is None else spark.read.schema(schema).parquet(newest[1])


def newest_number(spark: SparkSession, parent: str) -> int:
    """The greatest batch number under ``parent``, complete or not; -1 without any."""
    return max((number for number, _ in _numbered(spark, parent, _BATCH_PREFIX)), default=-1)
