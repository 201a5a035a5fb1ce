"""Streaming inputs over landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    Landing folders are used as they are; a single landed file becomes a glob
    that matches exactly that file, since the source lists folders.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        stripped = path.rstrip("/")
        return f"{stripped[:-1]}[{stripped[-1]}]"
    return path


def read_parquet_stream(spark: SparkSession, path: str, schema,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def trigger_args(trigger: str | None) -> dict:
    """``DataStreamWriter.trigger`` arguments: None drains what has landed, else an interval."""
    if trigger is None:
        return {"availableNow": True}
    return {"processingTime": trigger}
