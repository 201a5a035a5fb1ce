"""Streaming logger of job completion messages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from busdensity import schemas
from busdensity.functions.text import decode_utf8
from busdensity.streaming.sources import read_parquet_stream, trigger_args

log = logging.getLogger(__name__)

# Prefix of every logged message line.
LOG_PREFIX = "Received message: "


def log_lines(messages: DataFrame) -> DataFrame:
    """message_id, publish_time and the log line; the line is null for bad UTF-8."""
    return messages.select("message_id", "publish_time",
                           F.concat(F.lit(LOG_PREFIX), decode_utf8("value")).alias("text"))


def start_message_log(spark: SparkSession, messages_path: str, sink_path: str,
                      checkpoint: str, trigger: str | None = "10 seconds",
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Decode every delivered message and append its log line to ``sink_path``.

    The file sink commits each micro-batch exactly once against the
    checkpoint, so a restart resumes without losing or repeating lines.
    """
    stream = read_parquet_stream(spark, messages_path, schemas.MESSAGES, max_files_per_trigger)
    return (log_lines(stream).writeStream.format("parquet")
            .option("path", sink_path).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(**trigger_args(trigger)).start())
