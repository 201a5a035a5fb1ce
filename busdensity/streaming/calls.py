"""Continuous log of the buses that reached each stop, from the raw feed.

Every micro-batch of landed answers is boiled down to parts of visits, which can be
put together in any order.  A late file therefore corrects the calls that it touches,
even where it joins two visits, and nothing ever has to be held back or dropped as
too late.  No state is kept in executors.

Parts are merged as the stream goes on: every tenth batch also takes in the nine
before it, every hundredth the ninety-nine before it, and so on.  So the log is read
from at most nine folders for each digit of the number of batches, and each part is
written again once for each digit.  A batch that is replayed finds its folder complete
and is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from busdensity import schemas
from busdensity.operators import service
from busdensity.sources import published
from busdensity.sources.tables import parse_feed_payloads
from busdensity.streaming.sources import read_parquet_stream, trigger_args

#: Batches whose parts are merged into one folder, and folders of that kind into the next.
FAN_IN = 10

VISITS = """vehicleId string, naptanId string, first_moment timestamp, last_moment timestamp, first_seen timestamp,
            last struct<age: long, seconds: long, unnamed: boolean, lineId: string>, polls array<long>"""


def covering(batches: int) -> list[int]:
    """Numbers of the batches whose folders hold the first ``batches`` batches between them, newest first."""
    found = []
    while batches > 0:
        found.append(batches - 1)
        span = 1
        while batches % (span * FAN_IN) == 0:
            span *= FAN_IN
        batches -= span
    return found


def _merged_into(batch_id: int) -> list[int]:
    """Earlier batches whose parts the folder of this one takes in."""
    after = set(covering(batch_id + 1)[1:])
    return [b for b in covering(batch_id) if b not in after]


def call_batch_handler(root: str):
    """The ``foreachBatch`` function: lands the parts of visits that the batch's answers tell of."""
    def handle(payloads: DataFrame, batch_id: int) -> None:
        parts = service.partial_visits(service.bus_predictions(parse_feed_payloads(payloads)))
        earlier = _merged_into(batch_id)
        if earlier:
            parts = service.merge_visits(parts.unionByName(published.read_landed_batches(payloads.sparkSession, f"{root}/visits", VISITS, earlier)))
        published.land_once(parts, f"{root}/visits", batch_id)

    return handle


def start_call_stream(spark: SparkSession, payloads_path: str, root: str, trigger: str | None = "25 seconds",
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the log under ``root`` up to date with the answers that land; a restart goes on from its checkpoint."""
    payloads = read_parquet_stream(spark, payloads_path, schemas.FEED_PAYLOADS, max_files_per_trigger)
    return (payloads.writeStream.foreachBatch(call_batch_handler(root)).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(**trigger_args(trigger)).start())


def read_calls(spark: SparkSession, root: str) -> DataFrame:
    """Every call known so far: vehicleId, naptanId, lineId, arrived_at, first_seen and polls."""
    batches = covering(published.newest_landed_batch(spark, f"{root}/visits") + 1)
    return service.bus_calls(service.merge_visits(published.read_landed_batches(spark, f"{root}/visits", VISITS, batches)))
