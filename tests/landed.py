"""Builds small landed-table folders for tests.

Every row these helpers write is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc

ARRIVAL_COLUMNS = ["poll_id", "id", "vehicleId", "naptanId", "stationName", "lineId",
                   "platformName", "direction", "destinationName", "timestamp",
                   "timeToStation", "expectedArrival"]

_TYPES = {
    "arrivals": pa.schema([("poll_id", pa.int64()), ("id", pa.string()), ("vehicleId", pa.string()),
                           ("naptanId", pa.string()), ("stationName", pa.string()),
                           ("lineId", pa.string()), ("platformName", pa.string()),
                           ("direction", pa.string()), ("destinationName", pa.string()),
                           ("timestamp", pa.string()), ("timeToStation", pa.int64()),
                           ("expectedArrival", pa.string())]),
    "polls": pa.schema([("poll_id", pa.int64()), ("collector", pa.string()),
                        ("requested_at", pa.timestamp("us", tz="UTC")),
                        ("landed_at", pa.timestamp("us", tz="UTC")), ("status", pa.int32()),
                        ("error", pa.string())]),
    "stop_catalogue": pa.schema([("naptanId", pa.string()), ("commonName", pa.string()),
                                 ("latitude", pa.float64()), ("longitud", pa.float64()),
                                 ("year", pa.string()), ("month", pa.string()), ("day", pa.string()),
                                 ("hour", pa.string()), ("minute", pa.string())]),
    "clustered_stops": pa.schema([("naptanId", pa.string()), ("commonName", pa.string()),
                                  ("latitude", pa.float64()), ("longitude", pa.float64()),
                                  ("clusterAgglomerative", pa.int64())]),
    "stop_responses": pa.schema([("lookup_id", pa.int64()), ("naptanId", pa.string()),
                                 ("fetched_at", pa.timestamp("us", tz="UTC")), ("status", pa.int32()),
                                 ("body", pa.string())]),
    "messages": pa.schema([("message_id", pa.string()), ("publish_time", pa.timestamp("us", tz="UTC")),
                           ("topic", pa.string()), ("value", pa.binary())]),
}


def write_table(folder: str, name: str, rows: list[dict]) -> str:
    os.makedirs(folder, exist_ok=True)
    schema = _TYPES[name]
    table = pa.Table.from_pylist(rows, schema=schema)
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(table, path)
    return path


def write_parts(folder: str, name: str, frame: pd.DataFrame, parts: int, start: int = 0) -> list[str]:
    """Write ``frame`` as ``parts`` files in landing order under ``folder/name/``."""
    out = os.path.join(folder, name)
    os.makedirs(out, exist_ok=True)
    paths = []
    size = -(-len(frame) // parts) if len(frame) else 0
    for i in range(parts):
        chunk = frame.iloc[i * size:(i + 1) * size]
        path = os.path.join(out, f"part-{start + i:05d}.parquet")
        pq.write_table(pa.Table.from_pandas(chunk, schema=_TYPES[name], preserve_index=False), path)
        paths.append(path)
    return paths


def arrival(poll_id, vehicle, stop, seconds, **extra) -> dict:
    row = {c: None for c in ARRIVAL_COLUMNS}
    row.update(poll_id=poll_id, id=f"{poll_id}-{vehicle}-{stop}-{seconds}",
               vehicleId=vehicle, naptanId=stop, stationName=extra.get("stationName", "Stop"),
               lineId=extra.get("lineId", "25"), timestamp=extra.get("timestamp", "2025-07-12T12:57:00.0000000Z"),
               timeToStation=seconds, expectedArrival="2025-07-12T13:00:00Z", direction="inbound")
    return row


def poll(poll_id, requested_at: dt.datetime, status=200) -> dict:
    return {"poll_id": poll_id, "collector": "c0", "requested_at": requested_at,
            "landed_at": requested_at + dt.timedelta(seconds=2), "status": status,
            "error": None if status == 200 else "failed"}


def catalogue_row(stop, name, lat, lon, at=dt.datetime(2025, 9, 8, 1, 24)) -> dict:
    return {"naptanId": stop, "commonName": name, "latitude": lat, "longitud": lon,
            "year": f"{at.year}", "month": f"{at.month:02d}", "day": f"{at.day:02d}",
            "hour": f"{at.hour:02d}", "minute": f"{at.minute:02d}"}
