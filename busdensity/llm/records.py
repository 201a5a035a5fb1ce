"""Token sequences as files of length-delimited binary records, with a separate index.

A record is its length (8 bytes), a masked checksum of these (4), the payload and
a masked checksum of it (4), all little-endian.  The payload is a document's id,
a byte that tells whether it has one, the width of its token ids in bytes and the
ids: of 2 bytes each where all fit, else of 4.  Masked
checksums are turned and shifted, so that a checksum of data that hold checksums
stays sound.  The index has a row for every record, with its file and place, so
records can be read in any order and in any number of tasks.

Files are written by tasks under new names, and only those that the index names
count: what a lost executor leaves behind is never read.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from busdensity.llm.tables import arrow_schema
from busdensity.llm.tokens import Encoder

HEADER, FOOTER, KEY = struct.Struct("<QI"), struct.Struct("<I"), struct.Struct("<q?B")
INDEX = "file string, part long, record long, offset long, size long, doc_id long, ids_before long, n_tokens long"
#: Bytes between two wanted records of a file that are read along instead of asked for apart, and most read at once.
GAP, READ = 1 << 16, 16 << 20


def masked(data: bytes) -> int:
    """CRC-32, turned right by 15 bits, plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join([length, FOOTER.pack(masked(length)), payload, FOOTER.pack(masked(payload))])


def unframed(data: memoryview, at: int) -> memoryview:
    """The payload of the record at ``at``; raises ValueError if it is damaged."""
    if len(data) < at + HEADER.size:
        raise ValueError("the record's header is cut short")
    length, check = HEADER.unpack_from(data, at)
    if masked(data[at:at + 8]) != check:
        raise ValueError("the record's length is damaged")
    payload = data[at + HEADER.size:at + HEADER.size + length]
    if len(payload) < length or masked(payload) != FOOTER.unpack_from(data, at + HEADER.size + length)[0]:
        raise ValueError("the record's content is damaged")
    return payload


def sequence_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    return framed(KEY.pack(doc_id or 0, doc_id is not None, width) + ids.astype(f"<u{width}").tobytes())


def sequence_of(data: memoryview, at: int) -> tuple[int | None, np.ndarray]:
    """(doc_id, ids) of the record at ``at``."""
    payload = unframed(data, at)
    doc_id, known, width = KEY.unpack_from(payload)
    return doc_id if known else None, np.frombuffer(payload, f"<u{width}", offset=KEY.size).astype("<u4")


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path in it."""
    path = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def write_records(docs: DataFrame, vocabulary: str, folder: str, end: int = 2) -> DataFrame:
    """Encode every text, add the id ``end`` and write all of them in ascending doc_id order; returns the index.

    ``folder`` is a new folder that all executors reach.  Its ``index`` table has
    a row for each record: file, part and record number, which give the order,
    offset and size in bytes, doc_id, ids_before (of the same file) and n_tokens.

    Null and empty texts are the end id alone.  Every row is a record, repeated
    rows and ids included, those with equal ids in the order of their texts; null
    ids come first.  Other columns are ignored.  Without rows there are no files.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    fields = arrow_schema(INDEX)
    closing = np.array([end], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, offset, record, before = None, None, 0, 0, 0
        for batch in filter(len, batches):
            if out is None:
                encoder = Encoder(shared.value)
                store, path = opened(f"{folder}/records")
                store.create_dir(path, recursive=True)
                name = f"{uuid.uuid4().hex}.records"
                out = store.open_output_stream(f"{path}/{name}")
            rows = []
            for part, doc, text in zip(*(batch.column(c) for c in ("part", "doc_id", "text")), strict=True):
                ids = np.frombuffer(encoder.encode(text.as_py() or "") + closing, "<u4")
                doc = doc.as_py()
                data = sequence_record(doc, ids)
                out.write(data)
                rows.append((name, part.as_py(), record, offset, len(data), doc, before, len(ids)))
                offset, record, before = offset + len(data), record + 1, before + len(ids)
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), fields, strict=True)], schema=fields)
        if out is not None:
            out.close()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange(parts, "doc_id").withColumn("part", F.spark_partition_id().cast("long"))
               .sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index with ``start``: the ids of all records before it in the order they were written."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    # one row for each file
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("part", F.coalesce(before, F.lit(0)).alias("earlier"))
    return index.join(F.broadcast(starts), "part").select(
        "file", "part", "record", "offset", "size", "doc_id", (F.col("earlier") + F.col("ids_before")).alias("start"))


def runs(offsets: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of records, in the order of their offsets, that are read at once."""
    first = 0
    for k in range(1, len(offsets) + 1):
        if k == len(offsets) or offsets[k] > offsets[k - 1] + sizes[k - 1] + GAP or offsets[k] + sizes[k] - offsets[first] > READ:
            yield first, k
            first = k


def read_records(index: DataFrame, folder: str, measure: Callable[[np.ndarray], int] | None = None) -> DataFrame:
    """Read the records that ``index`` names, in its order: doc_id, start, n_tokens and ids.

    ``index`` may be any part of the index in any order, such as a shuffled one.
    With ``measure`` its value for each record's ids is returned in the place of
    ``ids``.  A damaged record raises an error.
    """
    schema = f"doc_id long, start long, n_tokens long, ids {'long' if measure else 'array<int>'}"
    fields = arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = opened(f"{folder}/records")
        for batch in filter(len, batches):
            names, starts = np.array(batch.column("file").to_pylist()), batch.column("start").to_pylist()
            offsets, sizes = (batch.column(c).to_numpy() for c in ("offset", "size"))
            rows = [None] * len(names)
            for name in np.unique(names):
                own = np.flatnonzero(names == name)
                own = own[np.argsort(offsets[own], kind="stable")]
                with store.open_input_file(f"{path}/{name}") as file:
                    for a, b in runs(offsets[own], sizes[own]):
                        first = int(offsets[own[a]])
                        data = memoryview(file.read_at(int(offsets[own[b - 1]] + sizes[own[b - 1]]) - first, first))
                        for k in own[a:b]:
                            doc, ids = sequence_of(data, int(offsets[k]) - first)
                            rows[k] = doc, starts[k], len(ids), measure(ids) if measure else ids.astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), fields, strict=True)], schema=fields)

    return index.select("file", "offset", "size", "start").mapInArrow(read, schema)
