"""Row identity, measured joins and group streams shared by the text operators."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from busdensity.operators.ranking import number_rows
from busdensity.session import checkpoint_root, freeing_shuffles, new_run_folder

#: Largest table, in bytes of its values, that a join ships to every task.
MAX_BROADCAST_BYTES = 48 << 20


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back."""
    folder = new_run_folder(df.sparkSession, purpose)
    with freeing_shuffles(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def attach(rows: DataFrame, marks: DataFrame, on: str, how: str = "inner", most: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Join ``marks`` (one row per key) to ``rows``; ``marks`` should be a saved table.

    Its values are measured first.  Up to ``most`` bytes the marks go
    to every task and the rows stay where they are; beyond that both sides are
    shuffled by the key.
    """
    def bytes_of(column: str, kind: str):
        if kind in ("binary", "string"):
            return F.coalesce(F.length(column), F.lit(0)) + 16
        return F.lit(16) + (4 * F.size(column) if kind == "array<int>" else 0)

    width = sum((bytes_of(c, kind) for c, kind in marks.dtypes), F.lit(0))
    size = marks.agg(F.sum(width)).first()[0] or 0
    return rows.join(F.broadcast(marks) if size <= most else marks, on, how)


def identified(docs: DataFrame, *keep: str) -> DataFrame:
    """(doc, doc_id, text) and the columns ``keep``: ``doc`` is unique and orders rows as ``doc_id`` does.

    Where ids are unique and filled, which is checked, ``doc`` is ``doc_id``.
    Otherwise rows are numbered by id, then text, nulls last, so a repeated
    row is a later document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *keep)
    if not docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").limit(1).count():
        return docs.select(F.col("doc_id").alias("doc"), "doc_id", "text", *keep)
    checkpoint_root(docs.sparkSession)
    order = [F.col("doc_id").asc_nulls_last(), F.col("text").asc_nulls_last()]
    return saved(number_rows(docs, order, "doc"), "identified").select("doc", "doc_id", "text", *keep)


def repeated(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose key occurs more than once."""
    times = F.count(F.lit(1)).over(Window.partitionBy(key))
    return rows.withColumn("_times", times).where("_times > 1").drop("_times")


def pieces(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The batches of a partition sorted by ``key``, cut where it changes."""
    for batch in batches:
        if batch.num_rows:
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for a, b in itertools.pairwise(cuts):
                yield batch.slice(a, b - a)


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Consecutive rows of equal ``key`` from a partition sorted by it, a table each."""
    for _, parts in itertools.groupby(pieces(batches, key), lambda rows: rows.column(key)[0].as_py()):
        yield pa.Table.from_batches(list(parts))


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """The Arrow form of a schema; DDL needs a session, so tasks get it made."""
    return to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)


def with_fields(schema: str, docs: DataFrame, keep: tuple[str, ...]) -> StructType:
    """A schema in DDL, followed by the columns ``keep`` of ``docs``."""
    return StructType([*StructType.fromDDL(schema), *docs.select(*keep).schema])


def by_batch(step: Callable[[pa.RecordBatch], Iterator[dict]], schema: str | StructType) -> tuple[Callable, str | StructType]:
    """Arguments of ``mapInArrow`` for a step that turns a batch into column dictionaries."""
    fields = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in step(batch):
                yield pa.RecordBatch.from_arrays(
                    [x if isinstance(x := columns[f.name], pa.Array) else pa.array(x, f.type) for f in fields], schema=fields)

    return run, schema
