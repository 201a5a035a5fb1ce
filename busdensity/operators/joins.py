"""Join helpers for a large fact table and a dimension of checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped to every task.  Stop tables hold
# tens of thousands of rows per city; resolved stop rows are about 50 bytes,
# so this bound keeps a broadcast near 50 MB.
MAX_BROADCAST_ROWS = 1_000_000


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner",
                   max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``fact`` to ``dim``, broadcasting ``dim`` only when it is proven small.

    The dimension's rows are counted first.  Under the bound it is broadcast,
    so a stop holding a large share of the fact rows costs nothing extra.
    Above it the join is left to a sort-merge plan, where adaptive execution
    splits skewed partitions of the fact side.
    """
    if dim.count() <= max_broadcast_rows:
        dim = F.broadcast(dim)
    return fact.join(dim, on, how)
