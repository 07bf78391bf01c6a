"""Join helpers that keep broadcasts behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension-like side may hold and still be shipped to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def sized_broadcast(side: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``side`` only when it has at most ``limit`` rows.

    The count runs on the small side only. Beyond the limit the side is
    returned as it is and Spark plans a shuffle join (AQE may still switch
    it to a broadcast at run time when the shuffled side turns out small).
    """
    if side.limit(limit + 1).count() <= limit:
        return F.broadcast(side)
    return side
