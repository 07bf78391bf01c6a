"""Relational database connector: parallel range reads for backup, appends with duplicate detection.

Reads split the id range into ``partitions`` strides that run as parallel
tasks, so a large table is not pulled through one connection. Appends go
through Spark's JDBC writer; a primary-key violation (found
anywhere in the error chain) is reported as :class:`AlreadyLoaded`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# How databases report a unique or primary-key violation: its SQLSTATE or its wording.
UNIQUE_VIOLATION = ("23505", "duplicate key value")


class AlreadyLoaded(RuntimeError):
    """Some rows carry keys that the database table already holds."""


def _chain_mentions(exc: BaseException, texts: tuple[str, ...]) -> bool:
    seen = set()
    while exc is not None and id(exc) not in seen:
        seen.add(id(exc))
        if any(text in str(exc) for text in texts):
            return True
        exc = exc.__cause__ or exc.__context__
    return False


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append rows to a database table; duplicate keys raise :class:`AlreadyLoaded`."""
    try:
        df.write.jdbc(url, table, mode="append", properties=properties)
    except Exception as exc:
        if _chain_mentions(exc, UNIQUE_VIOLATION):
            raise AlreadyLoaded(f"{table}: some keys are already loaded") from exc
        raise


def id_bounds(spark: SparkSession, url: str, table: str, properties: dict[str, str], column: str = "id") -> tuple[int, int] | None:
    """Smallest and largest key, fetched with one aggregate query pushed to the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    column: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """Read a whole table in parallel id ranges (one task per range)."""
    bounds = id_bounds(spark, url, table, properties, column)
    if bounds is None:
        return spark.read.jdbc(url, table, properties=properties)
    n = partitions or spark.sparkContext.defaultParallelism
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=bounds[0],
        upperBound=bounds[1] + 1,
        numPartitions=max(1, n),
        properties=properties,
    )

