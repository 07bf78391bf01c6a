"""Parquet tables that change together: one record makes the writes to all of them visible.

A commit writes each table's new rows to a folder of their own and then adds a
record that lists the folders of every table. Each folder carries the ``tag`` of
the work that wrote it; committing under a tag again replaces that work's rows,
so work may be repeated after a stop. Row counts and largest ids are recorded
with the folder, so neither needs a scan later.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.sources.records import Records


class Store:
    """Tables with fixed schemas under one root folder."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType]):
        self.spark, self.root, self.schemas = spark, root.rstrip("/"), schemas
        self.records = Records(spark, f"{self.root}/_commits")

    def state(self) -> dict:
        """The current record: the ``tables`` with their parts, and the ``facts`` stored with them."""
        return self.records.newest()[1] or {"tables": {}, "facts": {}}

    def parts(self, table: str, without: str | None = None) -> list[dict]:
        """The folders that make up a table, but for those written under the tag ``without``."""
        return [part for part in self.state()["tables"].get(table, []) if part["tag"] != without]

    def read(self, table: str, without: str | None = None) -> DataFrame:
        """The rows of a table as of now; later commits do not change the result."""
        return self.read_parts(table, self.parts(table, without))

    def read_parts(self, table: str, parts: list[dict]) -> DataFrame:
        schema = self.schemas[table]
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{part['folder']}" for part in parts])

    def last_id(self, table: str, without: str | None = None) -> int | None:
        """The largest id of a table, from the records."""
        return max((part["last_id"] for part in self.parts(table, without) if part["last_id"] is not None), default=None)

    def fact(self, name: str, default=None):
        return self.state()["facts"].get(name, default)

    def stage(self, table: str, rows: DataFrame, tag: str) -> dict:
        """Write rows to a new folder that no record names yet."""
        fields = self.schemas[table].fields
        folder = f"{table}/{uuid.uuid4().hex}"
        top = F.max("id" if "id" in self.schemas[table].fieldNames() else F.lit(None)).cast("bigint")
        seen = Observation()
        typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
        typed.observe(seen, F.count(F.lit(1)).alias("rows"), top.alias("last_id")).write.parquet(f"{self.root}/{folder}")
        return {"folder": folder, "tag": tag, "rows": seen.get["rows"], "last_id": seen.get["last_id"]}

    def publish(self, staged: dict[str, dict], replace: Collection[str] = (), **facts) -> None:
        """Make staged folders part of their tables at once, in place of those with the same tag.

        Tables named in ``replace`` hold nothing but the new rows afterwards.
        ``facts`` are stored with the record.
        """
        number, state = self.records.newest()
        state = state or {"tables": {}, "facts": {}}
        tables = dict(state["tables"])
        for table, part in staged.items():
            kept = [] if table in replace else [old for old in tables.get(table, []) if old["tag"] != part["tag"]]
            tables[table] = kept + [part]
        self.records.add({"tables": tables, "facts": state["facts"] | facts}, number)

    def commit(self, rows: dict[str, DataFrame], tag: str, replace: Collection[str] = (), **facts) -> None:
        """Stage the rows of several tables and publish them together."""
        self.publish({table: self.stage(table, new, tag) for table, new in rows.items()}, replace, **facts)
