"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by the hash of their text and then by id, so equal texts
lie side by side. To cut this order into equal parts, boundaries are guessed,
the exact bytes below every guess are counted across all partitions, and the
guesses close in until each meets its share or no document lies between two of
them. Only then are whole documents moved, once.

Defined cases: a NULL text has no bytes beyond the fixed cost of its row; rows
equal in text and id stay together; an empty table gives no rows.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.llm.checkpoints import checkpointed

ROW_BYTES = 8
_PROBES = 48


@dataclass
class KeySpace:
    """Keys (hash, id) as whole numbers, without the gaps that no id uses."""

    first_id: int
    ids: int

    def number(self, key: tuple[int, int]) -> int:
        return key[0] * self.ids + key[1] - self.first_id

    def key(self, number: int) -> tuple[int, int]:
        return number // self.ids, number % self.ids + self.first_id


def _below(keys: DataFrame, probes: list[tuple[int, int]]) -> dict[tuple[int, int], tuple[int, int]]:
    """The exact bytes and rows with a key below each probe."""
    hashes = np.array([p[0] for p in probes], np.int64)
    ids = [p[1] for p in probes]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size, rows = np.zeros(len(probes), np.int64), np.zeros(len(probes), np.int64)
        for batch in batches:
            batch = batch.sort_values(["hash", "id"])
            have, own = batch["hash"].to_numpy(), batch["id"].to_numpy()
            total = np.concatenate(([0], np.cumsum(batch["size"].to_numpy())))
            at, end = np.searchsorted(have, hashes, "left"), np.searchsorted(have, hashes, "right")
            for i in np.flatnonzero(end > at):
                at[i] += np.searchsorted(own[at[i] : end[i]], ids[i], "left")
            size += total[at]
            rows += at
        yield pd.DataFrame({"probe": np.arange(len(probes)), "size": size, "rows": rows})

    counted = keys.mapInPandas(count, "probe long, size long, rows long").groupBy("probe").agg(F.sum("size"), F.sum("rows"))
    return {probes[p]: (size, rows) for p, size, rows in counted.collect()}


def find_splitters(keys: DataFrame, parts: int, tolerance: float) -> tuple[list[tuple[int, int]], list[int]]:
    """Keys that start parts 1, 2, ... of nearly equal bytes, and the rows before each part.

    A boundary is final once its bytes are within ``tolerance`` of a part's
    share, or once a single key is left to choose on which side it goes.
    """
    total, rows, first, last, low_hash, high_hash = keys.agg(
        F.sum("size"), F.count("*"), F.min("id"), F.max("id"), F.min("hash"), F.max("hash")
    ).first()
    if not rows:
        return [], [0]
    space = KeySpace(first, last - first + 1)
    start = (space.number((low_hash, first)), 0, 0)
    end = (space.number((high_hash, last)) + 1, total, rows)
    share = total / parts
    ranges = {j: (start, end) for j in range(1, parts)}
    final: dict[int, tuple[int, int, int]] = {}
    while ranges:
        guesses = {low[0] + (high[0] - low[0]) * i // (_PROBES + 1) for low, high in ranges.values() for i in range(1, _PROBES + 1)}
        counted = _below(keys, sorted(map(space.key, guesses)))
        known = sorted({(space.number(k), *v) for k, v in counted.items()} | {b for r in ranges.values() for b in r})
        for j, (low, high) in list(ranges.items()):
            target = share * j
            near = [b for b in known if low[0] <= b[0] <= high[0]]
            low = max(b for b in near if b[1] <= target)
            high = min((b for b in near if b[1] >= target), default=high)
            best = min(low, high, key=lambda b: abs(b[1] - target))
            if abs(best[1] - target) <= tolerance * share or high[2] - low[2] <= 1 or high[0] - low[0] <= 1:
                final[j] = best
                del ranges[j]
            else:
                ranges[j] = low, high
    chosen = [final[j] for j in range(1, parts)]
    return [space.key(b[0]) for b in chosen], [0, *(b[2] for b in chosen)]


def part_of(splitters: list[tuple[int, int]], key_hash: Column, key_id: Column) -> Column:
    """The part in which a key lies."""
    hashes = np.array([s[0] for s in splitters], np.int64)

    def part(have: pd.Series, own: pd.Series) -> pd.Series:
        have, own = have.to_numpy(), own.to_numpy()
        found = np.searchsorted(hashes, have, "left")
        for i in np.flatnonzero(np.isin(have, hashes)):
            found[i] = bisect_right(splitters, (int(have[i]), int(own[i])))
        return pd.Series(found, dtype="int32")

    return F.pandas_udf(part, "int")(key_hash, key_id)


def shard(docs: DataFrame, shards: int, tolerance: float = 0.001, part_bytes: int = 256 << 20) -> DataFrame:
    """Each row as a struct ``row`` with its ``size``, its ``shard`` and its ``slot`` there, from 0 without gaps.

    A shard larger than ``part_bytes`` is sorted in several parts, so no task
    holds more than that.
    """
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long")
    keyed = docs.select(F.struct("*").alias("row"), size.alias("size"), F.xxhash64("text").alias("hash"), F.coalesce("doc_id", F.lit(-1)).cast("long").alias("id"))
    keys = checkpointed(keyed.select("hash", "id", "size"))
    total = keys.agg(F.sum("size")).first()[0] or 0
    pieces = max(1, -(-total // (shards * part_bytes)))
    splitters, before = find_splitters(keys, shards * pieces, tolerance)
    offsets = [n - before[i - i % pieces] for i, n in enumerate(before)]
    placed = keyed.withColumn("part", part_of(splitters, F.col("hash"), F.col("id")))
    nth = F.row_number().over(Window.partitionBy("part").orderBy("hash", "id")) - 1
    offset = F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<long>")[F.col("part")]
    return placed.select("row", "size", F.floor(F.col("part") / pieces).cast("int").alias("shard"), (nth + offset).cast("long").alias("slot"))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """All documents in shards of nearly equal bytes, each text as its checksum after the move."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return shard(docs, shards).select(
        "row.doc_id",
        "size",
        F.crc32(F.coalesce("row.text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
