"""Near-duplicate documents by fingerprints that differ in few bits, found by covering masks.

The fingerprint of a text has one bit for each bit of its shingles' hashes: the
value that most of them have. Every mask keeps some bits of a fingerprint and
hides the others. The masks are built so that any few differing bits are all
hidden by at least one of them: every bit has a number of radius + 1 binary
digits other than zero, every mask has such a number too, and a mask keeps the
bits whose number has an odd count of digits in common with its own. Any
``radius`` numbers leave one mask that is even with all of them. So each pair of
fingerprints within the radius has equal keys in some table; none is missed.

Equal fingerprints are one node. A key that a few of them share compares all of
them. A key shared by many, as with the versions of one long text, holds nodes
that differ in hidden bits only; there the same links follow from the points
around every node: two nodes are within the radius if one reaches a point by
half of the bits and the other by the rest. As only a fixed number of nodes lies
around a point, this grows with the nodes and not with their pairs.

Defined cases: texts without words, NULL among them, have the fingerprint zero
and are linked by it like any other; a text of fewer words than a shingle is one
shingle; repeated rows are nodes of the same component; a row without an id
takes part, but names no component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from staffline.llm.checkpoints import stored
from staffline.llm.near_duplicates import connected

BITS = 64
SHINGLE = 3
RADIUS = 3
SEED = 42
#: Keys of up to so many fingerprints compare all pairs; for more, visiting the points around each costs less.
FEW = 450

_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The bits that over half of the text's shingle hashes have set."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    hashes = map(xxh64_intdigest, joined, repeat(SEED))
    total, left = np.zeros(BITS, np.int64), len(words) - size + 1
    for start in range(0, left, _AT_ONCE):
        part = np.fromiter(hashes, np.dtype(">u8"), min(_AT_ONCE, left - start))
        total += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > left).tobytes(), "big")


def fingerprint_column(text: Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint of a text as a signed 64-bit number."""

    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return F.pandas_udf(fingerprints, "long")(F.coalesce(text, F.lit("")))


def signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def covering_masks(radius: int = RADIUS, bits: int = BITS) -> list[int]:
    """Masks of which at least one keeps none of any ``radius`` bits."""
    numbers = 2 ** (radius + 1) - 1
    return [
        sum(1 << bit for bit in range(bits) if ((bit % numbers + 1) & mask).bit_count() % 2)
        for mask in range(1, numbers + 1)
    ]


def patterns(hidden: int, most: int) -> Iterator[tuple[int, int]]:
    """Every choice of up to ``most`` hidden bits, with their number."""
    places = [1 << bit for bit in range(BITS) if hidden >> bit & 1]
    for size in range(most + 1):
        for chosen in combinations(places, size):
            yield size, sum(chosen)


def keyed(nodes: DataFrame, radius: int) -> DataFrame:
    """Every node (``fp``) with its key in each table, for keys that several nodes share; ``n`` counts them."""
    tables = F.array(*(F.struct(F.lit(i).alias("table"), F.col("fp").bitwiseAND(F.lit(signed(m))).alias("key")) for i, m in enumerate(covering_masks(radius))))
    rows = nodes.select("fp", F.explode(tables).alias("t")).select("fp", "t.*")
    several = rows.groupBy("table", "key").agg(F.count("*").alias("n")).filter("n > 1")
    return rows.join(several, ["table", "key"])


def compared(few: DataFrame, radius: int) -> DataFrame:
    """The links among the nodes of each key, by comparing all of them."""
    a, b = few.alias("a"), few.alias("b")
    near = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= radius
    same = (F.col("a.table") == F.col("b.table")) & (F.col("a.key") == F.col("b.key"))
    return a.join(b, same & (F.col("a.fp") < F.col("b.fp")) & near).select(F.col("a.fp").alias("src"), F.col("b.fp").alias("dst"))


def around_points(many: DataFrame, radius: int) -> DataFrame:
    """Links that connect the nodes of each key as all links within the radius would.

    Every node visits the points that differ from it in up to half of the
    radius, rounded up. A point with a visitor that is nearer than that, by the
    other half, links all its visitors to that one. No more nodes visit a point
    than there are patterns of hidden bits.
    """
    far = (radius + 1) // 2
    flips = [[(size <= radius - far, signed(flip)) for size, flip in patterns(~mask, far)] for mask in covering_masks(radius)]
    table = many.sparkSession.createDataFrame([(i, flip) for i, flip in enumerate(flips)], "table int, flips array<struct<near boolean, flip long>>")
    visits = many.select("table", "fp").join(F.broadcast(table), "table").select("table", "fp", F.explode("flips").alias("f"))
    points = visits.groupBy("table", F.col("fp").bitwiseXOR(F.col("f.flip")).alias("point")).agg(
        F.min(F.when(F.col("f.near"), F.col("fp"))).alias("src"), F.collect_list("fp").alias("all")
    )
    met = points.filter("src IS NOT NULL AND size(all) > 1").select("src", F.explode("all").alias("dst"))
    return met.filter("src != dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()


def linked_classes(nodes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """The ``label`` of the component of every ``node`` that has another fingerprint within the radius."""
    keys = stored(keyed(nodes, radius))
    links = compared(keys.filter(F.col("n") <= FEW), radius).unionByName(around_points(keys.filter(F.col("n") > FEW), radius))
    return stored(connected(stored(links.distinct())))


def with_components(docs: DataFrame, radius: int = RADIUS, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, fingerprint ``fp`` and ``component_id``, the smallest id that links lead to."""
    marked = stored(docs.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("fp")))
    nodes = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first")))
    classes = linked_classes(nodes.select("fp"), radius).withColumnRenamed("node", "fp")
    named = nodes.join(classes, "fp", "left").withColumn("label", F.coalesce("label", "fp"))
    ids = named.groupBy("label").agg(F.min("first").alias("component_id"))
    components = stored(named.join(ids, "label").select("fp", "component_id"))
    return marked.join(components, "fp").select("doc_id", "fp", "component_id")


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the component that it belongs to."""
    marked = with_components(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return marked.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
