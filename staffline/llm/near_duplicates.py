"""Near-duplicate documents by BagMinHash signatures, banding and exact multiset overlap.

A document is the multiset of its five-word shingles, and two documents are
alike by weighted Jaccard similarity. For every shingle a Poisson process over
its weight places points; each point falls on one of the signature's slots,
and a slot keeps its smallest point. Weights are cut at powers of two: a
process is drawn for each range of weights, and a point counts if it lies
below the shingle's weight, so heavy shingles cost little more than light
ones. Points are needed only up to a limit that falls with the total weight,
so long documents cost about one number per shingle.

Copies of a text are grouped first. Distinct texts that agree in a band of
slots meet there. Small meetings compare all their members. Large ones compare
every member with one drawn at random, which settles most versions of a text
with a comparison each. What is left of them is joined exactly: alike texts
share one of their rarest shingles, so texts of different classes meet again on
those alone, first with one text and then with all that are still in another
class. A passage common to all of them brings nobody together. Pairs whose
sizes, signatures, parities or places of shared shingles rule out a match are never made.

Defined cases: texts without words, NULL among them, are copies of each other
only if equal; a text of fewer than five words is one shingle; of rows with equal id
and text one is kept.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from staffline.llm.checkpoints import stored

SHINGLE = 5
SLOTS = 64
BAND = 4
#: Meetings of up to so many texts compare all pairs.
SMALL = 12
#: Multisets whose signatures are made together.
AT_ONCE = 500
#: Bits of a text's parities.
PARITIES = 512

_words = re.compile(r"\w+").findall
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text as sorted hashes, and how often each occurs."""
    words = _words(text.lower())
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    numbers = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = mix(total + numbers[i : i + len(total)] + _STEP)
    return np.unique(total, return_counts=True)


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], slots: int = SLOTS) -> np.ndarray:
    """BagMinHash signatures, a row for each multiset: for every slot the identity of its smallest point.

    They are made for a few multisets at a time, as the points take many times the room of the shingles.
    """
    return np.concatenate([np.zeros((0, slots), np.uint64), *(_signed(bags[i : i + AT_ONCE], slots) for i in range(0, len(bags), AT_ONCE))])


def _signed(bags: list[tuple[np.ndarray, np.ndarray]], slots: int) -> np.ndarray:
    names = np.zeros((len(bags), slots), np.uint64)
    left = np.array([i for i, (keys, _) in enumerate(bags) if len(keys)], np.int64)
    enough = slots * (np.log(slots) + 2)
    while len(left):
        keys = np.concatenate([bags[i][0] for i in left])
        weights = np.concatenate([bags[i][1] for i in left])
        bag = np.repeat(np.arange(len(left)), [len(bags[i][0]) for i in left])
        limit = enough / np.bincount(bag, weights)
        points = []
        low, high = 0, 1
        # Each range of weights [0, 1), [1, 2), [2, 4), ... has a process of its own.
        while len(keys):
            state, owner, owned = mix(keys + np.uint64(low * int(_STEP) % 2**64)), bag, weights
            at = np.zeros(len(keys))
            while len(at):
                state = mix(state + _STEP)
                at = at - np.log(_uniform(state)) / (high - low)
                alive = at < limit[owner]
                state, owner, owned, at = state[alive], owner[alive], owned[alive], at[alive]
                counts = low + _uniform(mix(state + _MIX[0])) * (high - low) < owned
                slot = (mix(state + _MIX[1]) % np.uint64(slots)).astype(np.int64)
                points.append((owner[counts] * slots + slot[counts], at[counts], state[counts]))
            low, high = high, 2 * high
            heavy = weights > low
            keys, bag, weights = keys[heavy], bag[heavy], weights[heavy]
        place, at, state = map(np.concatenate, zip(*points))
        order = np.lexsort((at, place))
        place, first = np.unique(place[order], return_index=True)
        full = np.bincount(place // slots, minlength=len(left)) == slots
        mine = full[place // slots]
        names[left[place[mine] // slots], place[mine] % slots] = state[order][first][mine]
        left = left[~full]
        enough *= 2
    return names


def each_occurrence(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A multiset as a plain set: one number for the first, second, ... occurrence of each shingle."""
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return mix(np.repeat(keys, counts) + nth.astype(np.uint64) * _STEP)


def parities(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bits that each tell whether an odd number of a multiset's members falls on them.

    Two multisets have at least as many members apart as bits.
    """
    places = (each_occurrence(keys, counts) % np.uint64(PARITIES)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=PARITIES) % 2 == 1).view(np.int64)


def signature_column(text: Column, slots: int = SLOTS, band: int = BAND) -> Column:
    """The hash of each ``band`` of the signature, none for a text without words, and a ``sketch`` of the text.

    The sketch holds four bits of every slot, the first ones of all slots in
    one number and so on, then the number of shingles and their parities.
    """

    def sign(texts: pd.Series) -> pd.DataFrame:
        bags = [shingles(t) for t in texts]
        signed = signatures(bags, slots)
        sketch = [np.packbits((signed >> np.uint64(bit) & np.uint64(1)).astype(bool), axis=1).view(np.int64)[:, 0] for bit in range(4)]
        signed = signed.reshape(len(texts), slots // band, band)
        key = np.arange(slots // band).astype(np.uint64)[None, :] * _STEP
        for i in range(band):
            key = mix(key + signed[:, :, i] + _STEP)
        rows = [row if len(bag[0]) else row[:0] for row, bag in zip(key.view(np.int64), bags)]
        sizes = [int(counts.sum()) for _, counts in bags]
        odd = np.array([parities(*bag) for bag in bags], np.int64).reshape(len(bags), PARITIES // 64)
        return pd.DataFrame({"bands": rows, "sketch": list(np.column_stack([*sketch, np.array(sizes, np.int64), odd]))})

    return F.pandas_udf(sign, "bands array<long>, sketch array<long>")(text)


def may_be_alike(a: Column, b: Column, threshold: float) -> Column:
    """Whether two sketches allow the similarity ``threshold``.

    Sizes and parities never lose an alike pair. Of the slots, alike texts differ in a share of
    1 - ``threshold`` at most on average; four standard deviations more are
    let through, which loses an alike pair with a probability below 0.0001.
    """
    differing = reduce(Column.bitwiseOR, (a[i].bitwiseXOR(b[i]) for i in range(4)))
    most = SLOTS * (1 - threshold) + 4 * (SLOTS * threshold * (1 - threshold)) ** 0.5
    sizes = F.least(a[4], b[4]) >= threshold * F.greatest(a[4], b[4])
    apart = reduce(Column.__add__, (F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(5, 5 + PARITIES // 64)))
    near = apart <= (a[4] + b[4]) * ((1 - threshold) / (1 + threshold)) + 1e-9
    return sizes & (F.bit_count(differing) <= int(most)) & near


def bag_column(text: Column) -> Column:
    """The multiset of shingles, each occurrence as one number."""

    def bag(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: each_occurrence(*shingles(t)).view(np.int64))

    return F.pandas_udf(bag, "array<long>")(text)


def alike(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """The pairs (``src``, ``dst``) whose weighted Jaccard similarity reaches ``threshold``."""
    pairs = stored(pairs.distinct())  # a stored table has a known size, by which Spark picks the joins
    a = bags.select(F.col("id").alias("src"), F.col("bag").alias("a"))
    b = bags.select(F.col("id").alias("dst"), F.col("bag").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    similar = common >= threshold * (F.size("a") + F.size("b") - common)
    return pairs.join(a, "src").join(b, "dst").filter(similar).select("src", "dst")


def with_drawn(members: DataFrame, threshold: float) -> DataFrame:
    """Pairs of each member of a meeting with one drawn at random, if they may be alike."""
    drawn = members.groupBy("meeting").agg(F.min_by(F.struct("id", "sketch"), F.xxhash64("meeting", "id")).alias("drawn"))
    other = (F.col("m.meeting") == F.col("d.meeting")) & (F.col("m.id") != F.col("d.drawn.id"))
    joined = members.alias("m").join(drawn.alias("d"), other & may_be_alike(F.col("m.sketch"), F.col("d.drawn.sketch"), threshold))
    return joined.select(F.least("m.id", "d.drawn.id").alias("src"), F.greatest("m.id", "d.drawn.id").alias("dst"))


def labelled(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """The texts with the ``label`` of their class; a text without links is a class of its own."""
    return texts.join(classes.withColumnRenamed("node", "id"), "id", "left").withColumn("label", F.coalesce("label", "id"))


def rarest_shingles(members: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """The rarest shingles (``code``) of texts in meetings of several classes; any two alike texts share one.

    Shingles are ordered from rare to frequent among these texts; ``rest``
    counts the shared ones of the text from this one on. Those of one text
    alone come first and are left out, as nobody else has them.
    """
    mixed = members.groupBy("meeting").agg((F.min("label") < F.max("label")).alias("mixed")).filter("mixed")
    texts = stored(members.join(mixed, "meeting").select("id", "sketch").dropDuplicates(["id"]))
    each = texts.select("id").join(bags, "id").select("id", F.size("bag").alias("n"), F.explode("bag").alias("code"))
    shared = each.groupBy("code").agg(F.count("*").alias("texts")).filter("texts > 1")
    ordered = each.join(shared, "code").groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("texts", "code"))).alias("codes"))
    number = F.greatest(F.size("codes") - F.ceil(F.col("n") * threshold - 1e-9) + 1, F.lit(0)).cast("int")
    first = ordered.select("id", "n", F.size("codes").alias("shared"), F.posexplode(F.slice("codes", F.lit(1), number)).alias("i", "s"))
    return first.select("id", "n", (F.col("shared") - F.col("i")).alias("rest"), "s.code").join(texts, "id")


def _meet(threshold: float) -> Column:
    """Whether texts ``a`` and ``b`` share a shingle, are of different classes and may be alike by their sketches."""
    other = (F.col("a.code") == F.col("b.code")) & (F.col("a.label") != F.col("b.label"))
    return other & may_be_alike(F.col("a.sketch"), F.col("b.sketch"), threshold)


def _pair() -> tuple[Column, Column]:
    return F.least("a.id", "b.id").alias("src"), F.greatest("a.id", "b.id").alias("dst")


def with_one(shingled: DataFrame, threshold: float) -> DataFrame:
    """Pairs of each text with one drawn text for each of its ``shingled`` rows."""
    drawn = shingled.groupBy("code").agg(F.min_by(F.struct("id", "label", "sketch"), F.xxhash64("code", "id")).alias("d")).select("code", "d.*")
    return drawn.alias("a").join(shingled.alias("b"), _meet(threshold)).select(*_pair())


def with_all(shingled: DataFrame, threshold: float) -> DataFrame:
    """All pairs of texts that share a shingle, have enough others from there on and are of different classes.

    The texts of a shingle's most frequent class are not joined with each
    other, so a large class costs no more than its size.
    """
    main = shingled.groupBy("code").agg(F.mode("label").alias("main"), (F.min("label") < F.max("label")).alias("mixed")).filter("mixed")
    keyed = stored(shingled.join(main.drop("mixed"), "code"))
    once = (F.col("b.label") == F.col("b.main")) | (F.col("a.id") < F.col("b.id"))
    room = F.least("a.rest", "b.rest") >= (F.col("a.n") + F.col("b.n")) * (threshold / (1 + threshold)) - 1e-9
    others = keyed.filter("label != main")
    return others.alias("a").join(keyed.alias("b"), _meet(threshold) & once & room).select(*_pair())


def connected(links: DataFrame) -> DataFrame:
    """The smallest ``label`` in the component of each ``node`` of the graph of ``links``.

    Each round maps every node to the neighbour that comes first in a random
    order and goes on with the links between the nodes left over, so the graph
    shrinks by a constant share and a star needs two rounds.
    """
    left, names = links, None
    while True:
        ends = left.select(F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("e")).select("e.*")
        first = ends.groupBy(F.col("src").alias("node")).agg(F.min(F.struct(F.xxhash64("dst").alias("o"), "dst")).alias("best"))
        own = F.struct(F.xxhash64("node").alias("o"), F.col("node").alias("dst"))
        step = stored(first.select("node", F.least("best", own)["dst"].alias("to")))
        if names is None:
            names = step
        else:
            names = names.join(step.select(F.col("node").alias("to"), F.col("to").alias("next")), "to", "left").select("node", F.coalesce("next", "to").alias("to"))
        moved = left.join(step.toDF("src", "a"), "src").join(step.toDF("dst", "b"), "dst").filter("a != b")
        left = stored(moved.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct())
        if left.isEmpty():
            names = stored(names)
            return names.join(names.groupBy("to").agg(F.min("node").alias("label")), "to").select("node", "label")


def with_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``digest`` of the text and ``class_id`` of every document; a class is named by its smallest id."""
    text = F.coalesce("text", F.lit(""))
    signed = stored(docs.select("doc_id", F.sha2(text.cast("binary"), 256).alias("digest"), signature_column(text).alias("signed")))
    signed = signed.select("doc_id", "digest", "signed.*")
    copies = signed.groupBy("digest").agg(F.min("doc_id").alias("id"))
    texts = signed.join(copies.select("id"), signed.doc_id == F.col("id")).select("id", "sketch", F.explode("bands").alias("meeting"))
    several = texts.groupBy("meeting").agg(F.count("*").alias("n")).filter("n > 1")
    members = stored(texts.join(several, "meeting"))
    wanted = stored(members.select("id").distinct())  # few ids of known size: Spark need not shuffle the texts for them
    bags = stored(docs.select(F.col("doc_id").alias("id"), "text").join(wanted, "id").select("id", bag_column(F.coalesce("text", F.lit(""))).alias("bag")))

    small = members.filter(F.col("n") <= SMALL)
    both = (F.col("a.meeting") == F.col("b.meeting")) & (F.col("a.id") < F.col("b.id"))
    pairs = small.alias("a").join(small.alias("b"), both & may_be_alike(F.col("a.sketch"), F.col("b.sketch"), threshold))
    pairs = pairs.select(F.col("a.id").alias("src"), F.col("b.id").alias("dst"))
    large = members.filter(F.col("n") > SMALL).select("meeting", "id", "sketch")
    links = stored(alike(pairs.unionByName(with_drawn(large, threshold)), bags, threshold))
    classes = stored(connected(links))
    shingled = stored(rarest_shingles(labelled(large, classes), bags, threshold))
    for pairs_of in (with_one, with_all):
        found = stored(alike(pairs_of(labelled(shingled, classes), threshold), bags, threshold))
        if not found.isEmpty():
            links = links.unionByName(found)
            classes = stored(connected(links))
    named = copies.join(classes, F.col("id") == F.col("node"), "left").select("digest", F.coalesce("label", "id").alias("class_id"))
    return signed.select("doc_id", "digest").join(named, "digest").select("doc_id", "digest", "class_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document and whether it is the one to keep."""
    classes = with_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    rows = classes.groupBy("doc_id", "digest", "class_id").agg(F.count("*").alias("n"))
    rows = rows.select("doc_id", "class_id", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("nth"))
    first = F.col("doc_id").isNull() | (F.col("nth") == 1)
    return rows.select("doc_id", "class_id", ((F.col("doc_id") == F.col("class_id")) & first).alias("kept"))


def keep_one_each(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents without those that resemble an earlier one of their class; rows without an id stay."""
    classes = stored(with_classes(docs.filter("doc_id IS NOT NULL"), threshold))
    dropped = stored(classes.filter("doc_id != class_id").select("doc_id"))  # by its size Spark picks the join
    left = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    repeated = stored(classes.groupBy("doc_id", "digest").count().filter("count > 1").select("doc_id").distinct())
    if repeated.isEmpty():
        return left
    once = left.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)
