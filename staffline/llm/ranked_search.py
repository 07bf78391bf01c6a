"""The best documents for every item of a query set, by an exact search over two hierarchies.

A document scores the sum, over an item's terms, of the term's weight and the
document's share of it, which grows with its occurrences and falls with the
document's length. Each task arranges its documents in a hierarchy whose nodes
hold, for every term, the largest share below them; the items are arranged
alike with the largest weights. The product of an item node and a document node
bounds the score of every pair below. Where that is less than the weakest of
the items' lowest scores so far, the whole pair of nodes is left out.

The first lowest scores come from one document in ``BOUND_SHARE``. Any subset of
the documents gives a valid bound, so the result is exact, and it leaves the
tasks little more than ``BOUND_SHARE`` times the wanted rows to send.

Items are searched in blocks of bounded size, each with one pass over the
documents. Defined cases: a NULL text has no terms; rows of one ``item_id`` are one
item with the terms of all; an item whose terms occur nowhere has no rows; a
document without an id counts in the statistics but is not ranked; a repeated row
is ranked as often as it occurs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.llm.checkpoints import stored
from staffline.llm.words import lower_ascii, split_words

TOP = 50
BOUND_SHARE = 64
#: A block of items ends before it has more items or terms than this; one item is never split.
BLOCK_ITEMS, BLOCK_TERMS = 512, 16_384
DOCUMENT_LEAF, ITEM_LEAF = 32, 4
#: Numbers in the leaves of one document hierarchy.
TREE_CELLS = 4_000_000

#: Sums of shares and weights may be rounded, so bounds are raised by far more than that.
ROUNDING = 1 + 1e-9

# A-Z in lower case, and a blank for every ASCII character that is neither a letter nor a digit.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

Ranked = tuple[np.ndarray, np.ndarray, np.ndarray]


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a whole text in order."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


def item_blocks(items: DataFrame) -> Iterator[list[tuple[object, list[str]]]]:
    """Items with their distinct terms, in blocks of bounded size."""
    words = items.select("item_id", F.explode(F.array_distinct(split_words(lower_ascii(F.col("text"))))).alias("term"))
    block, size = [], 0
    for row in words.groupBy("item_id").agg(F.sort_array(F.collect_set("term")).alias("terms")).orderBy("item_id").toLocalIterator():
        if block and (len(block) == BLOCK_ITEMS or size + len(row.terms) > BLOCK_TERMS):
            yield block
            block, size = [], 0
        block.append((row.item_id, row.terms))
        size += len(row.terms)
    if block:
        yield block


def term_counts(docs: DataFrame, terms: list[str]) -> DataFrame:
    """Per document the number ``n`` of its terms, and how often it holds which of ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast({term.encode(): i for i, term in enumerate(terms)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        for batch in batches:
            sizes, held, times = [], [], []
            for text in batch.column(1).to_pylist():
                words = terms_of(text)
                found = {number[w]: n for w, n in Counter(words).items() if w in number}
                sizes.append(len(words))
                held.append(list(found))
                times.append(list(found.values()))
            arrays = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(held, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>")


def halves(leaves: np.ndarray, none: float = 0) -> list[np.ndarray]:
    """The levels of a hierarchy from its root to ``leaves``; a node holds the maxima of its two halves."""
    levels = [leaves]
    while len(levels[0]) > 1:
        level = levels[0]
        if len(level) % 2:
            level = np.concatenate([level, np.full_like(level[:1], none)])
        levels.insert(0, np.maximum(level[::2], level[1::2]))
    return levels


def in_leaves(rows: np.ndarray, size: int) -> np.ndarray:
    """The maxima of every ``size`` rows."""
    return np.maximum.reduceat(rows, np.arange(0, len(rows), size), axis=0)


@dataclass
class Items:
    """A block of items: a row of term weights for each, and the lowest score that a document must reach."""

    weights: np.ndarray
    lowest: np.ndarray
    #: The column in ``weights`` of each counted term; rare terms come first.
    columns: np.ndarray
    #: Documents that have terms, and all their terms.
    documents: int
    terms: int
    top: int

    def __post_init__(self):
        self.tree = halves(in_leaves(self.weights, ITEM_LEAF))


class Search:
    """The best documents of each item so far, as rows (item, document, score)."""

    def __init__(self, items: Items):
        self.items, self.lowest = items, items.lowest.copy()
        self.best: Ranked = (np.zeros(0, np.int64),) * 3
        self.new: list[Ranked] = []

    def settle(self) -> None:
        """Keep the best rows and raise the lowest scores."""
        item, doc, score = (np.concatenate(x) for x in zip(self.best, *self.new))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        kept, last = place < self.items.top, place == self.items.top - 1
        self.lowest[item[last]] = np.maximum(self.lowest[item[last]], score[last])
        self.best, self.new = (item[kept], doc[kept], score[kept]), []

    def open_pairs(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of item leaves and document leaves that may still hold a row to keep, by document leaf."""
        items, documents = self.items.tree, halves(leaves)
        weakest = [-level[:, 0] for level in halves(in_leaves(-self.lowest[:, None].astype(float), ITEM_LEAF), -np.inf)]
        q = d = np.zeros(1, np.int64)
        for depth in range(max(len(items), len(documents))):
            i, j = min(depth, len(items) - 1), min(depth, len(documents) - 1)
            if depth and i == depth:
                q, d = np.concatenate([2 * q, 2 * q + 1]), np.concatenate([d, d])
            if depth and j == depth:
                q, d = np.concatenate([q, q]), np.concatenate([2 * d, 2 * d + 1])
            inside = (q < len(items[i])) & (d < len(documents[j]))
            q, d = q[inside], d[inside]
            (rows, row), (columns, column) = (np.unique(x, return_inverse=True) for x in (q, d))
            bound = (items[i][rows] @ documents[j][columns].T)[row, column] * ROUNDING
            alive = (bound > 0) & (bound >= weakest[i][q])
            q, d = q[alive], d[alive]
        order = np.argsort(d, kind="stable")
        return q[order], d[order]

    def add(self, ids: np.ndarray, sizes: np.ndarray, held: np.ndarray, terms: np.ndarray, times: np.ndarray) -> None:
        """Search documents given by id, size and number of ``held`` item terms; these and their ``times`` lie flat."""
        items, terms = self.items, self.items.columns[terms]
        owner = np.repeat(np.arange(len(ids)), held)
        length = 50 + 50 * sizes * items.documents // items.terms
        share = 1_000_000_000 * times // (1000 * times + 20 * length[owner])
        # Documents with the same rare term become neighbours.
        order = np.argsort(np.minimum.reduceat(terms, np.cumsum(held) - held), kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        ids, owner = ids[order], place[owner]
        by_place = np.argsort(owner, kind="stable")
        owner, terms, share = owner[by_place], terms[by_place], share[by_place]
        leaves = np.zeros((-(-len(ids) // DOCUMENT_LEAF), items.weights.shape[1]))
        np.maximum.at(leaves, (owner // DOCUMENT_LEAF, terms), share)
        cuts = np.searchsorted(owner, np.arange(len(leaves) + 1) * DOCUMENT_LEAF)
        item_leaves, open_leaves = self.open_pairs(leaves)
        distinct, starts = np.unique(open_leaves, return_index=True)
        waiting = 0
        for leaf, rows in zip(distinct, np.split(item_leaves, starts[1:])):
            wanted = (rows[:, None] * ITEM_LEAF + np.arange(ITEM_LEAF)).ravel()
            wanted = wanted[wanted < len(items.weights)]
            first, here = leaf * DOCUMENT_LEAF, slice(cuts[leaf], cuts[leaf + 1])
            columns, column = np.unique(terms[here], return_inverse=True)
            weights = items.weights[np.ix_(wanted, columns)]
            able = weights @ leaves[leaf, columns] * ROUNDING >= self.lowest[wanted]
            wanted, weights = wanted[able], weights[able]
            shares = np.zeros((len(columns), min(DOCUMENT_LEAF, len(ids) - first)))
            shares[column, owner[here] - first] = share[here]
            scores = (weights @ shares).astype(np.int64)  # whole numbers below 2**53, so the sums are exact
            item, doc = np.nonzero((scores > 0) & (scores >= self.lowest[wanted][:, None]))
            self.new.append((wanted[item], ids[first + doc], scores[item, doc]))
            waiting += len(item)
            if waiting > 4 * items.top * len(items.weights):
                self.settle()
                waiting = 0
        self.settle()


def searched(counts: DataFrame, items: Items) -> DataFrame:
    """The best documents of every item (``item``, ``doc_id``, ``score``, ``rank``); a task sends only its own best."""
    shared = counts.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Search(shared.value)
        rows = max(1, TREE_CELLS // shared.value.weights.shape[1]) * DOCUMENT_LEAF
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                ids, sizes, terms, times = batch.slice(start, rows).columns
                flat = (pc.list_flatten(x).to_numpy().astype(np.int64) for x in (terms, times))
                found.add(ids.to_numpy(), sizes.to_numpy(), pc.list_value_length(terms).to_numpy(), *flat)
        yield pa.RecordBatch.from_arrays([*map(pa.array, found.best)], ["item", "doc_id", "score"])

    rows = counts.filter("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(search, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= items.top)


def search_block(docs: DataFrame, block: list[tuple[object, list[str]]], top: int) -> tuple[DataFrame, list[object]]:
    """The best documents for a block of items, and the ids of the items in the order of their numbers."""
    terms = sorted({term for _, held in block for term in held})
    counts = stored(term_counts(docs, terms))
    documents, total = counts.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holding = np.zeros(len(terms), np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect():
        holding[row.term] = row.n
    columns = np.empty(len(terms), np.int64)
    columns[np.argsort(holding, kind="stable")] = np.arange(len(terms))
    number = {term: i for i, term in enumerate(terms)}
    held = sorted(((item, [number[term] for term in words]) for item, words in block), key=lambda x: columns[x[1]].min())
    weights = np.zeros((len(block), len(terms)))
    for row, (_, own) in enumerate(held):
        for i in own:
            weights[row, columns[i]] = floor(1000 * log((2 * documents + 2) / (2 * int(holding[i]) + 1)))
    items = Items(weights, np.zeros(len(block), np.int64), columns, documents, total or 1, top)
    sample = F.pmod(F.xxhash64("doc_id"), F.lit(BOUND_SHARE)) == 0
    lowest = items.lowest.copy()
    for row in searched(counts.filter(sample), items).filter(F.col("rank") == top).collect():
        lowest[row.item] = row.score
    return searched(counts, replace(items, lowest=lowest)), [item for item, _ in held]


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` best documents of each item."""
    spark, kind = docs.sparkSession, items.schema["item_id"].dataType.simpleString()
    results = [spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")]
    for block in item_blocks(items):
        found, ids = search_block(docs, block, top)
        names = spark.createDataFrame(list(enumerate(ids)), f"item long, item_id {kind}")
        results.append(found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, results)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best documents for every benchmark item."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return best_documents(docs, items)
