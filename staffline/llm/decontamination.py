"""Finds passages of benchmark items in documents: an exact, prefix-filtered containment join.

An item's windows are its runs of ``window`` consecutive words. A document
holds a window only if it holds the window's rarest word, so that word alone
is the necessary prefix: document words meet the windows whose rarest word
they are, at the position that the window prescribes, and only these
candidates are compared word by word. Words that are surely no such word are
passed over by their hash. Windows are joined in blocks of bounded
size, each against all documents, so neither side is ever shuffled as a whole.

Defined cases: a NULL or empty text has no words; an item with fewer words
than a window is one window; an item without words matches nothing; equal
items each count; items without an id mark words but are not listed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.llm.checkpoints import checkpointed, stored
from staffline.llm.frequencies import cell, cell_counts, dense
from staffline.llm.words import lower_ascii, split_words

# Windows broadcast at once: some 200 bytes each.
BLOCK_WINDOWS = 100_000


def item_windows(items: DataFrame, window: int = 10) -> DataFrame:
    """The windows (``item_id``, ``words``, ``key``) of all items."""
    words = items.select("item_id", split_words(lower_ascii(F.col("text"))).alias("all")).filter("size(all) > 0")
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1))))
    windows = words.select("item_id", "all", starts.alias("start")).select("item_id", F.slice("all", F.col("start"), window).alias("words"))
    return windows.withColumn("key", F.concat_ws(" ", "words")).distinct()


def with_anchor(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Distinct windows with their rarest word and its offset."""
    words = windows.select("key", "words").dropDuplicates(["key"]).select("key", "words", F.posexplode("words").alias("offset", "word"))
    counted = words.join(counts, cell(F.xxhash64("word")) == F.col("cell"), "left")
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")).alias("rarest")
    return counted.groupBy("key", "words").agg(rarest).select("key", "words", "rarest.word", "rarest.offset")


def find_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Every place (``doc_id``, ``start``, ``end``, ``key``) where a window occurs in a document."""
    spark = docs.sparkSession
    counts = cell_counts(docs.select(split_words(F.lower("text")).alias("w")), "w")
    anchored = checkpointed(with_anchor(windows, counts))
    blocks = max(1, -(-anchored.count() // BLOCK_WINDOWS))
    held = dense(anchored.select(cell(F.xxhash64("word")).alias("cell"), F.lit(1).alias("held")).distinct(), "held")
    longest = anchored.agg(F.max(F.size("words"))).first()[0] or 1

    def context(at: Column) -> Column:
        begin = F.greatest(at - longest + 1, F.lit(0))
        return F.struct(at.alias("at"), begin.alias("begin"), F.slice("all", begin + 1, 2 * longest).alias("near"))

    words = docs.select("doc_id", split_words(lower_ascii(F.col("text"))).alias("all"))
    places = F.when(F.size("all") > 0, F.sequence(F.lit(0), F.size("all") - 1))
    possible = F.filter(places, lambda at: held[cell(F.xxhash64(F.col("all")[at]))] == 1)
    placed = words.select("doc_id", F.explode_outer(F.transform(possible, context)).alias("c")).select("doc_id", "c.*")
    placed = placed.withColumn("word", F.col("near")[F.col("at") - F.col("begin")])
    first = F.col("at") - F.col("offset")
    same = (first >= 0) & (F.slice("near", F.greatest(first - F.col("begin"), F.lit(0)) + 1, F.size("words")) == F.col("words"))

    def found(block: int) -> DataFrame:
        part = anchored.filter(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block) if blocks > 1 else anchored
        joined = placed.join(F.broadcast(part.withColumnRenamed("word", "anchor")), (F.col("word") == F.col("anchor")) & same)
        return joined.select("doc_id", first.alias("start"), (first + F.size("words")).alias("end"), "key")

    if anchored.isEmpty():
        return spark.createDataFrame([], "doc_id long, start int, end int, key string")
    return reduce(DataFrame.union, map(found, range(blocks)))


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """For each document with a window: ``n_hit`` words inside windows, and the sorted ``item_ids`` as text."""
    windows = checkpointed(item_windows(items, window))
    places = checkpointed(find_windows(docs.select("doc_id", "text"), windows).distinct())
    before = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = places.select("doc_id", "start", "end").distinct().withColumn("reached", F.coalesce(F.max("end").over(before), F.lit(0)))
    new_words = F.greatest(F.col("end") - F.greatest("start", "reached"), F.lit(0))
    hits = spans.groupBy("doc_id").agg(F.sum(new_words).alias("n_hit"))
    listed = places.select("doc_id", "key").distinct().join(windows.select("key", "item_id"), "key").groupBy("doc_id")
    return hits.join(listed.agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")), "doc_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, benchmark words and benchmark items of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    counted = docs.select("doc_id", F.size(split_words(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counted.join(found, "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("item_ids", ","), F.lit("")).cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def without_benchmark(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no window of any item; rows without an id stay."""
    windows = checkpointed(item_windows(items, window))
    found = stored(find_windows(docs.select("doc_id", "text"), windows).select("doc_id").distinct())  # by its size Spark picks the join
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
