"""Removes lines that repeat an earlier line of the corpus in the same or nearly the same words.

Lines are compared as sets of words by an exact set-similarity join. Lines
with equal sets are counted once. The words of a set are ordered from rare to
frequent; two sets can only reach the threshold if they share one of their
first words, so lines meet on those alone. A meeting counts only if sizes,
positions and a sketch of both sets still allow enough common words; only then
a pair is compared in full. Versions of one line are first compared with the
earliest few of them, so a large group never makes all its pairs. Every line
with an earlier match goes, whether or not that match goes too.

Words are compared by 32-bit codes: two different words pass for one with a
probability of 2 to the power -32.

Defined cases: lines without words stay; NULL texts stay NULL; documents are
ordered by ``doc_id``, a whole number below 2 to the power 40, and rows without
one are neither compared nor changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.checkpoints import stored
from staffline.llm.frequencies import cell, cell_counts, dense
from staffline.llm.words import split_words

#: Places that a document leaves for its lines in the order of all lines.
LINES = 1 << 22

_HAS_WORD = "[0-9A-Za-z\\x80-\\x{10FFFF}]"


def word_codes(words: Column, ranks: Column) -> Column:
    """The distinct words as 32-bit codes, from rare to frequent."""

    def ranked(word: Column) -> Column:
        code = F.xxhash64(word)
        return F.coalesce(F.shiftleft(ranks[cell(code)], 32), F.lit(0)).bitwiseOR(F.shiftrightunsigned(code, 32))

    ordered = F.sort_array(F.array_distinct(F.transform(words, ranked)))
    return F.transform(ordered, lambda c: F.shiftright(F.shiftleft(c, 32), 32).cast("int"))


def line_sets(docs: DataFrame) -> DataFrame:
    """Every distinct set of words with the place (``at``) of its first line, its ``codes`` and its other places' count."""
    counts = cell_counts(docs.select(split_words(F.lower("text")).alias("w")), "w")
    ranks = dense(counts.select("cell", F.least(F.floor(F.log2("n") * 1000), F.lit(2**30)).alias("rank")), "rank")
    lines = docs.select("doc_id", F.posexplode_outer(F.split("text", "\n")).alias("nth", "line"))
    # A filter on the codes would build them twice.
    worded = lines.filter(F.col("doc_id").isNotNull() & F.col("line").rlike(_HAS_WORD))
    return worded.select((F.col("doc_id") * LINES + F.col("nth")).alias("at"), word_codes(split_words(F.lower("line")), ranks).alias("codes"))


def _parity(codes: Column) -> Column:
    """64 bits, each telling whether an odd number of codes falls on it."""
    one = F.lit(1).cast("long")
    return F.aggregate(codes, F.lit(0).cast("long"), lambda bits, c: bits.bitwiseXOR(F.call_function("shiftleft", one, c.bitwiseAND(F.lit(63)))))


def sketches(sets: DataFrame) -> DataFrame:
    """The sets with their size ``n`` and a sketch (``low``, ``high``) that bounds how much two sets differ."""
    low, high = (F.filter("codes", lambda c: c < 0), F.filter("codes", lambda c: c >= 0))
    return sets.select("at", F.size("codes").alias("n"), _parity(low).alias("low"), _parity(high).alias("high"), "codes")


def _needed(a: Column, b: Column, threshold: float) -> Column:
    """The words that sets of these two sizes must share."""
    return F.ceil((a + b) * (threshold / (1 + threshold)) - 1e-9)


def _may_match(a: str, b: str, threshold: float) -> Column:
    """Whether sizes and sketches of two sets allow a match: each differing bit is a word that only one set has."""
    na, nb = F.col(f"{a}.n"), F.col(f"{b}.n")
    low, high = (F.bit_count(F.col(f"{a}.{half}").bitwiseXOR(F.col(f"{b}.{half}"))) for half in ("low", "high"))
    return low + high <= na + nb - 2 * _needed(na, nb, threshold)


def verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The later lines (``at``) of those ``pairs`` whose sets reach the threshold when compared in full."""
    pairs = stored(pairs.distinct()).alias("p")  # a stored table has a known size, by which Spark picks the joins
    codes = sets.select("at", "codes")  # without renaming, so both joins read one shuffle of it
    both = pairs.join(codes.alias("a"), F.col("p.earlier") == F.col("a.at")).join(codes.alias("b"), F.col("p.at") == F.col("b.at"))
    common = F.size(F.array_intersect("a.codes", "b.codes"))
    alike = common >= threshold * (F.size("a.codes") + F.size("b.codes") - common) - 1e-9
    return both.filter(alike).select("p.at").distinct()


def near_first_lines(sets: DataFrame, threshold: float) -> DataFrame:
    """Lines that resemble the first line with the same extreme code.

    Versions of one line nearly always share an extreme code, so this settles
    groups of any size with a few comparisons a line.
    """
    turned = F.transform("codes", lambda c: c.bitwiseXOR(F.lit(0x55555555)))
    extremes = F.array(*(F.struct(F.lit(i).alias("k"), x.alias("code")) for i, x in enumerate((F.array_min("codes"), F.array_max("codes"), F.array_min(turned), F.array_max(turned)))))
    keyed = sets.select("at", "n", "low", "high", F.explode(extremes).alias("key"))
    first = keyed.groupBy("key").agg(F.min_by(F.struct("at", "n", "low", "high"), "at").alias("f")).select("key", "f.*")
    same = (F.col("a.key") == F.col("b.key")) & (F.col("a.at") < F.col("b.at")) & _may_match("a", "b", threshold)
    return verified(first.alias("a").join(keyed.alias("b"), same).select(F.col("a.at").alias("earlier"), F.col("b.at").alias("at")), sets, threshold)


def matching_lines(sets: DataFrame, threshold: float) -> DataFrame:
    """Lines (``at``) whose set resembles that of an earlier line, among distinct ``sets`` with sketches.

    The shorter set of a match has one of its first words among the first words
    of the longer one; the shorter one needs to show only about half as many.
    """
    # A shorter set only has equal matches, and equal sets are one already.
    sets = sets.filter(F.col("n") >= threshold * (F.col("n") + 1) - 1e-9)
    found = stored(near_first_lines(sets, threshold))
    settled = found.select("at", F.lit(True).alias("settled"))

    def first_words(least_common: float, n: Column) -> Column:
        return n - F.ceil(least_common * n - 1e-9) + 1

    first = F.slice("codes", F.lit(1), first_words(threshold, F.col("n")).cast("int")).alias("first")
    known = sets.select("at", "n", "low", "high", first).join(settled, "at", "left")
    words = known.select("at", "n", "low", "high", F.col("settled").isNull().alias("open"), F.posexplode("first").alias("i", "code"))
    na, nb, ia, ib = F.col("a.n"), F.col("b.n"), F.col("a.i"), F.col("b.i")
    shorter = (na < nb) | ((na == nb) & (F.col("a.at") < F.col("b.at")))
    room = (na >= threshold * nb - 1e-9) & (F.least(ia, ib) + F.least(na - ia, nb - ib) >= _needed(na, nb, threshold))
    later_open = F.when(F.col("a.at") < F.col("b.at"), F.col("b.open")).otherwise(F.col("a.open"))
    # As a condition on both sides it is checked after the shuffle, so both sides read the same one.
    early = F.when(shorter, ia < first_words(2 * threshold / (1 + threshold), na)).otherwise(False)
    met = words.alias("a").join(words.alias("b"), (F.col("a.code") == F.col("b.code")) & early & room & later_open & _may_match("a", "b", threshold))
    pairs = met.select(F.least("a.at", "b.at").alias("earlier"), F.greatest("a.at", "b.at").alias("at"))
    return found.union(verified(pairs, sets, threshold))


def kept_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """For each document the numbers (``kept``, from 0) of its lines with words that have no earlier match."""
    known = F.struct(F.xxhash64("codes"), F.xxhash64(F.lit(1), "codes"))
    sets = line_sets(docs.select("doc_id", "text")).groupBy(known.alias("known")).agg(F.min_by("codes", "at").alias("codes"), F.min("at").alias("at"))
    sets = stored(sketches(sets))
    stay = sets.select("at").join(matching_lines(sets, threshold), "at", "left_anti")
    place = stay.select(F.floor(F.col("at") / LINES).alias("doc_id"), F.pmod("at", F.lit(LINES)).cast("int").alias("nth"))
    return place.groupBy("doc_id").agg(F.collect_list("nth").alias("kept"))


def _stays(line: Column, nth: Column) -> Column:
    return F.coalesce(F.array_contains("kept", nth), F.lit(False)) | (F.size(split_words(line)) == 0)


def without_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents without repeated lines; those of which no word is left go."""
    # Other columns travel in a struct, so that none can clash with the names used here.
    rows = docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("others"))
    joined = rows.join(kept_lines(docs, threshold), "doc_id", "left")
    text = F.array_join(F.filter(F.split("text", "\n"), _stays), "\n")
    changed = F.when(F.col("doc_id").isNull(), F.col("text")).otherwise(text)
    had_words = F.size(split_words(F.col("text"))) > 0
    left = joined.filter(F.col("doc_id").isNull() | F.col("kept").isNotNull() | ~had_words)
    return left.select(*(changed.alias("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its lines with words, how many of them repeat earlier ones, and which lines stay."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    lines = F.size(F.filter(F.split("text", "\n"), lambda x: x.rlike(_HAS_WORD)))
    counted = docs.select("doc_id", F.when(F.col("text").isNull(), 0).otherwise(lines).alias("n_lines"))
    kept = F.coalesce("kept", F.array().cast("array<int>"))
    return counted.join(kept_lines(docs), "doc_id", "left").select(
        "doc_id", "n_lines", (F.col("n_lines") - F.size(kept)).alias("n_removed"), F.array_sort(kept).alias("kept_lines")
    )
