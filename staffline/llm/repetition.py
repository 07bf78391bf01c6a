"""Quality rules on the repetition inside each text, measured with a suffix array.

The words of a batch of texts are numbered and sorted into one suffix array by
prefix doubling: ranks of 1, 2, 4, ... words, where only suffixes that still
tie are sorted again. Texts never tie with each other, so the work beyond the
first sort follows the repetition that a text really has. Neighbours in the
array share the longest common prefixes; each common prefix of at least
``min_repeat`` words is a maximal repeat, and the union of their spans is what
repeats in the text.

Defined cases: a NULL or empty text has no words and fails; every row gives
one row, and repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_covered_words long, longest_repeat long"


@dataclass(frozen=True)
class Limits:
    """What a text may show: too few words or more repetition than this fails it."""

    min_words: int = 20
    repeat_words_percent: int = 30
    covered_percent: int = 40
    longest_repeat_percent: int = 25
    longest_repeat_free: int = 50


def suffix_array(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of texts laid end to end, and the ranks of 1, 2, 4, ... words.

    ``words`` numbers the words so that no number occurs in two texts, and
    ``ends`` gives for each position where its text ends. Equal ranks mean
    equal words; suffixes that end early differ from all others.
    """
    size = len(words)
    order = np.argsort(words, kind="stable")
    slots = np.arange(size)
    starts = np.ones(size, bool)
    starts[1:] = words[order[1:]] != words[order[:-1]]
    rank = np.empty(size, np.int64)
    rank[order] = np.maximum.accumulate(np.where(starts, slots, 0))
    levels, width = [rank.copy()], 1
    while True:
        tied = ~starts
        tied[:-1] |= ~starts[1:]
        slots = slots[tied]
        if not len(slots):
            return order, levels
        at = order[slots]
        after = at + width
        following = np.where(after < ends[at], rank[np.minimum(after, size - 1)], -1)
        by = np.lexsort((following, rank[at]))
        at, following = at[by], following[by]
        groups = rank[at]
        starts = np.ones(len(at), bool)
        starts[1:] = (groups[1:] != groups[:-1]) | (following[1:] != following[:-1])
        order[slots] = at
        rank[at] = np.maximum.accumulate(np.where(starts, slots, 0))
        levels.append(rank.copy())
        width *= 2


def common_prefixes(order: np.ndarray, levels: list[np.ndarray], ends: np.ndarray) -> np.ndarray:
    """For each entry of the suffix array, the words it shares with the entry before it."""
    shared = np.zeros(len(order), np.int64)
    pairs = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    left, right = order[pairs - 1], order[pairs]
    length = np.zeros(len(pairs), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b = left + length, right + length
        inside = (a < ends[left]) & (b < ends[right])
        same = inside & (levels[level][np.where(inside, a, 0)] == levels[level][np.where(inside, b, 0)])
        length += same * (1 << level)
    shared[pairs] = length
    return shared


def _covered(begin: np.ndarray, length: np.ndarray, size: int) -> np.ndarray:
    """Which positions lie in one of the spans."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, begin, 1)
    np.add.at(edges, begin + length, -1)
    return np.cumsum(edges[:-1]) > 0


def measure(texts: list[str], min_repeat: int = 5) -> pd.DataFrame:
    """The measures of each text."""
    split = [t.encode("utf-8", "replace").split() for t in texts]
    sizes = np.array([len(w) for w in split], np.int64)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    total = int(bounds[-1])
    numbers = np.empty(total, np.int64)
    offset = 0
    for words, begin, end in zip(split, bounds, bounds[1:]):
        seen: dict[bytes, int] = {}
        numbers[begin:end] = np.fromiter(map(seen.setdefault, words, count(offset)), np.int64, len(words))
        offset += len(words)
    repeated, covered, longest = (np.zeros(len(texts), np.int64) for _ in range(3))
    if total:
        text_of = np.repeat(np.arange(len(texts)), sizes)
        ends = bounds[1:][text_of]
        order, levels = suffix_array(numbers, ends)
        shared = common_prefixes(order, levels, ends)
        longest_at = np.zeros(total, np.int64)
        longest_at[order] = np.maximum(shared, np.append(shared[1:], 0))
        for least, length, out in ((WINDOW, None, repeated), (min_repeat, longest_at, covered)):
            begin = np.flatnonzero(longest_at >= least)
            spans = np.full(len(begin), WINDOW) if length is None else length[begin]
            out += np.bincount(text_of[_covered(begin, spans, total)], minlength=len(texts))
        np.maximum.at(longest, text_of, longest_at)
    lines = [[x for x in t.split("\n") if x.strip(BLANKS)] for t in texts]
    return pd.DataFrame(
        {
            "n_words": sizes,
            "word_chars": [len(t) - sum(map(t.count, BLANKS)) for t in texts],
            "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts],
            "n_dup_lines": [len(x) - len(set(x)) for x in lines],
            "n_repeat_words": repeated,
            "n_covered_words": covered,
            "longest_repeat": longest,
        }
    )


def _blocks(texts: pd.Series, characters: int) -> Iterator[list[str]]:
    """Consecutive texts of about so many characters together; a longer text stands alone."""
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > characters:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def measure_all(texts: pd.Series) -> pd.DataFrame:
    """The measures of any number of texts without NULLs, a block at a time."""
    return pd.concat([measure(block) for block in _blocks(texts, 2_000_000)] or [measure([])], ignore_index=True)


def with_verdict(docs: DataFrame, text: str = "text", limits: Limits = Limits()) -> DataFrame:
    """Each row as a struct ``row`` with its measures ``m`` and the verdicts ``base_failed`` and ``kept``.

    A text is kept if it has enough words, its repeated windows stay within
    bounds, and neither the words covered by maximal repeats nor the longest
    repeat take too large a part of it.
    """
    m = F.col("m")
    base_failed = (m.n_words < limits.min_words) | (100 * m.n_repeat_words > limits.repeat_words_percent * m.n_words)
    repeats = (100 * m.n_covered_words > limits.covered_percent * m.n_words) | (
        (m.longest_repeat > limits.longest_repeat_free) & (100 * m.longest_repeat > limits.longest_repeat_percent * m.n_words)
    )
    measures = F.pandas_udf(measure_all, MEASURES)
    measured = docs.select(F.struct("*").alias("row"), measures(F.coalesce(F.col(text), F.lit(""))).alias("m"))
    return measured.select("row", "m", base_failed.alias("base_failed"), (~base_failed & ~repeats).alias("kept"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_verdict(docs).select("row.doc_id", "m.*", "base_failed", "kept")


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text passes the rules, with their own columns."""
    return with_verdict(docs, text).filter("kept").select("row.*")
