"""Exact token counts of texts and of every prefix, without encoding twice.

A byte-level vocabulary splits a text into pieces and encodes each piece on
its own. For each distinct piece a table is filled from left to right: the
last token of every prefix and the number of tokens up to it. A token may end
a prefix only if it and the token before it stay apart when their bytes are
merged, which leaves exactly one choice. Sums over the pieces then answer how
many tokens a text has and how much of it fits a budget.

Defined cases: a NULL or empty text has no tokens; a special token written in
a text counts as one; every row gives one row.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable
from functools import cached_property
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.bpe import Merges, byte_alphabet, tokenizer_file
from staffline.llm.charclasses import WHITE_SPACE, category_class
from staffline.llm.memo import Memo

# Blanks stand alone but for one before a word, so texts are cut there first.
_runs = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+").findall


def piece_pattern() -> str:
    """How the vocabulary splits text into pieces."""
    letter, number, space = category_class("L"), category_class("N"), WHITE_SPACE
    return f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"


class PrefixCounter:
    """Counts the tokens of texts and of their prefixes."""

    def __init__(self, merges: Merges):
        self.merges, self.pattern = merges, piece_pattern()
        self.longest = max(map(len, merges.vocab))

    def __getstate__(self) -> dict:
        return {"merges": self.merges, "pattern": self.pattern, "longest": self.longest}

    @cached_property
    def _split(self) -> Callable[[str], list[str]]:
        return re.compile(self.pattern).findall

    @cached_property
    def _bytes(self) -> list[str]:
        return byte_alphabet()

    @cached_property
    def _special(self) -> re.Pattern:
        return re.compile("(" + "|".join(map(re.escape, self.merges.special)) + ")")

    @cached_property
    def _apart(self) -> Memo:
        merges = self.merges
        return Memo(lambda pair: merges.encode("".join(pair)) == [merges.vocab[x] for x in pair if x])

    @cached_property
    def _pieces(self) -> Memo:
        return Memo(lambda piece: self.prefix_counts(piece)[-1])

    @cached_property
    def _counts(self) -> Memo:
        pieces, split = self._pieces, self._split
        return Memo(lambda run: sum([pieces[p] for p in split(run)]))

    def prefix_counts(self, piece: str) -> list[int]:
        """The number of tokens of the first 0, 1, 2, ... bytes of one piece."""
        shown = self._bytes
        piece = "".join([shown[b] for b in piece.encode("utf-8", "replace")])
        vocab, apart = self.merges.vocab, self._apart
        counts, last, start = [0], [""], 0
        for end in range(1, len(piece) + 1):
            # One start is right; mostly the token before grows or a new one begins.
            if not ((token := piece[start:end]) in vocab and apart[last[start], token]):
                for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                    if (token := piece[start:end]) in vocab and apart[last[start], token]:
                        break
            counts.append(counts[start] + 1)
            last.append(token)
        return counts

    def _sized_runs(self, text: str) -> tuple[list[str], list[int]]:
        """The runs and special tokens that make up a text, and how many tokens each of them has."""
        counts, special = self._counts, self.merges.special
        if "<|" not in text:
            runs = _runs(text)
            return runs, [counts[r] for r in runs]
        runs = [r for part in self._special.split(text) for r in ([part] if part in special else _runs(part))]
        return runs, [1 if r in special else counts[r] for r in runs]

    def count(self, text: str | None) -> int:
        """The number of tokens of a whole text."""
        return sum(self._sized_runs(text or "")[1])

    def fitting_bytes(self, text: str | None, budget: int) -> int:
        """The most leading bytes whose tokens stay within ``budget``, the text being split as a whole.

        Bytes of a cut character are not counted.
        """
        return self.measure(text, budget)[1]

    def measure(self, text: str | None, budget: int) -> tuple[int, int]:
        """``count`` and ``fitting_bytes`` from one pass; only the run in which the budget ends is split further."""
        runs, sizes = self._sized_runs(text or "")
        total = sum(sizes)
        if total <= budget:
            return total, len((text or "").encode("utf-8", "replace"))
        ends = list(accumulate(sizes, initial=0))
        whole = bisect_right(ends, budget) - 1
        fits, left = len("".join(runs[:whole]).encode("utf-8", "replace")), budget - ends[whole]
        for piece in [] if runs[whole] in self.merges.special else self._split(runs[whole]):
            shown = piece.encode("utf-8", "replace")
            if self._pieces[piece] > left:
                cut = max(i for i, n in enumerate(self.prefix_counts(piece)) if n <= left)
                fits += len(shown[:cut].decode("utf-8", "ignore").encode())
                break
            fits, left = fits + len(shown), left - self._pieces[piece]
        return total, fits


def count_tokens(spark: SparkSession, tokenizer: str, text: Column, budget: int) -> Column:
    """A struct: ``n_tokens``, and ``fitting_bytes`` with the leading bytes that stay within ``budget`` tokens."""
    shared = spark.sparkContext.broadcast(PrefixCounter(Merges.load(tokenizer)))

    @F.pandas_udf("n_tokens long, fitting_bytes long")
    def counted(texts: pd.Series) -> pd.DataFrame:
        counter = shared.value
        return pd.DataFrame([counter.measure(t, budget) for t in texts], columns=["n_tokens", "fitting_bytes"], dtype="int64")

    return counted(F.coalesce(text, F.lit("")))


def token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None, budget: int = 1024) -> DataFrame:
    """Tokens of every document, whether they exceed the budget, and how many leading bytes fit it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counted = count_tokens(spark, tokenizer_file(tokenizer, "byte_bpe_50k.json"), F.col("text"), budget)
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), counted.alias("c")).select(
        "doc_id", "n_bytes", "c.n_tokens", (F.col("c.n_tokens") > budget).alias("over_limit"), "c.fitting_bytes"
    )
