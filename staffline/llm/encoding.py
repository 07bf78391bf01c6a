"""Byte-pair encoding and decoding of whole texts with a lexicon of frequent words.

Spark counts the words of the corpus. The most frequent ones are merged once
and compiled into a minimal acyclic transducer (``lexicon.py``) whose file
every executor maps. A task looks each distinct word up there and merges the
words it does not hold exactly, so the ids never depend on the lexicon; only
the speed does.

Defined cases: a NULL or empty text has no ids and decodes to an empty text;
special tokens written in a text become their ids; rows are neither joined nor
reordered, so repeated rows and further columns stay as they are.
"""

from __future__ import annotations

import re
import tempfile
import unicodedata
import uuid
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property
from hashlib import sha256
from pathlib import Path

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.bpe import Merges, byte_alphabet, tokenizer_file
from staffline.llm.charclasses import WHITE_SPACE, category_class
from staffline.llm.lexicon import Lexicon, compile_lexicon
from staffline.llm.memo import Memo

_COUNTED_AT_ONCE = 400_000


def word_pattern() -> str:
    """How the vocabulary splits lower-case text into words."""
    letter, number = category_class("L"), category_class("N")
    return f"'s|'t|'re|'ve|'m|'ll|'d|[{letter}]+|[{number}]|[^{WHITE_SPACE}{letter}{number}]+"


# No piece of the split pattern holds white space, so texts are cut there first.
_between_spaces = re.compile(f"[^{WHITE_SPACE}]+").findall


class WordEncoder:
    """Encodes texts with a word-level vocabulary: lower case, words end in a marker."""

    def __init__(self, merges: Merges, lexicon_name: str | None = None):
        self.merges, self.lexicon_name, self.pattern = merges, lexicon_name, word_pattern()

    def __getstate__(self) -> dict:
        return {"merges": self.merges, "lexicon_name": self.lexicon_name, "pattern": self.pattern}

    @cached_property
    def _split(self) -> Callable[[str], list[str]]:
        return re.compile(self.pattern).findall

    @cached_property
    def _lexicon(self) -> Lexicon | None:
        return Lexicon(SparkFiles.get(self.lexicon_name)) if self.lexicon_name else None

    @cached_property
    def _bytes(self) -> list[str]:
        return byte_alphabet()

    @cached_property
    def _special(self) -> re.Pattern:
        return re.compile("(" + "|".join(map(re.escape, self.merges.special)) + ")")

    @cached_property
    def _words(self) -> Memo:
        return Memo(self.encode_word)

    @cached_property
    def _runs(self) -> Memo:
        words = self._words
        return Memo(lambda run: b"".join([words[w] for w in self.words(run)]))

    @cached_property
    def _tokens(self) -> list[str]:
        names = {i: t for t, i in (self.merges.vocab | self.merges.special).items()}
        return [names.get(i, "") for i in range(max(names) + 1)]

    def words(self, text: str) -> list[str]:
        """The words of a text; special tokens are not looked for."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
            if "Σ" in text:  # lower() would write another letter at a word's end
                text = text.replace("Σ", "σ")
        return self._split(text.lower())

    def merge_word(self, word: str) -> list[int]:
        shown = self._bytes
        return self.merges.encode("".join([shown[b] for b in word.encode("utf-8", "replace")]))

    def encode_word(self, word: str) -> bytes:
        found = self._lexicon.get(word.encode("utf-8", "replace")) if self._lexicon else None
        return array("I", self.merge_word(word)).tobytes() if found is None else found

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text as packed little-endian 32-bit integers."""
        if not text:
            return b""
        runs = self._runs
        if "<|" not in text:
            return b"".join([runs[run] for run in _between_spaces(text)])
        out = []
        for part in self._special.split(text):
            special = self.merges.special.get(part)
            out += [runs[run] for run in _between_spaces(part)] if special is None else [special.to_bytes(4, "little")]
        return b"".join(out)

    def decode(self, ids: bytes | None) -> str:
        """The tokens of packed ids, joined by spaces."""
        tokens = self._tokens
        return " ".join([tokens[i] for i in memoryview(ids).cast("I")]) if ids else ""


def word_counts(texts: DataFrame, text: str, encoder: WordEncoder) -> DataFrame:
    """How often each word occurs in all texts; each task sums its own words first."""
    shared = texts.sparkSession.sparkContext.broadcast(encoder)

    def summed(runs: Counter[str]) -> pd.DataFrame:
        counts: Counter[str] = Counter()
        for run, n in runs.items():
            for word in shared.value.words(run):
                counts[word] += n
        runs.clear()
        return pd.DataFrame({"word": pd.Series(list(counts), dtype=object), "n": pd.Series(list(counts.values()), dtype="int64")})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs: Counter[str] = Counter()
        for batch in batches:
            for value in batch.iloc[:, 0]:
                if value:
                    runs.update(_between_spaces(value))
                if len(runs) > _COUNTED_AT_ONCE:
                    yield summed(runs)
        yield summed(runs)

    return texts.select(text).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_encoder(texts: DataFrame, text: str, tokenizer: str, lexicon_words: int = 150_000) -> WordEncoder:
    """An encoder whose lexicon holds the ``lexicon_words`` most frequent words of all texts.

    The lexicon is the only part that reaches the driver. Its size is bounded
    by ``lexicon_words``; Spark ships its file to every executor, also to those
    that join later.
    """
    encoder = WordEncoder(Merges.load(tokenizer))
    frequent = word_counts(texts, text, encoder).filter("length(word) <= 64").orderBy(F.desc("n"), "word").limit(lexicon_words)
    data = compile_lexicon((row.word.encode("utf-8", "replace"), encoder.merge_word(row.word)) for row in frequent.select("word").toLocalIterator())
    name = f"lexicon-{uuid.uuid4().hex}"
    file = Path(tempfile.mkdtemp(prefix="lexicon-")).resolve() / name
    file.write_bytes(data)
    texts.sparkSession.sparkContext.addFile(str(file))
    return WordEncoder(encoder.merges, name)


def encode_column(spark: SparkSession, encoder: WordEncoder, text: Column) -> Column:
    """The packed token ids (binary, four bytes an id) of a text column."""
    shared = spark.sparkContext.broadcast(encoder)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.encode)

    return encode(F.coalesce(text, F.lit("")))


def decode_column(spark: SparkSession, encoder: WordEncoder, ids: Column) -> Column:
    """The text that packed token ids stand for."""
    shared = spark.sparkContext.broadcast(encoder)

    @F.pandas_udf("string")
    def decode(values: pd.Series) -> pd.Series:
        return values.map(shared.value.decode)

    return decode(ids)


def digest_column(spark: SparkSession, encoder: WordEncoder, text: Column) -> Column:
    """A struct of ``n_tokens`` and the SHA-256 of the packed ids and of the decoded text; neither leaves the task."""
    shared = spark.sparkContext.broadcast(encoder)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        encode, decode, rows = shared.value.encode, shared.value.decode, []
        for value in texts:
            ids = encode(value)
            rows.append((len(ids) // 4, sha256(ids).hexdigest(), sha256(decode(ids).encode("utf-8", "replace")).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(F.coalesce(text, F.lit("")))


def encode_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; ids and texts are returned as digests."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    encoder = build_encoder(docs, "text", tokenizer_file(tokenizer, "word_bpe_49k.json"))
    return docs.select("doc_id", digest_column(spark, encoder, F.col("text")).alias("d")).select("doc_id", "d.*")
