"""Alignment of two tokenizers: where their tokens end together, and which ids belong together.

Two tokenizers cut the same bytes of a text differently. Each task lays the
tokens of a batch of texts out in flat Arrow columns, turns their byte lengths
into end offsets and joins both sides on the offsets that they share. An offset
counts from the start of the batch, so it names the document as well. The
links are counted for every pair of ids, first in each task, then by Spark.

Of two tokens that end together one is the end of the other. The pairs of ids
are therefore no more than the bytes of both vocabularies, whatever the corpus
holds, and their counts can be sent to every task.

Defined cases: a text that is NULL or empty, or that one of the tokenizers
changes (by its normal form, say), has no tokens: its counts are 0 and its
groups empty. Strings of special tokens are plain text. Every row gives one
row; repeated rows count as often as they occur.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.bpe import byte_alphabet, tokenizer_file
from staffline.llm.checkpoints import stored

#: Texts are aligned in batches of about so many bytes; a longer text is a batch of its own.
BATCH_BYTES = 1_000_000

_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The fast encoder's pattern matcher runs out of stack on longer runs of white space.
_LONGEST_BLANK = 100_000


class ByteLevel:
    """A byte-level vocabulary in the JSON format of the ``tokenizers`` library; texts get a leading space."""

    def __init__(self, path: str):
        self.spec = Path(path).read_text(encoding="utf-8")
        vocab = json.loads(self.spec)["model"]["vocab"]
        byte = {shown: b for b, shown in enumerate(byte_alphabet())}
        self.entries = {bytes(byte[c] for c in token): i for token, i in vocab.items() if all(c in byte for c in token)}

    def __getstate__(self) -> dict:
        return {"spec": self.spec, "entries": self.entries}

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        special = json.loads(self.spec)["added_tokens"]
        ranks = {token: i for token, i in self.entries.items() if token.decode("utf-8", "replace") not in {t["content"] for t in special}}
        return tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def _any(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self.spec)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def token_bytes(self) -> list[bytes]:
        by_id = {i: token for token, i in self.entries.items()}
        return [by_id.get(i, b"") for i in range(max(by_id) + 1)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encode(" " + text) for text in texts]

    def _encode(self, text: str) -> list[int]:
        if len(text) > _LONGEST_BLANK and re.search(rf"\s{{{_LONGEST_BLANK}}}", text):
            return self._any.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)


class Pieces:
    """A ``sentencepiece`` model with byte fallback, which puts a space before a text itself."""

    def __init__(self, path: str):
        self.model = Path(path).read_bytes()

    def __getstate__(self) -> dict:
        return {"model": self.model}

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    def token_bytes(self) -> list[bytes]:
        pieces = self._processor
        names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        return [bytes([int(name[3:-1], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1)


class Tokens:
    """The tokens of a batch of texts in flat columns: ids, parent texts and end offsets."""

    def __init__(self, lists: list[list[int]], vocabulary: pa.Array):
        nested = pa.array(lists, pa.list_(pa.int32()))
        self.ids = pc.list_flatten(nested)
        self.parent = pc.list_parent_indices(nested).to_numpy()
        self.counts = np.bincount(self.parent, minlength=len(lists))
        self.joined = vocabulary.take(self.ids)
        self.ends = np.cumsum(pc.binary_length(self.joined).to_numpy())
        #: Bytes before each text, and after the last one.
        self.starts = np.concatenate([[0], self.ends])[np.concatenate([[0], np.cumsum(self.counts)])]

    def text_bytes(self) -> memoryview:
        return memoryview(self.joined.buffers()[2] or b"").cast("B")[: self.starts[-1]]


class Aligner:
    """Aligns batches of texts by two tokenizers."""

    def __init__(self, first: ByteLevel | Pieces, second: ByteLevel | Pieces):
        self.first, self.second = first, second

    def __getstate__(self) -> dict:
        return {"first": self.first, "second": self.second}

    @cached_property
    def _vocabularies(self) -> tuple[pa.Array, pa.Array]:
        return tuple(pa.array(side.token_bytes(), pa.large_binary()) for side in (self.first, self.second))

    @cached_property
    def width(self) -> int:
        """Ids of the second tokenizer; a pair of ids is written as ``first * width + second``."""
        return len(self._vocabularies[1])

    @cached_property
    def pair_type(self) -> str:
        """The smallest type that holds every pair."""
        return "int" if len(self._vocabularies[0]) * self.width < 2**31 else "long"

    @cached_property
    def _written(self) -> pa.Array:
        """Every id in decimal, followed by each of the four marks in turn."""
        most = max(map(len, self._vocabularies))
        return pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(most)], pa.large_string())

    def _kept(self, texts: list[str]) -> tuple[np.ndarray, Tokens, Tokens]:
        """The places of the texts that both tokenizers leave unchanged, and their tokens."""
        places = np.array([i for i, text in enumerate(texts) if text], np.int64)
        lists = [side.encode([texts[i] for i in places]) for side in (self.first, self.second)]
        while True:
            a, b = (Tokens(ids, vocabulary) for ids, vocabulary in zip(lists, self._vocabularies))
            raw = [b" " + texts[i].encode("utf-8", "replace") for i in places]
            joined = b"".join(raw)
            if a.text_bytes() == joined == b.text_bytes() and np.array_equal(a.starts, b.starts):
                return places, a, b
            same = [
                all(side.text_bytes()[side.starts[n] : side.starts[n + 1]] == text for side in (a, b)) for n, text in enumerate(raw)
            ]
            places = places[same]
            lists = [[ids for ids, good in zip(side, same) if good] for side in lists]

    def align(self, texts: list[str]) -> pa.RecordBatch:
        """A row for each text: token, group and link counts, the digest of its groups and its links."""
        places, a, b = self._kept(texts)
        columns = {name: np.zeros(len(texts), np.int64) for name in ("n_a", "n_b", "n_groups", "n_links")}
        digests, links = [""] * len(texts), [np.zeros(0, np.int64)] * len(texts)
        if len(places):
            left = pa.table({"end": a.ends, "a": a.ids})
            right = pa.table({"end": b.ends, "b": b.ids})
            both = left.join(right, "end", join_type="inner", use_threads=False).sort_by("end")
            ends = both["end"].to_numpy()
            pairs = both["a"].to_numpy().astype(np.int64) * self.width + both["b"].to_numpy()
            cuts = np.unique(ends)
            linked, grouped = np.searchsorted(ends, a.starts, "right"), np.searchsorted(cuts, a.starts, "right")
            columns["n_a"][places], columns["n_b"][places] = a.counts, b.counts
            columns["n_links"][places], columns["n_groups"][places] = np.diff(linked), np.diff(grouped)
            for place, start, end in zip(places, linked, linked[1:]):
                links[place] = pairs[start:end]
            for place, digest in zip(places, self._digests(a, b, cuts)):
                digests[place] = digest
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in links])]).astype(np.int32)
        kind = np.int32 if self.pair_type == "int" else np.int64
        lists = pa.ListArray.from_arrays(offsets, np.concatenate([*links, np.zeros(0, np.int64)]).astype(kind))
        return pa.RecordBatch.from_arrays([*map(pa.array, columns.values()), pa.array(digests, pa.string()), lists], [*columns, "groups_sha256", "links"])

    def _digests(self, a: Tokens, b: Tokens, cuts: np.ndarray) -> Iterator[str]:
        """The SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2,b3``."""
        groups = [np.searchsorted(cuts, side.ends) for side in (a, b)]
        last = [np.append(np.diff(group) > 0, True) for group in groups]
        closing = np.zeros(len(b.ends), bool)
        closing[np.cumsum(b.counts) - 1] = True
        marks = [np.where(last[0], 1, 0), np.where(closing, 3, np.where(last[1], 2, 0))]
        most = len(self._written) // 4
        # A token follows all tokens of its own side before it, and the other side's up to its group.
        sizes = [np.concatenate([[0], np.cumsum(np.bincount(group, minlength=len(cuts)))]) for group in groups]
        order = np.empty(len(a.ends) + len(b.ends), np.int64)
        order[np.arange(len(a.ends)) + sizes[1][groups[0]]] = a.ids.to_numpy() + most * marks[0]
        order[np.arange(len(b.ends)) + sizes[0][groups[1] + 1]] = b.ids.to_numpy() + most * marks[1]
        written = self._written.take(pa.array(order))
        _, offsets, data = written.buffers()
        at = np.frombuffer(offsets, np.int64)[np.concatenate([[0], np.cumsum(a.counts + b.counts)])]
        data = memoryview(data)
        return (hashlib.sha256(data[start:end]).hexdigest() for start, end in zip(at, at[1:]))


def in_parts(batch: pa.RecordBatch, column: int, most: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts whose values in ``column`` have ``most`` bytes or list entries; a longer one is alone."""
    values = batch.column(column)
    sizes = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
    start = total = 0
    for i, size in enumerate(pc.fill_null(sizes, 0).to_pylist()):
        if i > start and total + size > most:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    yield batch.slice(start)


def aligned_by(aligner: Callable[[], Aligner]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The task that aligns (``doc_id``, ``text``) rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_parts(batch, 1, BATCH_BYTES):
                rows = aligner().align(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), *rows.columns], ["doc_id", *rows.schema.names])

    return run


def counted_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair of ids is linked in the rows of one task."""
    total = None
    for batch in batches:
        for part in in_parts(batch, 0, BATCH_BYTES):
            pairs = pc.list_flatten(part.column(0)).cast(pa.int64())
            new = pa.table({"pair": pairs, "n": pa.repeat(1, len(pairs))})
            total = new if total is None else pa.concat_tables([total, new])
            total = total.group_by("pair", use_threads=False).aggregate([("n", "sum")]).rename_columns(["pair", "n"])
    if total is not None:
        yield from total.to_batches()


def align_texts(docs: DataFrame, first: ByteLevel | Pieces, second: ByteLevel | Pieces) -> tuple[DataFrame, DataFrame]:
    """Per document (``doc_id``, ``text``) its alignment, and per pair of ids (``a``, ``b``) its corpus-wide count.

    ``best`` marks the pairs whose count is the highest of their second id.
    """
    aligner = Aligner(first, second)
    width = aligner.width
    shared = docs.sparkSession.sparkContext.broadcast(aligner)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<{aligner.pair_type}>"
    documents = stored(docs.select("doc_id", "text").mapInArrow(aligned_by(lambda: shared.value), schema))
    partial = documents.select("links").mapInArrow(counted_links, "pair long, n long")
    counts = partial.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("b", F.expr(f"pair % {width}"))
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))
    counts = counts.join(highest, "b").select(F.expr(f"pair DIV {width}").cast("int").alias("a"), F.col("b").cast("int").alias("b"), "n", (F.col("n") == F.col("highest")).alias("best"), "pair")
    return documents, stored(counts)


def with_counts(documents: DataFrame, counts: DataFrame) -> DataFrame:
    """The aligned documents with ``n_best`` and ``count_sum`` over their links."""
    table = counts.select("pair", "n", "best").orderBy("pair").toPandas()
    shared = documents.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in table])
    names, links_at = [c for c in documents.columns if c != "links"], documents.columns.index("links")

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for batch in (part for whole in batches for part in in_parts(whole, links_at, BATCH_BYTES)):
            links = batch.column(links_at)
            at = np.searchsorted(pairs, pc.list_flatten(links).to_numpy())
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(links).to_numpy())])
            sums = [np.diff(np.concatenate([[0], np.cumsum(values[at], dtype=np.int64)])[ends]) for values in (best, n)]
            yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(c)) for c in names), *map(pa.array, sums)], [*names, "n_best", "count_sum"])

    kinds = ", ".join(f"{c} {documents.schema[c].dataType.simpleString()}" for c in names)
    return documents.mapInArrow(summed, f"{kinds}, n_best long, count_sum long")


def aligned_tokens(spark: SparkSession, data_dir: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """How well two public tokenizers agree on every document."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    sides = ByteLevel(tokenizer_file(first, "byte_bpe_50k.json")), Pieces(tokenizer_file(second, "piece_bpe_32k.model"))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return with_counts(*align_texts(docs, *sides)).select(columns)
