"""Exact byte-pair merging with the vocabulary of a public tokenizer file.

A tokenizer file in the JSON format of the ``tokenizers`` library names its
vocabulary, its merges and its special tokens. ``Merges`` applies the merges
to one piece of text; the operators built on it decide how a text is split.
"""

from __future__ import annotations

import heapq
import json
import os
from dataclasses import dataclass


def tokenizer_file(path: str | None, name: str) -> str:
    """``path`` if given, else ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    shown = {b: chr(b) for b in printable}
    for b in range(256):
        if b not in shown:
            shown[b] = chr(256 + len(shown) - len(printable))
    return [shown[b] for b in range(256)]


@dataclass
class Merges:
    """Vocabulary and merge order; ``suffix`` marks the last symbol of a piece."""

    vocab: dict[str, int]
    ranks: dict[tuple[int, int], tuple[int, int]]
    suffix: str
    special: dict[str, int]

    @classmethod
    def load(cls, path: str) -> Merges:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        ranks = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            ranks[vocab[left], vocab[right]] = rank, vocab[left + right]
        return cls(vocab, ranks, suffix, {t["content"]: t["id"] for t in spec["added_tokens"]})

    def encode(self, piece: str) -> list[int]:
        """Ids of a piece given in the byte alphabet: the lowest-ranked pair merges first, leftmost among equals."""
        if not piece:
            return []
        ids = [self.vocab[c] for c in piece[:-1]] + [self.vocab[piece[-1] + self.suffix]]
        if len(ids) > 40:
            return self._encode_long(ids)
        rank_of, none = self.ranks.get, (len(self.ranks), -1)
        found = [rank_of(pair, none) for pair in zip(ids, ids[1:])]
        while found:
            best = min(found)
            if best is none:
                break
            i = found.index(best)
            ids[i : i + 2] = [best[1]]
            del found[i]
            if i:
                found[i - 1] = rank_of((ids[i - 1], best[1]), none)
            if i < len(found):
                found[i] = rank_of((best[1], ids[i + 1]), none)
        return ids

    def _encode_long(self, ids: list[int]) -> list[int]:
        """The same merges with a heap of pairs, for pieces of any length."""
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(*found, i, ids[i], ids[i + 1]) for i in range(n - 1) if (found := self.ranks.get((ids[i], ids[i + 1])))]
        heap = [(rank, i, merged, a, b) for rank, merged, i, a, b in heap]
        heapq.heapify(heap)
        while heap:
            _, i, merged, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = merged, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for left in (before[i], i):
                if left >= 0 and (right := after[left]) < n and (found := self.ranks.get((ids[left], ids[right]))):
                    heapq.heappush(heap, (found[0], left, found[1], ids[left], ids[right]))
        return [x for x in ids if x >= 0]
