"""A minimal acyclic transducer from words to token ids, kept in one mapped file.

Words are added in byte order and equal tails are shared as soon as they are
final, so the automaton is minimal. Each arc carries the number of words that
sort before its branch; the sum along a word's path is the word's position,
which leads to its ids. The file is mapped, not loaded: all workers of a
machine share its pages.
"""

from __future__ import annotations

import mmap
from array import array
from collections.abc import Iterable

_MAGIC = 0x4C455831


def compile_lexicon(entries: Iterable[tuple[bytes, list[int]]]) -> bytes:
    """The file for distinct non-empty words with their ids, in any order."""
    entries = sorted(entries)
    register: dict[tuple, int] = {}
    states: list[tuple] = []  # (is a word, words below, ((label, state), ...)), by number

    def fix(node: list) -> int:
        final, arcs = node
        key = (final, tuple(arcs))
        if key not in register:
            register[key] = len(states)
            states.append((final, final + sum(states[s][1] for _, s in arcs), key[1]))
        return register[key]

    path: list[list] = [[0, []]]
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            state = fix(path.pop())
            path[-1][1].append((last[len(path) - 1], state))

    for word, _ in entries:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        close(shared)
        path += [[0, []] for _ in word[shared:]]
        path[-1][0] = 1
        last = word
    close(0)
    root = fix(path[0])

    first, labels, targets, skips = array("I"), bytearray(), array("I"), array("I")
    for final, _, arcs in states:
        first.append(len(labels))
        before = final
        for label, state in arcs:
            labels.append(label)
            targets.append(state)
            skips.append(before)
            before += states[state][1]
    first.append(len(labels))
    finals = array("I", (s[0] for s in states))
    offsets, ids = array("I", [0]), array("I")
    for _, tokens in entries:
        ids.extend(tokens)
        offsets.append(len(ids))
    parts = [first, finals, targets, skips, offsets, ids]
    head = array("I", [_MAGIC, root, *map(len, parts)])
    return b"".join([*(p.tobytes() for p in (head, *parts)), labels, bytes(-len(labels) % 4)])


class Lexicon:
    """Looks words up in a mapped lexicon file."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self._map = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
        numbers = memoryview(self._map).cast("I")
        if numbers[0] != _MAGIC:
            raise ValueError(f"{path} is no lexicon file")
        self._root, at = numbers[1], 8
        parts = []
        for size in numbers[2:8]:
            parts.append(numbers[at : at + size])
            at += size
        self._first, self._finals, self._targets, self._skips, self._offsets, self._ids = parts
        self._labels = 4 * at

    def get(self, word: bytes) -> bytes | None:
        """The word's ids as packed 32-bit integers, or None if the word is not in the lexicon."""
        first, labels, find = self._first, self._labels, self._map.find
        state, position = self._root, 0
        for i in range(len(word)):
            arc = find(word[i : i + 1], labels + first[state], labels + first[state + 1]) - labels
            if arc < 0:
                return None
            position += self._skips[arc]
            state = self._targets[arc]
        if not self._finals[state] or not word:
            return None
        return self._ids[self._offsets[position] : self._offsets[position + 1]].tobytes()
