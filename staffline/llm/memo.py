"""A bounded memory of computed values."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """Computes missing values with ``compute`` and holds about ``limit`` of them.

    Values that were not asked for while half of the limit was filled anew are
    forgotten first.
    """

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key):
        if len(self) >= self.limit // 2:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self[key] = value
        return value
