"""A bounded memory of results that are asked for again and again."""

from __future__ import annotations

from collections.abc import Callable, Hashable


class Memo(dict):
    """``memo[key]`` is ``make(key)``, remembered for the keys of late.

    When ``limit`` results are held they become the older half, from which
    those still in use come back, and the half before them is forgotten.
    """

    def __init__(self, make: Callable[[Hashable], object], limit: int = 400_000):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
