"""A bounded cache for values that are computed word by word."""

from __future__ import annotations

from collections.abc import Callable


class Recent(dict):
    """``recent[key]`` computes a missing value and keeps about ``size`` to ``2 * size`` of them.

    Full generations are set aside and dropped one later, so words in
    steady use stay while memory stays bounded.
    """

    def __init__(self, compute: Callable, size: int = 120_000):
        super().__init__()
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, key):
        value = self.older[key] if key in self.older else self.compute(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
