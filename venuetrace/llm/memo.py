"""What a Python worker remembers of words, within a bound."""

from __future__ import annotations

from collections.abc import Set
from typing import Any


class Memo(dict):
    """Values of the keys used lately. At most ``2 * limit`` stay, and the keys of one call of ``missing``.

    When ``limit`` keys are held, they become the older half. Keys that are asked for
    again return from it, and the others go when the next half is full.
    """

    def __init__(self, limit: int):
        super().__init__()
        self.limit, self.older = limit, {}

    def missing(self, keys: Set[Any]) -> set:
        """Those of ``keys`` that have no value yet; the caller adds them."""
        if len(self) > self.limit:
            self.older = dict(self)
            self.clear()
        # Set methods would go through the whole memo here, and not only through the keys.
        absent = {key for key in keys if key not in self}
        again = {key for key in absent if key in self.older}
        for key in again:
            self[key] = self.older[key]
        return absent - again
