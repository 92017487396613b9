"""Results kept from one text to the next, within a bound of bytes."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from sys import getsizeof

MOST_BYTES = 24 << 20
# What an entry takes in the table besides its key and value.
ENTRY_BYTES = 60


class Kept(dict):
    """Values of `compute`, worked out on first use.

    The table takes about `most_bytes`, whatever it is asked for.  When half of
    that is full, the half before it goes, save for what was used since.
    Entries over a hundredth of the bound are not kept.
    """

    def __init__(self, compute: Callable, most_bytes: int = MOST_BYTES):
        super().__init__()
        self.compute, self.half = compute, most_bytes // 2
        self.older: dict[Hashable, object] = {}
        self.taken = 0

    def __missing__(self, key: Hashable):
        value = self.older.pop(key, None)
        if value is None:
            value = self.compute(key)
        size = getsizeof(key) + getsizeof(value) + ENTRY_BYTES
        if size <= self.half // 50:
            if self.taken + size > self.half:
                self.older, self.taken = dict(self), 0
                self.clear()
            self[key] = value
            self.taken += size
        return value
