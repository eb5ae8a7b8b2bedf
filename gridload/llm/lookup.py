"""Fast look-ups of many 64-bit keys at once."""

from __future__ import annotations

import numpy as np


class Lookup:
    """Values of distinct 64-bit keys.

    A key's hash names a slot, which answers at once unless several keys share it;
    only those are searched for.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.bits = int(len(keys)).bit_length() + 2
        slots = self._slots(self.keys)
        self.slot = np.full(1 << self.bits, -1, dtype=np.int32)
        self.slot[slots] = np.arange(len(keys))
        self.slot[np.flatnonzero(np.bincount(slots.astype(np.int64), minlength=1 << self.bits) > 1)] = -2

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key in ``values``, -1 if it has none."""
        if not len(self.keys):
            return np.full(len(keys), -1, dtype=np.int32)
        at = self.slot[self._slots(keys)]
        shared = np.flatnonzero(at == -2)
        at[shared] = np.minimum(np.searchsorted(self.keys, keys[shared]), len(self.keys) - 1)
        at[self.keys[at] != keys] = -1
        return at
