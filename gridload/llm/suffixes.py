"""Suffix arrays of byte strings by two-stage sorting, as NumPy array passes.

Only suffixes that are smaller than the next one and follow a larger one are sorted
directly. All others are put in order by going through the buckets of equal first
letters: a sorted suffix gives the place of the one that starts a letter earlier.
"""

from __future__ import annotations

import numpy as np

_PAD = 511  # greater than every letter; a letter and padding fit in nine bits


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the last one counts as such."""
    step = np.append(np.sign(np.diff(text.astype(np.int16))), 1)
    places = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(places[::-1])[::-1]] > 0


def _dense(*keys: np.ndarray) -> np.ndarray:
    """Ranks from 0 of pairs of keys, equal for equal pairs."""
    order = np.lexsort(keys[::-1])
    change = np.zeros(len(order), dtype=bool)
    for key in keys:
        change[1:] |= np.diff(key[order]) != 0
    ranks = np.empty(len(order), dtype=np.int64)
    ranks[order] = np.cumsum(change)
    return ranks


def _sorted_directly(text: np.ndarray, chosen: np.ndarray, depth: int) -> np.ndarray:
    """The chosen suffixes in order of their first ``depth`` letters.

    Each stretch from one chosen place to the next gets a rank; ranks of 1, 2, 4, ...
    stretches together then follow from pairs of shorter ones.
    """
    ends = np.append(chosen[1:], len(text) - 1)
    ranks = np.zeros(len(chosen), dtype=np.int64)
    offset = 0
    while offset <= min(depth, int((ends - chosen).max(initial=0))):
        key = np.zeros(len(chosen), dtype=np.int64)
        for place in range(offset, offset + 7):
            at = chosen + place
            key = key << 9 | np.where(at <= ends, text[np.minimum(at, len(text) - 1)], _PAD)
        ranks = _dense(ranks, key)
        offset += 7
    together = 1
    while ranks.max(initial=0) + 1 < len(ranks) and 2 * together <= depth:
        ranks = _dense(ranks, np.append(ranks[together:] + 1, np.zeros(min(together, len(ranks)), dtype=np.int64))[:len(ranks)])
        together *= 2
    return chosen[np.argsort(ranks, kind="stable")]


def _induced(text: np.ndarray, wanted: np.ndarray, given: np.ndarray) -> np.ndarray:
    """Order the wanted suffixes, each larger than the next one, by one scan of the buckets.

    ``given`` are the other suffixes needed, in order.
    """
    letters = int(text.max()) + 1
    cuts = np.searchsorted(text[given], np.arange(letters + 1))
    waiting: list[list[np.ndarray]] = [[] for _ in range(letters)]
    done = []
    for letter in range(letters):
        scanned = []
        wave = np.concatenate(waiting[letter]) if waiting[letter] else given[:0]
        while len(wave):  # runs of one letter reach back within the bucket
            done.append(wave)
            scanned.append(wave)
            before = wave[wave > 0] - 1
            wave = before[(text[before] == letter) & wanted[before]]
        scanned.append(given[cuts[letter]:cuts[letter + 1]])
        before = np.concatenate(scanned)
        before = before[before > 0] - 1
        before = before[wanted[before] & (text[before] > letter)]
        first = text[before]
        order = np.argsort(first, kind="stable")
        places = np.flatnonzero(np.append(True, np.diff(first[order]) != 0)) if len(order) else []
        for part in np.split(before[order], places[1:]) if len(order) else ():
            waiting[text[part[0]]].append(part)
    return np.concatenate(done) if done else given[:0]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of ``text``, whose letters are 0 to 256, in order of their first ``depth`` letters."""
    text = np.append(text.astype(np.int16) + 1, np.int16(0))  # one end, smaller than all else
    small = smaller_than_next(text)
    chosen = np.flatnonzero(small & np.append(False, ~small[:-1]))
    large = _induced(text, ~small, _sorted_directly(text, chosen, depth))
    # The rest is the same scan from the other end, with the order of letters turned round.
    rest = _induced(text.max() - text, small, large[::-1])[::-1]
    # In a bucket of one first letter, suffixes larger than the next one come first.
    both = np.concatenate([large, rest])
    return both[np.argsort(2 * text[both] + small[both], kind="stable")]
