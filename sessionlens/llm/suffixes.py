"""Suffix arrays of byte strings by two-stage sorting, and their adjacent common prefixes."""

from __future__ import annotations

import numpy as np

_PAD = 16


def _words(text: np.ndarray, beyond: int) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts like them; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(beyond + _PAD, np.uint8)])
    return np.ndarray((len(text) + beyond,), ">u8", padded, 0, (1,))


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """For each suffix, whether it sorts before the one that starts a byte later."""
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    rises = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
    return np.repeat(rises, np.diff(ends, prepend=-1))


def _sorted_directly(words: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """``places`` in the order of their first ``depth`` bytes; only ties are looked at further."""
    first = words[places].astype(np.uint64)
    order = np.argsort(first, kind="stable")
    places, first = places[order], first[order]
    tied = np.append(False, first[1:] == first[:-1])  # with the place before
    for at in range(8, depth, 8):
        open_ = np.flatnonzero(tied | np.append(tied[1:], False))
        if not len(open_):
            break
        group = np.cumsum(~tied)[open_]
        found, held = words[places[open_] + at].astype(np.uint64), places[open_]
        order = np.lexsort((found, group))
        places[open_], found = held[order], found[order]
        tied[open_] &= np.append(False, found[1:] == found[:-1])
    return places


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` (bytes), sorted by their first ``depth`` bytes at least.

    Only suffixes smaller than their successor are compared.  The rest follow from one
    scan over the buckets of first bytes: a suffix that is larger than its successor comes
    in its own bucket in the order in which the scan meets the successors.
    """
    if not len(text):
        return np.zeros(0, np.int64)
    compared = _sorted_directly(_words(text, depth), np.flatnonzero(smaller_than_next(text)), depth)
    cuts = np.searchsorted(text[compared], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([len(text) - 1]))
    buckets = []
    for byte in range(256):
        found = []
        while waiting[byte]:  # a run of one byte leads back into its own bucket
            met = np.concatenate(waiting[byte])
            found.append(met)
            before = met[met > 0] - 1
            before = before[text[before] == byte]
            waiting[byte] = [before] if len(before) else []
        bucket = np.concatenate([*found, compared[cuts[byte] : cuts[byte + 1]]])
        buckets.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        own = text[before]
        before = before[np.argsort(own, kind="stable")]
        counts = np.bincount(own, minlength=256)
        for other, part in zip(np.flatnonzero(counts), np.split(before, np.cumsum(counts[counts > 0])[:-1])):
            waiting[other].append(part)
    return np.concatenate(buckets).astype(np.int64)


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Bytes that each suffix in ``order`` shares with the one before it, up to ``most``; 0 for the first."""
    words = _words(text, most)
    shared = np.zeros(len(order), np.int64)
    left = np.arange(1, len(order))
    for at in range(0, most, 8):
        differ = words[order[left] + at].astype(np.uint64) ^ words[order[left - 1] + at].astype(np.uint64)
        shared[left] += sum((differ >> np.uint64(56 - 8 * i)) == 0 for i in range(8))
        left = left[differ == 0]
    return np.minimum(shared, most)
