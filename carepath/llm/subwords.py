"""Hashed subwords of texts and words, as numpy arrays."""

from __future__ import annotations

import functools

import numpy as np

SPACE = 32
CHUNK = 1 << 20  # characters looked at together


@functools.cache
def _letters() -> np.ndarray:
    """Every code point that is a letter as itself, all others as a space."""
    letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return np.where(letter, np.arange(0x110000), SPACE).astype(np.uint32)


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def mixed(values: np.ndarray, buckets: int) -> np.ndarray:
    """Spread 32-bit values over a power of two of buckets."""
    values = values * np.uint32(0x9E3779B1)
    values ^= values >> np.uint32(15)
    return (values * np.uint32(0x85EBCA77)) >> np.uint32(32 - int(buckets).bit_length() + 1)


def grams(letters: np.ndarray, size: int, buckets: int) -> np.ndarray:
    """Buckets of all runs of ``size`` characters with no space inside; one may
    stand at either end, as the edge of a word."""
    n = len(letters) - size + 1
    if n <= 0:
        return np.empty(0, np.uint32)
    value, inside = np.full(n, size, np.uint32), np.ones(n, bool)
    for i in range(size):
        value = value * np.uint32(0x01000193) + letters[i:i + n]
        if 0 < i < size - 1:
            inside &= letters[i:i + n] != SPACE
    inside &= (letters[:n] != SPACE) | (letters[size - 1:] != SPACE)
    return mixed(value[inside], buckets)


def subword_counts(text: str | None, sizes: tuple[int, ...], buckets: int) -> np.ndarray | None:
    """How often each bucket occurs in a whole text; None if it has no letters."""
    counts, found, edge = np.zeros(buckets), False, max(sizes) - 1
    text = f" {text.lower()} " if text else ""
    for start in range(0, len(text), CHUNK):
        letters = _letters()[codes(text[max(0, start - edge):start + CHUNK])]
        found |= bool((letters != SPACE).any())
        for size in sizes:
            # A chunk begins with just enough of the one before for runs that cross the border.
            counts += np.bincount(grams(letters[edge - size + 1 if start else 0:], size, buckets), minlength=buckets)
    return counts if found else None
