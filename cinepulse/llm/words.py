"""Hashed words of whole texts as numpy arrays, without a Python loop over words."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)

#: Bytes that belong to words: ASCII letters and digits, and all of a non-ASCII character.
_WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, kept for the next call."""
    if "base" not in _powers or len(_powers["base"]) < size:
        for name, factor in (("base", _BASE), ("inverse", _INVERSE)):
            steps = np.full(max(size, 1 << 16), factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["base"], _powers["inverse"]


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every lower-cased word of ``texts`` in order, and each text's number of words."""
    encoded = [t.lower().encode("utf-8", "replace") for t in texts]
    raw = np.frombuffer(b" ".join([b"", *encoded, b""]), np.uint8)
    inside = _WORD_BYTES[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    base, inverse = _power_tables(len(raw))
    running = np.cumsum((raw + np.uint64(1)) * base[:len(raw)], dtype=np.uint64)
    hashes = (running[ends - 1] - running[starts - 1]) * inverse[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= _MIX
    hashes ^= hashes >> np.uint64(29)
    text_ends = np.cumsum([len(e) + 1 for e in encoded]) if encoded else np.zeros(0, np.int64)
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def padded_buckets(texts: list[str], buckets: int, padding: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash buckets (1 to ``buckets`` - 1) of all words, with ``padding`` zeros after every text.

    Also returns where each text starts and its number of words.
    """
    hashes, counts = hashed_words(texts)
    starts = np.cumsum(counts + padding) - counts - padding
    stream = np.zeros(int(counts.sum()) + padding * len(texts), np.int64)
    places = np.arange(len(hashes)) + np.repeat(np.arange(len(texts)) * padding, counts)
    stream[places] = 1 + (hashes % np.uint64(buckets - 1)).astype(np.int64)
    return stream, starts, counts
