"""Word shingles of a text as 64-bit hashes, computed with array operations.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return, with A-Z lower-cased.  A shingle is a run of consecutive words.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
# A text is hashed in blocks of about this many bytes, each ending at white space.
BLOCK = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = bytes(range(0x41)) + bytes(range(0x61, 0x7B)) + bytes(range(0x5B, 0x100))


class _Powers:
    """Powers of BASE and of its inverse modulo 2**64, extended as longer blocks come."""

    up = np.zeros(0, np.uint64)
    down = np.zeros(0, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            n = max(n, 1 << 12, 2 * len(cls.up))
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                powers = np.full(n, base, np.uint64)
                powers[0] = 1
                setattr(cls, name, np.multiply.accumulate(powers))
        return cls.up, cls.down


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _block_words(data: bytes) -> np.ndarray:
    line = np.frombuffer(data, np.uint8)
    up, down = _Powers.upto(len(line) + 1)
    word = np.zeros(len(line) + 2, bool)
    word[1:-1] = ~SPACE[line]
    starts = np.flatnonzero(word[1:] & ~word[:-1])
    ends = np.flatnonzero(word[:-1] & ~word[1:])
    sums = np.zeros(len(line) + 1, np.uint64)
    np.cumsum((line.astype(np.uint64) + np.uint64(1)) * up[: len(line)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: str) -> np.ndarray:
    """A hash for each word of ``text``, in order."""
    data = text.encode("utf-8", "replace").translate(LOWER)
    parts, at = [], 0
    while at < len(data):
        end = min(len(data), at + BLOCK)
        while end < len(data) and not SPACE[data[end]]:
            end += 1
        parts.append(_block_words(data[at:end]))
        at = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def shingles(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of ``size`` words, sorted.

    A text with fewer words has one shingle, its whole sequence; one without any word,
    or NULL, has none.
    """
    words = word_hashes(text or "")
    if not len(words):
        return words
    width = min(size, len(words))
    out = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        out = (out ^ words[i : i + len(out)]) * np.uint64(BASE)
        out ^= out >> np.uint64(29)
    out.sort()
    return out[np.concatenate([[True], out[1:] != out[:-1]])]
