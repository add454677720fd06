"""Words of a text as bytes, for counting.

Letters, code points beyond ASCII and, if asked, digits make up words; everything else
parts them.  A-Z is lower-cased.  UTF-8 never uses an ASCII byte within another code
point, so texts can be cut where they lie, as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of a text that are cut into words at a time.
BLOCK = 1 << 20


def _spaced(letters: bytes) -> bytes:
    """A translation that keeps ``letters`` and bytes beyond ASCII, lower-cased, and turns the rest into spaces."""
    return bytes(b + 32 if 0x41 <= b <= 0x5A else b if b in letters or b > 0x7F else 0x20 for b in range(256))


LETTERS = _spaced(bytes(range(0x61, 0x7B)))
LETTERS_AND_DIGITS = _spaced(bytes(range(0x61, 0x7B)) + bytes(range(0x30, 0x3A)))


def as_bytes(column: str) -> Column:
    """A text column as its UTF-8 bytes; NULL counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def word_lists(text: bytes, kept: bytes) -> Iterator[list[bytes]]:
    """The words of ``text`` in order, a block of it at a time; ``kept`` is one of the translations above."""
    text = text.translate(kept)
    at = 0
    while at < len(text):
        end = text.find(b" ", at + BLOCK)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end
