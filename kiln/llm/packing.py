"""Harmonic packing of tokenized documents into training sequences.

A sequence holds ``CAPACITY`` tokens.  Lengths fall into classes by the reciprocal
of their share of it: k pieces of class k fill a sequence.  A document is cut into
the largest pieces of the form CAPACITY // k, so that k of them leave next to no room,
and a tail shorter than ``SHORTEST``.  Every task fills the sequences of each class on
its own, so nothing is shuffled; what is left of unfilled classes at its end goes,
longest first, into the fullest sequence with room.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, repeat
from string import punctuation
from threading import Timer
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from kiln.llm.workers import give_back, giving_back

CAPACITY = 4096
SHORTEST = 64
END_OF_DOCUMENT = 2
# Bytes of memory for words whose token ids a Python worker remembers, what a word takes besides
# its letters, characters tokenized at a time, and pieces and tokens handed over at a time.
MEMORY = 260_000_000
WORD = 150
BLOCK = 1 << 19
ROWS = 4096
TOKENS = 1 << 20
# Seconds without a task after which a worker forgets them, since other jobs use its memory too.
IDLE = 3
# How the vocabulary marks a token that ends a word, and words tokenized in one line.
WORD_END = "</w>"
LINE = 100
# The last letter up to which lower-casing in Python is all that the tokenizer does to a word of letters.
LATIN = "\xff"
# The tokenizer reads these as white space that str.split() does not, or the reverse.
UNUSUAL_SPACES = ("\x1c", "\x1d", "\x1e", "\x1f")


class Piece(NamedTuple):
    doc_id: object
    start: int
    length: int
    ids: bytes | int
    doc_tokens: int


class WordTokenizer:
    """Token ids of texts for a vocabulary with word ends, which never joins words across white space.

    The ids of a text are then those of its words in a row, so each distinct word needs
    to be tokenized only once per worker."""

    def __init__(self, path: str, memory: int = MEMORY):
        self.memory = memory
        self.tokenizer = Tokenizer.from_file(path)
        # The same vocabulary for words that are normalized already, which takes half the time.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, trim_offsets=False, use_regex=False)])
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.taken = 0
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True

    def _encoded(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _letters(self, words: list[str], tokenizer: Tokenizer) -> dict[str, bytes]:
        """The ids of words of letters alone, tokenized many to a line and told apart by the
        tokens that end a word.  Where their number does not match, because lower-casing has
        split a word, each word of the line is tokenized alone."""
        lines = [words[i : i + LINE] for i in range(0, len(words), LINE)]
        out: dict[str, bytes] = {}
        for line, encoding in zip(lines, tokenizer.encode_batch_fast([" ".join(line) for line in lines], add_special_tokens=False), strict=True):
            ids = np.array(encoding.ids, "<u4")
            ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            if len(ends) == len(line):
                data = ids.tobytes()
                out.update(zip(line, map(data.__getitem__, map(slice, [0, *ends[:-1]], ends)), strict=True))
            else:
                out.update(zip(line, self._encoded(line), strict=True))
        return out

    def _learn(self, words: Iterable[str]) -> None:
        """Remember the ids of ``words``.  Punctuation behind letters is a token of its own,
        but not behind a mark, which lower-casing a dotted capital I leaves at its end.

        Plain lists and dicts of texts keep Python's garbage collector idle, whose passes would take most of the time."""
        words = list(words)
        stems = [word.rstrip(punctuation) for word in words]
        marks = [word[len(stem) :] for word, stem in zip(words, stems, strict=True)]
        mark_ids = dict.fromkeys(marks)
        mark_ids = dict(zip(mark_ids, self._encoded(list(mark_ids)), strict=True))
        latin = [stem.isascii() or max(stem) <= LATIN for stem in stems]
        stems = [stem.lower() if own else stem for stem, own in zip(stems, latin, strict=True)]
        found: dict[str, bytes] = {}
        new: tuple[dict[str, None], dict[str, None]] = {}, {}
        for stem, own in zip(stems, latin, strict=True):
            if stem.isalpha() and (own or stem.lower().isalpha()):
                if stem in self.known:
                    found[stem] = self.known[stem]
                else:
                    new[own][stem] = None
        found |= self._letters(list(new[False]), self.tokenizer)
        found |= self._letters(list(new[True]), self.plain)
        alone = []
        for word, stem, mark in zip(words, stems, marks, strict=True):
            if stem in found:
                self.known[word] = found[stem] + mark_ids[mark] if mark else found[stem]
            else:
                alone.append(word)
        self.known.update(zip(alone, self._encoded(alone), strict=True))

    def ids(self, texts: list[str]) -> list[bytes]:
        """For each text its ids as little-endian unsigned 32-bit numbers."""
        words = [[] if any(c in t for c in UNUSUAL_SPACES) else t.split() for t in texts]
        # Empty where a word is not known yet.  Few are, and only those are looked at one by one.
        found = [list(map(self.known.get, own, repeat(b""))) for own in words]
        gaps = [list(_empty(ids)) for ids in found]
        new = {own[i] for own, at in zip(words, gaps, strict=True) for i in at}
        self.taken += WORD * len(new) + 2 * sum(map(len, new))
        # Looks up the few new words; a set's intersection with a dict would go through all that are remembered.
        met = {word: self.older[word] for word in new if word in self.older}
        self.known.update(met)
        self._learn(new.difference(met))
        for own, ids, at in zip(words, found, gaps, strict=True):
            for i in at:
                ids[i] = self.known[own[i]]
        if self.taken > self.memory // 2:
            # Words that are not met again before the next time are forgotten.
            self.older, self.known, self.taken = self.known, {}, 0
        return [b"".join(ids) if ids or not t else self._encoded([t])[0] for t, ids in zip(texts, found, strict=True)]


def _empty(values: list[bytes]) -> Iterator[int]:
    """Places of the empty values."""
    at = -1
    try:
        while True:
            at = values.index(b"", at + 1)
            yield at
    except ValueError:
        return


@lru_cache(2)
def word_tokenizer(path: str, memory: int) -> WordTokenizer:
    """The worker's own tokenizer for ``path``, which keeps what it has learned from task to task.

    Each core has a task of its own, so threads of the tokenizer would only take memory."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path, memory)


_forgetting: list[Timer] = []


def forget_when_idle() -> None:
    """Drop the worker's tokenizers unless :func:`stay_awake` is called in time."""
    stay_awake()
    _forgetting.append(Timer(IDLE, _forget))
    _forgetting[0].daemon = True
    _forgetting[0].start()


def _forget() -> None:
    word_tokenizer.cache_clear()
    give_back()


def stay_awake() -> None:
    while _forgetting:
        _forgetting.pop().cancel()


def cut_lengths(n: int) -> list[int]:
    """Lengths of the pieces that a document of ``n`` tokens is cut into."""
    out = [CAPACITY] * (n // CAPACITY)
    n %= CAPACITY
    while n >= SHORTEST:
        out.append(CAPACITY // (CAPACITY // (n + 1) + 1))
        n -= out[-1]
    return out + [n] * (n > 0)


def fitted(pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
    """``pieces`` in sequences: longest first, each into the fullest one with room."""
    room: list[tuple[int, int]] = []
    bins: list[list[Piece]] = []
    for piece in sorted(pieces, key=lambda p: -p.length):
        at = bisect_left(room, (piece.length, 0))
        free, which = room.pop(at) if at < len(room) else (CAPACITY, len(bins))
        if which == len(bins):
            bins.append([])
        bins[which].append(piece)
        insort(room, (free - piece.length, which))
    yield from bins


def sequences(documents: Iterable[tuple[object, bytes]], content: Callable[[bytes], bytes | int] = bytes) -> Iterator[list[Piece]]:
    """Full sequences as their classes fill, then those of the rest.  Memory holds at most
    one unfilled sequence per class.  Pieces carry what ``content`` makes of their ids."""
    classes: dict[int, list[Piece]] = defaultdict(list)
    for doc_id, ids in documents:
        start, total = 0, len(ids) // 4
        for length in cut_lengths(total):
            waiting = classes[length]
            waiting.append(Piece(doc_id, start, length, content(ids[4 * start : 4 * (start + length)]), total))
            start += length
            if len(waiting) == CAPACITY // length:
                yield classes.pop(length)
    yield from fitted(chain.from_iterable(classes.values()))


def placed(filled: Iterable[list[Piece]], first: int) -> Iterator[list[tuple]]:
    """Pieces with their sequence's number, from ``first``, and their offset in it, a bounded number of pieces and tokens at a time."""
    rows: list[tuple] = []
    tokens = 0
    for number, pieces in enumerate(filled, first):
        offset = 0
        for piece in pieces:
            rows.append((*piece, number, offset))
            offset += piece.length
        tokens += offset
        if len(rows) >= ROWS or tokens >= TOKENS:
            yield rows
            rows, tokens = [], 0
    if rows:
        yield rows


def pack(docs: DataFrame, tokenizer_path: str, checksums: bool = False, memory: int = MEMORY) -> DataFrame:
    """The pieces of all documents with their places in sequences of ``CAPACITY`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Each document is its
    text's token ids followed by ``END_OF_DOCUMENT``, so a NULL or empty text is that one
    token.  Returns doc_id, start and length (the piece's place in its document), ids (its
    tokens as little-endian unsigned 32-bit numbers), doc_tokens, sequence_id and offset (its
    place in the sequence, gapless from 0).  With ``checksums`` the ids stay in the tasks, and
    ids_crc32, their CRC-32, is returned instead.  ``memory`` bounds what each worker remembers of
    words, in bytes; more saves time and changes no result.  Rows that repeat a doc_id are documents of their own.
    """

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, bytes]]:
        tokenizer = word_tokenizer(tokenizer_path, memory)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            names, texts, size = [], [], 0
            for name, text in zip(batch["doc_id"], batch["text"], strict=True):
                names.append(name.as_py())
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= BLOCK:
                    yield from zip(names, (ids + end for ids in tokenizer.ids(texts)), strict=True)
                    names, texts, size = [], [], 0
            yield from zip(names, (ids + end for ids in tokenizer.ids(texts)), strict=True)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stay_awake()
        first = TaskContext.get().partitionId() << 33
        for rows in placed(sequences(tokenized(batches), crc32 if checksums else bytes), first):
            yield _batch(rows, columns)
        forget_when_idle()

    long = pa.int64()
    ids = ("ids_crc32", long) if checksums else ("ids", pa.binary())
    columns = pa.schema([("doc_id", to_arrow_type(docs.schema["doc_id"].dataType)), ("start", long), ("length", long), ids, ("doc_tokens", long), ("sequence_id", long), ("offset", long)])
    return docs.select("doc_id", "text").mapInArrow(giving_back(packed), from_arrow_schema(columns))


def _batch(rows: list[tuple], columns: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), columns.types, strict=True)], schema=columns)
