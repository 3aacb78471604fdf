"""Words and word n-grams of whole Arrow text columns, hashed with NumPy.

Texts are handled as UTF-8 bytes in blocks of whole documents, so a batch
needs memory for one block at a time (or for one document, if that is
longer).  A word is a run of bytes other than the ASCII blanks
``\\x20 \\x09-\\x0D``; as every byte of a multi-byte character is above 0x7F,
splitting bytes and splitting characters agree.

A word's hash is a polynomial over its bytes modulo 2**64, read off running
sums, then mixed; two different words or n-grams share a hash with a chance
of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BLANKS = b" \t\n\x0b\x0c\r"

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240917)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) \
    + np.uint64(1)
# first character and the one after the last, by turns: scripts written without blanks, and their punctuation
_UNSPACED = np.array([0x0E00, 0x0F00, 0x1000, 0x10A0, 0x1780, 0x1800, 0x3005, 0x3008, 0x3040, 0x3100, 0x3400, 0x4DC0,
                      0x4E00, 0xA000, 0xF900, 0xFB00, 0xFF66, 0xFFA0, 0x20000, 0x40000])
_WIDE_MARKS = np.array([0x3000, 0x3005, 0x3008, 0x3040, 0xFF01, 0xFF10, 0xFF1A, 0xFF21, 0xFF3B, 0xFF41, 0xFF5B, 0xFF66])
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order; for many hashes far quicker
    than ``np.unique``, which builds a hash table."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


@dataclass(frozen=True)
class Alphabet:
    """Which bytes separate words and how bytes are read before hashing."""

    blank: np.ndarray
    value: np.ndarray
    characters: bool = False


def alphabet(lower: bool = False, letters_only: bool = False, characters: bool = False) -> Alphabet:
    """``lower`` reads A-Z as a-z; ``letters_only`` also splits at ASCII
    characters that are neither letters nor digits; ``characters`` takes each
    character of a script without blanks, such as Chinese or Thai, as a word
    and splits at the wide punctuation of such scripts."""
    codes = np.arange(256)
    blank = np.isin(codes, np.frombuffer(BLANKS, np.uint8))
    if letters_only:
        blank |= (codes < 128) & ~np.array([chr(c).isalnum() for c in codes])
    upper = (codes >= 65) & (codes <= 90)
    return Alphabet(blank, _BYTE_VALUES[np.where(upper & lower, codes + 32, codes)], characters)


@dataclass
class Block:
    """The words of consecutive rows ``first .. first + len(bounds) - 1``.

    Row ``i`` has the words ``bounds[i]:bounds[i + 1]``; ``starts`` and
    ``ends`` are byte positions in ``data``, ``hashes`` the words' hashes."""

    first: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    def rows(self) -> int:
        return len(self.bounds) - 1

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words within a row, and their bounds by row."""
        count = np.maximum(np.diff(self.bounds) - (n - 1), 0)
        bounds = np.concatenate([[0], np.cumsum(count)])
        if not len(self.hashes) or not bounds[-1]:
            return np.zeros(0, np.uint64), bounds
        whole = self.hashes[: len(self.hashes) - n + 1].copy()
        for k in range(1, n):
            whole *= np.uint64(_BASE)
            whole += self.hashes[k : len(self.hashes) - n + 1 + k]
        at = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1] - bounds[:-1], count)
        return mix(whole[at]), bounds


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), at


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets from 0) of consecutive whole rows, about
    ``BLOCK_BYTES`` at a time.  NULL texts count as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    data, offsets = _buffers(texts)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def _split_characters(data: np.ndarray, word: np.ndarray, edge: np.ndarray) -> None:
    """Sets an edge on both sides of each character of a script without blanks
    and takes wide punctuation out of the words."""
    at = np.flatnonzero(data >= 0xE0)
    if not len(at):
        return
    size = np.where(data[at] >= 0xF0, 4, 3)
    code = data[at].astype(np.int64) & np.where(size == 4, 0x07, 0x0F)
    for k in (1, 2, 3):
        code = np.where(k < size, code << 6 | data[np.minimum(at + k, len(data) - 1)] & 0x3F, code)
    alone = np.searchsorted(_UNSPACED, code, side="right") % 2 == 1
    edge[at[alone]] = edge[(at + size)[alone]] = True
    marks = at[np.searchsorted(_WIDE_MARKS, code, side="right") % 2 == 1]
    for k in range(3):
        word[marks + k] = False


def word_blocks(texts: pa.Array, how: Alphabet) -> Iterator[Block]:
    """The hashed words of a text column, block by block."""
    for first, data, offsets in text_blocks(texts):
        word = ~how.blank[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        if how.characters:
            _split_characters(data, word, edge)
        before = np.concatenate([[False], word[:-1]]) if len(data) else word
        after = np.concatenate([word[1:], [False]]) if len(data) else word
        starts = np.flatnonzero(word & (edge[:-1] | ~before))
        ends = np.flatnonzero(word & (edge[1:] | ~after)) + 1
        running = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(how.value[data] * _powers_of(_BASE, len(data)), out=running[1:])
        hashes = mix((running[ends] - running[starts]) * _powers_of(_BASE_INVERSE, len(data) + 1)[starts])
        yield Block(first, data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes)
