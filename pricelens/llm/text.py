"""Text helpers shared by the corpus operators: columns for Spark, character arrays for numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLANKS = r"[\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; all other characters stay as they are."""
    return F.translate(text, UPPER, UPPER.lower())


def id_remainder(id_col: Column, n: int) -> Column:
    """CRC-32 of the id's text modulo `n`; a null id counts as the empty text."""
    return F.pmod(F.crc32(F.coalesce(id_col.cast("string"), F.lit(""))), F.lit(n))


def blocks(texts: list[str | None], max_chars: int = 2_000_000) -> Iterator[list[str]]:
    """Consecutive runs of whole texts with about `max_chars` characters; null reads as empty."""
    block, size = [], 0
    for t in texts:
        t = t or ""
        if block and size + len(t) > max_chars:
            yield block
            block, size = [], 0
        block.append(t)
        size += len(t)
    if block:
        yield block


@lru_cache(maxsize=2)
def _character_table(letters_only: bool) -> np.ndarray:
    test = str.isalpha if letters_only else (lambda c: not c.isspace())
    return np.fromiter((test(chr(i)) for i in range(0x110000)), dtype=bool, count=0x110000)


def _lower(text: str) -> str:
    """Lower case with one character for each, so that offsets hold."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


class Tokens:
    """The tokens of a block of texts as flat arrays.

    A token is a run of letters (`letters_only`) or of characters other than white space, in
    lower case. `codes` holds all code points with 0 between tokens, `starts` and `sizes`
    locate the tokens in it, and `offsets[d]:offsets[d + 1]` are the tokens of text `d`.
    """

    def __init__(self, texts: list[str], letters_only: bool):
        parts = [_lower(t) for t in texts]
        ends = np.cumsum([len(p) + 1 for p in parts])
        codes = np.frombuffer(("\n".join(parts) + "\n").encode("utf-32-le", "surrogatepass"), "<u4")
        inside = _character_table(letters_only)[codes]
        edge = np.diff(inside.astype(np.int8), prepend=np.int8(0))
        self.codes = np.where(inside, codes, 0).astype(np.uint64)
        self.starts = np.flatnonzero(edge == 1)
        self.sizes = np.flatnonzero(edge == -1) - self.starts
        self.text_ends = ends
        self.offsets = np.concatenate([[0], np.searchsorted(self.starts, ends)])

    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of every token."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        first = np.zeros(len(self.codes), np.int64)
        first[self.starts] = np.diff(self.starts, prepend=0)
        position = np.arange(len(self.codes)) - np.cumsum(first)
        return np.add.reduceat(self.codes * _powers()[position % 1024], self.starts)

    def prefix_hashes(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every token's first `n` characters, and whether the token has that many."""
        long_enough = self.sizes >= n
        at = np.where(long_enough, self.starts, 0)
        total = np.zeros(len(at), np.uint64)
        for j in range(n):
            total += self.codes[np.minimum(at + j, len(self.codes) - 1)] * _powers()[j]
        return total, long_enough

    def gram_hashes(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all character n-grams within tokens, one boundary included on either side,
        and the position in `codes` of each."""
        c = np.concatenate([[np.uint64(0)], self.codes])
        size = len(c) - n + 1
        if size <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total, whole = np.zeros(size, np.uint64), np.ones(size, bool)
        for j in range(n):
            total += c[j:j + size] * _powers()[j]
            if 0 < j < n - 1:
                whole &= c[j:j + size] != 0
        at = np.flatnonzero(whole)
        return total[at], at


@lru_cache(maxsize=1)
def _powers() -> np.ndarray:
    return np.cumprod(np.full(1024, 0x9E3779B97F4A7C15, np.uint64))


def buckets(hashes: np.ndarray, kind: int, bits: int) -> np.ndarray:
    """Spread 64-bit hashes of one feature kind over 2**bits buckets."""
    mixed = (hashes ^ np.uint64(kind * 0x632BE59BD9B4E019 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return ((mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - bits)).astype(np.int64)
