"""Whole columns of text as byte arrays, for Arrow-batched tasks.

``mapInArrow`` hands a task the texts of many documents as one contiguous
UTF-8 buffer.  The helpers here find words, hash them and hash runs of words
for all documents of a buffer at once, so the cost per document is a few
vector operations, not a Python loop.

Every text is sent with one line feed appended (:func:`ended`), so no word can
run from one document into the next.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text that one round of vector operations takes, unless a single
#: text is longer.  Temporary arrays need about 40 times as much memory.
PART_BYTES = 1 << 21

#: Odd multipliers of the polynomial hashes, and their inverses modulo 2**64.
BASE = 0x9E3779B97F4A7C15
STEP = 0xD6E8FEB86659FD93

_powers: dict[str, np.ndarray] = {}


def ended(text) -> Column:
    """The text with one line feed appended; null counts as empty."""
    return F.concat(F.coalesce(text, F.lit("")), F.lit("\n"))


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Lookup table, true for bytes in any of the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


def lowered() -> np.ndarray:
    """Lookup table that maps A-Z to a-z and keeps all other bytes."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


#: ASCII letters (lower-cased), digits and every byte of a non-ASCII character.
WORD_BYTES = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
#: Everything but the blank and the control characters 9 to 13.
NONBLANK_BYTES = ~byte_set((0x20, 0x20), (0x09, 0x0D))


def parts(batches: Iterable[pa.RecordBatch], limit: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose column ``text`` holds at most ``limit``
    bytes, or a single longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, ends = buffer(batch.column("text"))
        at = 0
        while at < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[at] + limit, side="right")) - 1
            stop = min(max(stop, at + 1), batch.num_rows)
            yield batch.slice(at, stop - at)
            at = stop


def buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, and where each text begins in them
    (with the end of the last one)."""
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every run of true values; the last value
    has to be false."""
    flips = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        flips = np.concatenate(([0], flips))
    return flips[0::2], flips[1::2]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def powers(name: str, base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n; kept for the next call."""
    have = _powers.get(name)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16, 2 * len(have) if have is not None else 0), base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _powers[name] = have
    return have[:n]


def byte_values() -> np.ndarray:
    """A random-looking 64-bit value for each byte."""
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def hash_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which :func:`hash_between` gets the hash of any span."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(byte_values()[data] * powers("up", BASE, len(data)), out=sums[1:])
    return sums


def hash_between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    back = powers("down", pow(BASE, -1, 1 << 64), len(sums))
    return mixed((sums[ends] - sums[starts]) * back[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for each span; it depends on the
    bytes of the span only, not on where it lies."""
    return hash_between(hash_sums(data), starts, ends)


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of every ``k`` consecutive word hashes (``len(words) - k + 1``
    of them)."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = words[:n].copy()
    for j in range(1, k):
        total *= np.uint64(STEP)
        total += words[j : j + n]
    return mixed(total)


def winnowed(values: np.ndarray, owner: np.ndarray, k: int) -> np.ndarray:
    """Mark the smallest of every ``k`` consecutive values of one owner (the
    last of equal ones).  Equal stretches of values are marked alike."""
    keep = np.zeros(len(values), dtype=bool)
    n = len(values) - k + 1
    if n <= 0:
        return keep
    least = values[:n].copy()
    for j in range(1, k):
        np.minimum(least, values[j : j + n], out=least)
    where = np.zeros(n, dtype=np.int64)
    for j in range(k):
        where[values[j : j + n] == least] = j
    keep[(np.arange(n) + where)[owner[:n] == owner[k - 1 :]]] = True
    return keep


def sequence_hashes(words: np.ndarray, first: np.ndarray, name: str, base: int) -> np.ndarray:
    """A hash of the words from each ``first[i]`` up to ``first[i + 1]``, in
    their order; 0 where there are none.  ``name`` and the odd ``base`` choose
    one of many independent hashes."""
    counts = np.diff(first)
    found = np.zeros(len(counts), dtype=np.uint64)
    some = counts > 0
    if some.any():
        place = np.arange(first[-1] - first[0]) - np.repeat(first[:-1] - first[0], counts)
        scaled = words[first[0] : first[-1]] * powers(name, base, int(counts.max()))[place]
        found[some] = mixed(np.add.reduceat(scaled, first[:-1][some] - first[0]) + counts[some].astype(np.uint64))
    return found


class Words:
    """The words of all texts of a part: ``starts`` and ``ends`` in ``data``,
    their ``hashes``, and ``first``: the number of each text's first word (with
    the number of all words at the end)."""

    def __init__(self, column: pa.Array, kind: np.ndarray = WORD_BYTES):
        raw, self.texts = buffer(column)
        self.data = lowered()[raw]
        self.starts, self.ends = runs(kind[self.data])
        self.hashes = span_hashes(self.data, self.starts, self.ends)
        self.first = np.searchsorted(self.starts, self.texts)

    def text_of(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def word(self, i: int) -> str:
        return self.data[self.starts[i] : self.ends[i]].tobytes().decode("utf-8", "replace")

    def grams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of k words inside one text, and the number of
        the first word of each."""
        hashes = gram_hashes(self.hashes, k)
        text = self.text_of()
        at = np.flatnonzero(text[: len(hashes)] == text[k - 1 :]) if len(hashes) else np.zeros(0, np.int64)
        return hashes[at], at
