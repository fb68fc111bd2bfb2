"""Weighted MinHash signatures of word-run multisets (BagMinHash).

A run of words that a text has c times stands for the weights up to c.  The
weights are discretised into blocks that double in width (up to 1, 2, 4, ...),
and each block of each run owns a Poisson process of points.  A block wholly
below c gives all its points; in the one that holds c, a point belongs to a
weight found by halving the block, and counts if that weight is below c.  Every
point falls into one of the registers, which keeps its smallest point.  Two
texts share a register with the probability of their weighted Jaccard
similarity, exactly.

Only points that can still be the smallest of some register are generated: each
process stops at a limit that follows from the text's total weight.
"""

from __future__ import annotations

import numpy as np

from tidewater.llm.textarrays import mixed

REGISTERS = 256


def multisets(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (owner, value) pairs and how often each occurs."""
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    return owner[first], values[first], np.diff(np.append(first, len(values)))


def processes(owner: np.ndarray, values: np.ndarray, counts: np.ndarray):
    """One process per block that a count reaches: owner, seed, width, and the
    share of the block that lies below the count."""
    found = []
    level, low, width = 0, 0, 1
    while len(owner):
        share = np.minimum((counts - low) / width, 1.0)
        found.append((owner, mixed(values + np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1)),
                      np.full(len(owner), float(width)), share))
        low, width, level = low + width, max(1, low + width), level + 1
        more = counts > low
        owner, values, counts = owner[more], values[more], counts[more]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def signatures(owner: np.ndarray, values: np.ndarray, texts: int) -> np.ndarray:
    """``texts`` x REGISTERS smallest points.  ``owner``: text of each word-run
    hash in ``values``.  A text without any keeps infinite registers."""
    smallest = np.full(texts * REGISTERS, np.inf)
    if not len(owner):
        return smallest.reshape(texts, REGISTERS)
    owner, values, counts = multisets(owner, values)
    weight = np.bincount(owner, weights=counts, minlength=texts)
    reach = np.log(REGISTERS) + 3
    everything = processes(owner, values, counts)
    while len(everything[0]):
        doc, seed, width, share = everything
        limit = reach * REGISTERS / np.maximum(weight, 1)
        at = np.zeros(len(doc))
        step = 0
        while len(doc):
            step += 1
            bits = mixed(seed + np.uint64(step * 0xD1342543DE82EF95 & (1 << 64) - 1))
            at = at - np.log((bits >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54) / width
            near = at < limit[doc]
            doc, seed, width, share, at, bits = (x[near] for x in (doc, seed, width, share, at, bits))
            other = mixed(bits)
            counted = (other >> np.uint64(11)).astype(np.float64) * 2.0**-53 < share
            slot = doc * REGISTERS + (other & np.uint64(REGISTERS - 1)).astype(np.int64)
            np.minimum.at(smallest, slot[counted], at[counted])
        # A text with an empty register goes on to a farther limit.
        short = np.isinf(smallest.reshape(texts, REGISTERS)).any(axis=1)
        again = short[everything[0]]
        everything = tuple(x[again] for x in everything)
        reach *= 2
    return smallest.reshape(texts, REGISTERS)


def similarities(pairs: int, left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Exact weighted Jaccard similarity of each pair; ``left`` and ``right``
    hold the pair's number and the hash of every word run of its two texts."""
    owner, values, both = multisets(np.concatenate([left[0], right[0]]), np.concatenate([left[1], right[1]]))
    one = np.zeros(len(both), dtype=np.int64)
    mine = multisets(*left)
    # Both lists are sorted in the same way, so left runs are found in order.
    at = np.searchsorted(pack(owner, values), pack(mine[0], mine[1]))
    one[at] = mine[2]
    shared = np.bincount(owner, weights=np.minimum(one, both - one), minlength=pairs)
    union = np.bincount(owner, weights=np.maximum(one, both - one), minlength=pairs)
    return shared / np.maximum(union, 1)


def pack(owner: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Pairs as one sortable column of records."""
    rows = np.empty(len(owner), dtype=[("owner", ">u8"), ("value", ">u8")])
    rows["owner"], rows["value"] = owner, values
    return rows.view("S16") if len(rows) else np.zeros(0, "S16")
