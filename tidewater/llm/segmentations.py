"""Sampling distinct segmentations of texts from lattices of word pieces.

A text is a chain of short lattices, one per word, and equal words share
theirs.  Gumbel top-k search over the chain draws segmentations without
replacement: the root's Gumbel value belongs to the first sample, and at each
step of its path the best of all other choices has a Gumbel value cut off at
that of the path.  The largest of these values leads to the next sample, which
leaves the path there and is completed freely.  This is A* search whose bounds
are exact, so nothing but the k paths is ever expanded.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tidewater.llm.textarrays import hash_between, hash_sums, mixed, span_hashes

BLANK, LINE = 32, 10
#: Log probability of a byte that no piece covers.
BYTE_SCORE = -15.0


@dataclass
class Pieces:
    """A vocabulary: the bytes of every id (a blank for the word mark), the
    ids of single bytes, and the usable pieces by hash."""

    texts: list[bytes]
    byte_ids: np.ndarray
    hashes: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    prefixes: np.ndarray  # by the leading bits of a hash: whether a piece may begin so

    @classmethod
    def of(cls, texts: list[bytes], usable: list[int], byte_ids: np.ndarray) -> Pieces:
        """``usable``: ids in the order of their merges; the i-th gets a
        probability in proportion to 1 / (i + 10)."""
        data = np.frombuffer(b"".join(texts[i] for i in usable), np.uint8)
        ends = np.cumsum([len(texts[i]) for i in usable])
        starts = np.concatenate([[0], ends[:-1]])
        hashes = span_hashes(data, starts, ends)
        prefixes = np.zeros(1 << 20, dtype=bool)
        begins = np.repeat(starts, ends - starts)
        prefixes[span_hashes(data, begins, np.arange(len(data)) + 1) >> np.uint64(44)] = True
        scores = -np.log(np.arange(len(usable)) + 10.0)
        order = np.argsort(hashes)
        return cls(texts, byte_ids, hashes[order], np.array(usable)[order], (scores - np.log(np.exp(scores).sum()))[order], prefixes)


class Lattices:
    """Lattices of distinct words, each ``data[starts[i]:ends[i]]``.  A node is
    a place between two bytes; ``choice`` is the log probability of an edge
    among those of its node, with all completions counted."""

    def __init__(self, pieces: Pieces, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        sizes = ends - starts
        begins = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        word = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(begins[-1])
        data = data[place - begins[word] + starts[word]]
        left = begins[word + 1] - place
        lead = (data & 0xC0) != 0x80
        char = np.cumsum(lead) - 1
        width = np.bincount(char)[char]
        # Pieces are sorted by hash: the leading bits lead to the few with them.
        leading = np.searchsorted(pieces.hashes >> np.uint64(44), np.arange((1 << 20) + 1, dtype=np.uint64)).astype(np.int32)
        most = int(np.diff(leading).max(initial=0))
        covered = np.zeros(len(data) + 1, dtype=bool)
        found = []
        at, sums = np.flatnonzero(lead), hash_sums(data)
        for size in range(1, max(map(len, pieces.texts)) + 1):
            at = at[left[at] >= size]
            hashes = hash_between(sums, at, at + size)
            slot = leading[hashes >> np.uint64(44)]
            some = np.flatnonzero(leading[(hashes >> np.uint64(44)) + np.uint64(1)] > slot)
            slot, wanted = slot[some], hashes[some]
            for _ in range(most - 1):
                slot += (pieces.hashes[slot] < wanted) & (slot < len(pieces.hashes) - 1)
            same = pieces.hashes[slot] == wanted
            where, slot = at[some[same]], slot[same]
            found.append((where, np.full(len(where), size), pieces.ids[slot], pieces.scores[slot]))
            covered[char[where[width[where] == size]]] = True
            at = at[pieces.prefixes[hashes >> np.uint64(44)]]
        bare = np.flatnonzero(~covered[char])
        found.append((bare, np.ones(len(bare), np.int64), pieces.byte_ids[data[bare]], np.full(len(bare), BYTE_SCORE)))
        where, size, self.ids, score = (np.concatenate(x) for x in zip(*found, strict=True))
        source = where + word[where]  # every word has one node more than bytes
        self.roots = begins[:-1] + np.arange(len(sizes))
        self.finals = begins[1:] + np.arange(len(sizes))

        order = np.argsort(source, kind="stable")
        source, self.ids, score, togo = source[order], self.ids[order], score[order], left[where][order]
        self.target = source + size[order]
        total = np.full(int(begins[-1]) + len(sizes), -np.inf)
        total[self.finals] = 0
        far = np.argsort(togo.astype(np.uint16) if togo.max(initial=0) < 1 << 16 else togo, kind="stable")
        rounds = np.flatnonzero(np.diff(togo[far], prepend=0, append=-1))
        for low, high in zip(rounds[:-1], rounds[1:], strict=True):  # nodes one byte farther from the end each time
            some = far[low:high]
            reach = score[some] + total[self.target[some]]
            first = np.flatnonzero(np.diff(source[some], prepend=-1))
            total[source[some[first]]] = np.logaddexp.reduceat(reach, first)
        with np.errstate(invalid="ignore"):
            choice = score + total[self.target] - total[source]
        self.choice = np.where(np.isnan(choice), -np.inf, choice)
        odds = np.exp(self.choice)
        self.sums = np.cumsum(odds)
        counts = np.bincount(source, minlength=len(total))
        self.last = np.cumsum(counts)
        self.first = self.last - counts
        self.before = np.concatenate([[0.0], self.sums])[self.first]
        # The likeliest edge of each node, its odds, and the sum of those before it.
        self.best, self.likeliest = self.first.copy(), np.zeros(len(total))
        some = np.flatnonzero(counts)
        if len(some):
            self.likeliest[some] = np.maximum.reduceat(odds, self.first[some])
            top = np.flatnonzero(odds == self.likeliest[source])
            self.best[source[top]] = top
        self.ahead = np.concatenate([[0.0], self.sums])[self.best] - self.before
        self.final = np.zeros(len(total), dtype=bool)
        self.final[self.finals] = True

    def walk(self, nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw an edge after another from each node to the end of its word.
        Returns all edges in order and the number of each walk's."""
        steps, counts = [], np.zeros(len(nodes), dtype=np.int64)
        who = np.flatnonzero(~self.final[nodes])
        at = nodes[who]
        while len(who):
            draw = uniform(seeds[who] + counts[who].astype(np.uint64))
            edge = self.best[at]
            other = np.flatnonzero(draw >= self.likeliest[at])
            node, place = at[other], draw[other] - self.likeliest[at[other]]
            place += np.where(place >= self.ahead[node], self.likeliest[node], 0.0)
            edge[other] = np.clip(np.searchsorted(self.sums, self.before[node] + place, side="right"),
                                  self.first[node], self.last[node] - 1)
            steps.append((who, edge))
            counts[who] += 1
            at = self.target[edge]
            on = ~self.final[at]
            who, at = who[on], at[on]
        edges = np.zeros(int(counts.sum()), dtype=np.int64)
        begins = np.cumsum(counts) - counts
        for step, (who, edge) in enumerate(steps):
            edges[begins[who] + step] = edge
        return edges, counts


def uniform(seeds: np.ndarray) -> np.ndarray:
    """A number between 0 and 1 (exclusive) for each seed."""
    return ((mixed(seeds) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def gumbel(seeds: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(uniform(seeds)))


def seeded(keys: np.ndarray, *more) -> np.ndarray:
    for x in more:
        keys = mixed(keys + np.asarray(x).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return keys


@dataclass
class Path:
    """One sample of a text: its edges, their log probability, and what
    concerns the steps from ``begin`` on, where it left the path before it: the
    word of each, and the Gumbel value of the best other choice there."""

    edges: np.ndarray
    chance: float
    begin: int
    words: np.ndarray
    others: np.ndarray
    ruled_out: dict[int, list[int]]


@dataclass
class Start:
    """Where a text goes on: word and node, after the edges ``done`` of log
    probability ``chance``, under a Gumbel value."""

    text: int
    word: int
    node: int
    done: np.ndarray
    chance: float
    value: float


def top_k(lattices: Lattices, words: np.ndarray, first: np.ndarray, keys: np.ndarray, k: int) -> list[tuple[list[Path], float]]:
    """Up to k distinct segmentations of every text, best Gumbel value first,
    with the value that the next one would have.  ``words``: lattice of each
    word of all texts; ``first``: where each text's begin; ``keys``: its seed."""
    texts = len(first) - 1
    paths: list[list[Path]] = [[] for _ in range(texts)]
    bounds = [-np.inf] * texts
    going = [Start(i, int(first[i]), int(lattices.roots[words[first[i]]]), np.zeros(0, np.int64), 0.0, value)
             for i, value in enumerate(gumbel(seeded(keys, 1)).tolist()) if first[i] < first[i + 1]]
    for sample in range(k):
        if not going:
            break
        owners = np.array([x.text for x in going])
        lengths = first[owners + 1] - [x.word for x in going]
        begins = np.cumsum(lengths) - lengths
        every = np.arange(int(lengths.sum())) - np.repeat(begins - [x.word for x in going], lengths)
        nodes = lattices.roots[words[every]]
        nodes[begins] = [x.node for x in going]
        seeds = seeded(np.repeat(keys[owners], lengths), sample + 2, every - np.repeat(first[owners], lengths))
        edges, counts = lattices.walk(nodes, seeds)
        word_of = np.repeat(every, counts)
        ends = np.concatenate([[0], np.cumsum(counts)])[np.append(begins, len(every))]

        steps = np.diff(ends)
        spread = lambda x: np.repeat(x, steps)
        chances = lattices.choice[edges]
        sums = np.concatenate([[0.0], np.cumsum(chances)])
        before = sums[:-1] + spread([x.chance for x in going] - sums[ends[:-1]])
        with np.errstate(divide="ignore"):
            rest = before + np.log(-np.expm1(np.minimum(chances, -0.0)))
        draws = seeded(keys[owners], sample + 2, 7)
        noise = gumbel(spread(draws) + (np.arange(len(edges)) - spread(ends[:-1])).astype(np.uint64))
        value = spread([x.value for x in going])
        others = -np.logaddexp(-value, -(rest + noise))
        for start, low, high in zip(going, ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            chance = start.chance + float(sums[high] - sums[low])
            paths[start.text].append(Path(np.concatenate([start.done, edges[low:high]]), chance, len(start.done),
                                          word_of[low:high], others[low:high], {}))
        best = [(i, max((p for p in paths[i] if len(p.others)), key=lambda p: p.others.max())) for i in owners.tolist()]
        for i, path in best:
            bounds[i] = float(path.others.max())
        going = [departure(lattices, path, keys[i : i + 1], sample, i) for i, path in best
                 if sample < k - 1 and bounds[i] > -np.inf]
    return list(zip(paths, bounds, strict=True))


def departure(lattices: Lattices, path: Path, key: np.ndarray, sample: int, text: int) -> Start:
    """Where the next sample leaves this path: at the best of its other
    choices, which are left without the one taken."""
    at = int(path.others.argmax())
    value = float(path.others[at])
    step = path.begin + at
    low, high = edges_of(lattices, int(path.edges[step]))
    out = path.ruled_out.setdefault(step, [int(path.edges[step])])
    odds = np.exp(lattices.choice[low:high])
    odds[[x - low for x in out]] = 0
    draw, *noise = seeded(key, sample + 2, 11), gumbel(seeded(key, sample + 2, 13))
    sums = np.cumsum(odds)
    new = min(int(np.searchsorted(sums, uniform(draw)[0] * sums[-1], side="right")), int(np.flatnonzero(odds)[-1]))
    left = float(sums[-1] - odds[new])
    out.append(low + new)
    before = float(lattices.choice[path.edges[:step]].sum())
    several = left > 1e-12 * sums[-1] and len(out) < high - low
    path.others[at] = -np.logaddexp(-value, -(before + np.log(left) + noise[0][0])) if several else -np.inf
    return Start(text, int(path.words[at]), int(lattices.target[low + new]), np.append(path.edges[:step], low + new),
                 before + float(lattices.choice[low + new]), value)


def edges_of(lattices: Lattices, edge: int) -> tuple[int, int]:
    """The range of edges that leave the same node as this one."""
    node = np.searchsorted(lattices.first, edge, side="right") - 1
    return int(lattices.first[node]), int(lattices.last[node])
