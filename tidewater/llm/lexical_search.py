"""The best documents for each of a set of questions, ranked by shared terms.

A document is a sparse vector with one value for each term that some question
has, and its score is the inner product with the question's term weights, so
rare terms and repeated ones count more and long documents less.  Each task
builds ball trees over its documents: a node knows the centre of its documents
and the radius that holds them, and no document in it can score above

    question . centre + |question| * radius.

A question searches the most promising node first and skips every node that
can't reach its best scores so far.  Only the documents of the leaves that are
left are scored, in integers.  Bounds are raised by more than rounding can
lower them, so the ranking is exact.

Questions are taken in blocks of bounded size, each in one pass for the term
statistics and one for the search, so their number isn't limited by memory.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.textarrays import Words, ended, parts
from tidewater.tables import new_workspace, table
from tidewater.util import ship_package

#: Documents returned for each question.
BEST = 20
#: Characters of the questions that one pass answers, unless a single one is longer.
BLOCK_CHARS = 1 << 20
#: Values of documents that one tree holds (or a single document).
TREE_VALUES = 1 << 20
#: Documents of a leaf, at most.
LEAF = 32
#: By how much a bound is raised against rounding.
MARGIN = 1e-9
#: Stands for a null doc_id, so that it ranks last.
NO_ID = 2**63 - 1


class Questions:
    """A block of questions: the sorted hashes of all their ``terms``, and for
    each question, from ``first[i]`` to ``first[i + 1]``, the numbers ``term`` of
    its distinct terms and how often each occurs (``times``)."""

    def __init__(self, texts: list[str]):
        words = Words(pa.array([text + "\n" for text in texts], pa.large_string()))
        self.terms, numbers = np.unique(words.hashes, return_inverse=True)
        pairs, self.times = np.unique(words.text_of() * max(1, len(self.terms)) + numbers, return_counts=True)
        owner, self.term = np.divmod(pairs, max(1, len(self.terms)))
        self.first = np.searchsorted(owner, np.arange(len(texts) + 1))

    def found(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The questions' terms in a part's texts: text, term and occurrences."""
        at = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        known = self.terms[at] == words.hashes
        pairs, times = np.unique(words.text_of()[known] * len(self.terms) + at[known], return_counts=True)
        return *np.divmod(pairs, len(self.terms)), times

    def weighed(self, weights: np.ndarray) -> None:
        """Set the terms' weights; ``asked`` is each question as a sparse vector."""
        self.asked = self.times * weights[self.term]
        self.filled = np.flatnonzero(np.diff(self.first))

    def bounds(self, centre: np.ndarray, radius: float) -> np.ndarray:
        """The highest score that documents in a ball can have for each question.
        Terms that none of them has, where the centre is 0, don't count."""
        there, starts = centre[self.term], self.first[self.filled]
        norms = np.sqrt(np.add.reduceat((self.asked * (there > 0.0)) ** 2.0, starts))
        found = np.zeros(len(self.first) - 1)
        found[self.filled] = np.add.reduceat(self.asked * there, starts) + norms * radius
        return found * (1 + MARGIN) + 1


def counting(questions: Questions) -> Callable:
    """A task that counts documents by term, as well as all documents with a
    term (-1) and all their terms (-2)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(len(questions.terms), dtype=np.int64)
        filled = total = 0
        for part in parts(batches):
            words = Words(part.column("text"))
            filled += int(np.count_nonzero(np.diff(words.first)))
            total += len(words.hashes)
            holding += np.bincount(questions.found(words)[1], minlength=len(holding))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-2, len(holding))), pa.array([total, filled, *holding.tolist()], pa.int64())],
                                         names=["term", "n"])

    return run


class BallTree:
    """Documents as sparse rows: row i has the values ``values`` of the terms
    ``terms`` from ``first[i]`` to ``first[i + 1]``; ``rows`` are their numbers.
    Building sorts them so that every node is a range of rows.
    """

    def __init__(self, rows: np.ndarray, first: np.ndarray, terms: np.ndarray, values: np.ndarray, questions: Questions):
        self.rows, self.first, self.terms, self.values, self.questions = rows, first, terms, values, questions
        self.nodes: list[tuple[int, int, int, int]] = []
        bounds: list[np.ndarray] = []
        self.grow(0, len(rows), bounds)
        #: The highest score that a node (across) allows a question (down).
        self.bounds = np.stack(bounds, axis=1)

    def grow(self, low: int, high: int, bounds: list[np.ndarray]) -> int:
        """Make the node of a range of rows, and return its number."""
        begin, end = self.first[low], self.first[high]
        terms, values = self.terms[begin:end], self.values[begin:end].astype(float)
        starts = self.first[low:high] - begin
        centre = np.bincount(terms, weights=values, minlength=len(self.questions.terms)) / (high - low)
        squares = np.add.reduceat(values * values, starts)

        def far(point: np.ndarray) -> np.ndarray:
            """Squared distances from a point, never too small."""
            own = point @ point
            return np.maximum(squares - 2 * np.add.reduceat(values * point[terms], starts) + own, 0) + MARGIN * (squares + own)

        away = far(centre)
        node = len(self.nodes)
        self.nodes.append((low, high, 0, 0))
        bounds.append(self.questions.bounds(centre, math.sqrt(away.max())))
        if high - low > LEAF:
            one = far(self.point(low + int(away.argmax())))
            other = far(self.point(low + int(one.argmax())))
            half = (high - low) // 2
            self.sort(low, high, np.argpartition(one - other, half))
            self.nodes[node] = (low, high, self.grow(low, low + half, bounds), self.grow(low + half, high, bounds))
        return node

    def point(self, row: int) -> np.ndarray:
        begin, end = self.first[row], self.first[row + 1]
        point = np.zeros(len(self.questions.terms))
        point[self.terms[begin:end]] = self.values[begin:end]
        return point

    def sort(self, low: int, high: int, order: np.ndarray) -> None:
        begin, end = self.first[low], self.first[high]
        sizes = np.diff(self.first[low : high + 1])[order]
        ends = np.cumsum(sizes)
        taken = np.repeat(self.first[low:high][order] - (ends - sizes), sizes) + np.arange(end - begin)
        self.terms[begin:end], self.values[begin:end] = self.terms[taken], self.values[taken]
        self.rows[low:high] = self.rows[low:high][order]
        self.first[low + 1 : high + 1] = begin + ends


class Best:
    """The highest scores of one question, equal ones by ascending document."""

    def __init__(self, size: int):
        self.size = size
        self.heap: list[tuple] = []

    def least(self) -> int:
        """The score that a document has to reach."""
        return self.heap[0][0] if len(self.heap) == self.size else 1

    def add(self, scores: np.ndarray, documents: np.ndarray) -> None:
        for i in np.flatnonzero(scores >= self.least()):
            entry = (int(scores[i]), -int(documents[i]))
            if len(self.heap) < self.size:
                heapq.heappush(self.heap, entry)
            else:
                heapq.heappushpop(self.heap, entry)


def search(tree: BallTree, documents: np.ndarray, best: list[Best]) -> None:
    """Search a tree for every question; ``documents`` are the rows' ids."""
    questions = tree.questions
    asked = np.zeros(len(questions.terms), dtype=np.int64)
    for question in questions.filled:
        top, bounds = best[question], tree.bounds[question].tolist()
        own = slice(questions.first[question], questions.first[question + 1])
        asked[questions.term[own]] = questions.asked[own]
        nodes = [(-bounds[0], 0)]
        while nodes and -nodes[0][0] >= top.least():
            low, high, *children = tree.nodes[heapq.heappop(nodes)[1]]
            if any(children):
                for child in children:
                    if bounds[child] >= top.least():
                        heapq.heappush(nodes, (-bounds[child], child))
            else:
                begin, end = tree.first[low], tree.first[high]
                products = asked[tree.terms[begin:end]] * tree.values[begin:end]
                top.add(np.add.reduceat(products, tree.first[low:high] - begin), documents[tree.rows[low:high]])
        asked[questions.term[own]] = 0


def searching(questions: Questions, weights: np.ndarray, filled: int, total: int, size: int) -> Callable:
    """A task that gives the best of its own documents for each question."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        questions.weighed(weights)
        best = [Best(size) for _ in questions.first[1:]]
        held: list[tuple] = []

        def answer() -> None:
            if held:
                counts, terms, values, documents = (np.concatenate(x) for x in zip(*held, strict=True))
                tree = BallTree(np.arange(len(counts)), np.append(0, np.cumsum(counts)), terms, values, questions)
                search(tree, documents, best)
            held.clear()

        for part in parts(batches):
            words = Words(part.column("text"))
            owner, term, times = questions.found(words)
            lengths = np.diff(words.first)
            evened = 100 - 25 + 25 * lengths * filled // total if total else lengths
            counts = np.bincount(owner, minlength=len(lengths))
            ids = part.column("id").fill_null(NO_ID).to_numpy()
            held.append((counts[counts > 0], term, 1_000_000_000 * times // (1000 * times + 12 * evened[owner]), ids[counts > 0]))
            if sum(len(x[1]) for x in held) >= TREE_VALUES:
                answer()
        answer()
        rows = [(question, -document, score) for question, top in enumerate(best) for score, document in top.heap]
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["question", "doc_id", "score"])

    return run


def blocks(items: DataFrame) -> Iterator[list[Row]]:
    """The items in blocks whose texts together have a bounded length."""
    block, chars = [], 0
    for item in items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct().toLocalIterator():
        if block and chars + len(item["text"]) > BLOCK_CHARS:
            yield block
            block, chars = [], 0
        block.append(item)
        chars += len(item["text"])
    if block:
        yield block


def ranked(docs: DataFrame, items: DataFrame, size: int = BEST) -> DataFrame:
    """The ``size`` documents with the highest scores above 0 for each item.

    ``docs`` needs an integer ``doc_id`` and ``text``, ``items`` needs ``item_id``
    and ``text``; other columns are ignored.  Null and wordless texts are found
    by nothing and find nothing.  Every row of docs is a document of its own.
    Rows of items that repeat both item_id and text count once; an item_id with
    several texts has a ranking for each.

    A term held by df of the N documents with terms weighs
    floor(1000 ln((2N + 2) / (2 df + 1))).  A document where it occurs tf times
    scores the weight times 10^9 tf div (1000 tf + 12 m), m being 75 plus 25 times
    the document's length over the average length, rounded down.

    Returns item_id, rank (from 1), doc_id and score; equal scores rank by
    ascending doc_id, a null one last.
    """
    ship_package()
    spark = docs.sparkSession
    place = new_workspace(spark, "search")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), ended(F.col("text")).alias("text"))
    item_type = items.schema["item_id"].dataType.simpleString()
    output = f"item_id {item_type}, rank int, doc_id bigint, score bigint"
    spark.createDataFrame([], output).write.mode("append").parquet(place)
    for block in blocks(items):
        questions = Questions([item["text"] for item in block])
        if not len(questions.terms):
            continue
        counts = dict(texts.mapInArrow(counting(questions), "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect())
        total, filled = counts.get(-2, 0), counts.get(-1, 0)
        weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * counts.get(term, 0) + 1)))
                            for term in range(len(questions.terms))], dtype=np.int64)
        found = texts.mapInArrow(searching(questions, weights, filled, total, size), "question bigint, doc_id bigint, score bigint")
        order = Window.partitionBy("question").orderBy(F.desc("score"), F.asc("doc_id"))
        names = spark.createDataFrame([(i, item["item_id"]) for i, item in enumerate(block)], f"question bigint, item_id {item_type}")
        (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).join(names, "question")
         .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score").write.mode("append").parquet(place))
    return spark.read.schema(output).parquet(place)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty best documents of ``documents`` for each item of ``benchmark``."""
    return ranked(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
