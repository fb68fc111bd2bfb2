"""Token sequences of one fixed length, packed from documents.

Every document is encoded and closed with an end id.  Whole windows are cut off
as long as they can be filled; what is left of the documents is cut into pieces
of a quarter window at most and packed by multiway differencing (Karmarkar and
Karp): partial partitions, each an assignment of some pieces to the windows, are
merged two by two, the fullest window of one with the emptiest of the other, and
always the two with the largest differences first.  This evens out the windows,
so a group is first tried with as few windows as could hold it, and with one
more for as long as a window is too full.

A task packs the documents of its own partition in groups of bounded size:
nothing is shuffled, and memory doesn't grow with the table.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.tables import table
from tidewater.util import ship_package

#: Tokens of a sequence.
WINDOW = 2048
#: Windows that are packed together.
GROUP = 128
#: Id after the last token of every document.
END = 1
#: Tokens that a task hands on at once.
CHUNK = 1 << 20

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The faster of the two encoders can't split white space of a million characters.
LONG_SPACE = re.compile(r"\s{10000}")

PIECES = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def encoder(folder: str) -> Callable[[str], np.ndarray]:
    """Ids of a text by the byte-level vocabulary ``byte_bpe_50k``.  Special
    tokens that are written out in a text count as ordinary text."""
    import tiktoken
    import tokenizers

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        if LONG_SPACE.search(text):
            patient = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
            patient.encode_special_tokens = True
            return np.array(patient.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return fast.encode_to_numpy(text, disallowed_special=()).astype("<u4")

    return encode


def differenced(sizes: list[int], windows: int) -> list[list[int]]:
    """The numbers of the pieces in each window, with sums as even as multiway
    differencing makes them.

    A partial partition lists its used windows, fullest first, as (load,
    pieces); pieces that were merged form a pair, unfolded at the end.  Only
    differences between loads matter, so the smallest load is taken off.
    """
    heap = [(-size, piece, [(size, piece)]) for piece, size in enumerate(sizes)]
    heapq.heapify(heap)
    for number in range(len(sizes), 2 * len(sizes) - 1):
        one, other = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        # The fullest windows of either side meet the emptiest of the other, unused ones first.
        alone, free = windows - len(other), windows - len(one)
        merged = one[:alone] + other[:free]
        merged += [(a + b, (x, y)) for (a, x), (b, y) in zip(one[alone:], reversed(other[free:]), strict=True)]
        merged.sort(key=lambda window: -window[0])
        least = merged[-1][0] if len(merged) == windows else 0
        merged = [(load - least, pieces) for load, pieces in merged]
        heapq.heappush(heap, (-merged[0][0], number, merged))
    return [unfolded(pieces) for _, pieces in heap[0][2]]


def unfolded(pieces: int | tuple) -> list[int]:
    found, left = [], [pieces]
    while left:
        pieces = left.pop()
        if isinstance(pieces, tuple):
            left += pieces
        else:
            found.append(pieces)
    return found


def balanced(sizes: list[int], window: int) -> list[list[int]]:
    """The pieces of each window, in as few windows as differencing can do."""
    windows = -(-sum(sizes) // window)
    while True:
        found = differenced(sizes, windows)
        if max(sum(sizes[piece] for piece in pieces) for pieces in found) <= window:
            return found
        windows += 1


class Packer:
    """Cuts documents and collects the rows of finished sequences."""

    def __init__(self, window: int, first_sequence: int):
        self.window = window
        self.sequence = first_sequence
        self.waiting: list[tuple] = []
        self.tokens = 0
        self.rows: list[tuple] = []

    def add(self, doc, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            self.place([(doc, start, ids[start : start + self.window], len(ids))])
        for start in range(whole, len(ids), max(1, self.window // 4)):
            piece = ids[start : start + max(1, self.window // 4)]
            self.waiting.append((doc, start, piece, len(ids)))
            self.tokens += len(piece)
        if self.tokens >= GROUP * self.window:
            self.close_group()

    def close_group(self) -> None:
        if self.waiting:
            for pieces in balanced([len(piece[2]) for piece in self.waiting], self.window):
                self.place([self.waiting[piece] for piece in sorted(pieces)])
        self.waiting, self.tokens = [], 0

    def place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, len(ids), ids.tobytes(), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def taken(self, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        """The collected rows, which are then forgotten."""
        kinds = (kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        if self.rows:
            columns = [pa.array(values, kind) for values, kind in zip(zip(*self.rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        self.rows = []


def packing(folder: str, window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(folder)
        packer = Packer(window, TaskContext.get().partitionId() << 40)
        kind, tokens = pa.null(), 0
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for i in range(batch.num_rows):
                ids = np.append(encode(batch.column("text")[i].as_py()), np.array([END], dtype="<u4"))
                packer.add(batch.column("doc_id")[i].as_py(), ids)
                tokens += len(ids)
                if tokens >= CHUNK:
                    yield from packer.taken(kind)
                    tokens = 0
        packer.close_group()
        yield from packer.taken(kind)

    return run


def pack(docs: DataFrame, tokenizers: str, window: int = WINDOW) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null and
    empty texts hold the end id alone.  Every row is a document of its own, even
    if its doc_id or text repeats.  ``tokenizers`` is the folder of the
    vocabulary files, which every executor has to reach.

    Returns one row per piece: doc_id, start (ids of its document before it),
    length, ids (unsigned 32-bit integers, little-endian), doc_tokens (ids of its
    document), sequence_id, and offset (ids before it in its sequence).  What a
    sequence lacks of ``window`` is for the reader to pad.
    """
    ship_package()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(packing(tokenizers, window), f"doc_id {dict(docs.dtypes)['doc_id']}, {PIECES}")


def packing_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where every token of ``documents`` lies, with a checksum of each piece.
    The vocabulary folder defaults to the environment variable TOKENIZER_DIR."""
    pieces = pack(table(spark, folder, "documents"), tokenizers or os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
