"""Passages that repeat across documents, found by content-defined chunks.

A rolling gear hash over the last four words decides after which words a
text is cut: after the one with the smallest hash of every REACH words.  So the
same passage is cut at the same places wherever it stands, an insertion moves
no cut beyond its surroundings, and no chunk is longer than REACH words.  Two neighbouring chunks make a unit.
Units whose digest several documents have are shared; consecutive shared units
of MIN_WORDS words or more are a repeated passage, which stays only in the
smallest doc_id that holds it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bitfilter import bitmap, passing
from tidewater.llm.textarrays import Words, ended, gram_hashes, parts, sequence_hashes, winnowed
from tidewater.tables import new_workspace, table
from tidewater.util import ship_package

#: Longest chunk in words; the average is half of it.
REACH = 7
#: At its ends a passage loses a chunk and the hash's first words, so one of
#: 50 words keeps more than this many.
MIN_WORDS = 20


def gear(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """At each word, the gear hash ``h = 16 h + value(word)`` modulo 2**16,
    which the last four words of its text decide.  Windows double in each step."""
    total = (words >> np.uint64(48)).astype(np.uint16)
    for width in (1, 2):
        longer = total.copy()
        longer[width:] += np.where(owner[width:] == owner[:-width], total[:-width] << np.uint16(4 * width), np.uint16(0))
        total = longer
    return total


def units(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word, end word and digest of all pairs of chunks."""
    n = len(words.hashes)
    if not n:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    text = words.text_of()
    state = gear(words.hashes, text).astype(np.uint32) * np.uint32(0x9E3779B1)
    cut = np.zeros(n + 1, dtype=bool)
    cut[1:] = winnowed(state, text, REACH)
    cut[words.first] = True
    chunks = np.flatnonzero(cut)
    digests = gram_hashes(sequence_hashes(words.hashes, chunks, "chunk", 0xC2B2AE3D27D4EB4F), 2)
    text = text[chunks[:-1]]
    same = np.flatnonzero(text[:-1] == text[1:])
    return text[same], chunks[same], chunks[same + 2], digests[same]


def cut_up(bits: np.ndarray | None) -> Callable:
    """A task that gives the units of its texts: all of them with document and
    digest only, or those that pass the filter with their place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            words = Words(part.column("text"))
            text, begin, end, digest = units(words)
            ids = part.column("id")
            if bits is None:
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(text)), pa.array(digest.view(np.int64))],
                                                 names=["id", "hash"])
                continue
            ok = passing(bits, digest)
            text, begin, end, digest = text[ok], begin[ok], end[ok], digest[ok]
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(text)), part.column("version").take(pa.array(text)), pa.array(digest.view(np.int64)),
                 pa.array((begin - words.first[text]).astype(np.int32)),
                 pa.array((end - words.first[text]).astype(np.int32))], names=["id", "version", "hash", "begin", "end"])

    return run


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one; short ones are left out."""
    runs: list[list[int]] = []
    for begin, end in sorted(spans):
        if runs and begin <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([begin, end])
    return [(a, b) for a, b in runs if b - a >= MIN_WORDS]


def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated passages, and what was found."""
    for part in parts(batches):
        column = part.column("text")
        words = Words(column)
        texts, n_shared, n_dropped, sources = [], [], [], []
        for i, found in enumerate(part.column("spans").to_pylist()):
            raw = column[i].as_py()[:-1]
            found = found or []
            shared = joined([(s["begin"], s["end"]) for s in found])
            gone = joined([(s["begin"], s["end"]) for s in found if not s["own"]])
            if gone:
                data, at, pieces = raw.encode(), 0, []
                first, last, base = int(words.first[i]), int(words.first[i + 1]), int(words.texts[i])
                for begin, end in gone:
                    pieces.append(data[at : int(words.starts[first + begin]) - base])
                    at = int(words.starts[first + end]) - base if first + end < last else len(data)
                raw = b"".join([*pieces, data[at:]]).decode()
            texts.append(raw)
            n_shared.append(sum(b - a for a, b in shared))
            n_dropped.append(sum(b - a for a, b in gone))
            sources.append(sorted({s["first"] for s in found if not s["own"] and any(a <= s["begin"] < b for a, b in gone)}))
        kept = {"doc_id": part.column("id"), "n_words": pa.array(np.diff(words.first)), "n_shared": pa.array(n_shared, pa.int64()),
                "n_dropped": pa.array(n_dropped, pa.int64()),
                "first_docs": pa.array(sources, pa.list_(part.column("id").type)), "text": pa.array(texts, pa.string())}
        yield pa.RecordBatch.from_arrays(list(kept.values()), names=list(kept))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Keep every repeated passage only in the smallest doc_id that holds it.

    ``docs`` needs doc_id and text.  Returns one row per input row: doc_id,
    n_words, n_shared (words in passages that other documents have too),
    n_dropped (those that went because a smaller doc_id has them), first_docs
    (the doc_ids that keep them) and text (what is left; null counts as empty).
    Rows of one doc_id are one document; those without a doc_id are untouched.
    """
    ship_package()
    kind = dict(docs.dtypes)["doc_id"]
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"), ended(F.col("text")).alias("text"))
    known = texts.where("id is not null")
    path = f"{new_workspace(docs.sparkSession, 'passages')}/shared"
    (known.select("id", "text").mapInArrow(cut_up(None), f"id {kind}, hash bigint")
     .groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last"))
     .where("first != last").select("hash", "first").write.parquet(path))
    shared = docs.sparkSession.read.parquet(path)
    places = known.mapInArrow(cut_up(bitmap(shared)), f"id {kind}, version bigint, hash bigint, begin int, end int")
    spans = (places.join(shared, "hash")
             .groupBy(F.col("id").alias("of"), F.col("version").alias("of_version"))
             .agg(F.collect_set(F.struct("begin", "end", "first", (F.col("first") == F.col("id")).alias("own"))).alias("spans")))
    found = texts.join(spans, (F.col("id") == F.col("of")) & (F.col("version") == F.col("of_version")), "left")
    return found.select("id", "text", "spans").mapInArrow(
        shortened, f"doc_id {kind}, n_words bigint, n_shared bigint, n_dropped bigint, first_docs array<{kind}>, text string")


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` without the passages that an earlier one has."""
    return drop_repeated_passages(table(spark, folder, "documents"))
