"""Benchmark decontamination by winnowing.

A document is contaminated where it repeats ten consecutive words of a
benchmark item, or a whole item that is shorter.  Both sides keep, of every six
consecutive 5-word hashes, the smallest one.  Ten shared words span six such
hashes, so both sides keep the same one of them: no shared window is missed,
though only about every third position is stored.  The fingerprints meet in a
Spark join and each meeting is extended word by word to the exact shared span.

Document fingerprints that no benchmark item has are dropped inside the task by
a bitmap of fixed size, so only likely hits are shuffled, however large the
corpus or the benchmark is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bitfilter import bitmap, passing
from tidewater.llm.textarrays import Words, ended, parts, winnowed
from tidewater.tables import table
from tidewater.util import ship_package

#: Consecutive words that make a hit.
WINDOW = 10
#: Words in a fingerprint, and fingerprints of which the smallest is kept.
GRAM = 5
CHOICE = WINDOW - GRAM + 1

PRINTS = "id {id}, version bigint, n_words bigint, size int, print bigint, at int, words array<string>"


def fingerprints(sizes: list[int], bits: np.ndarray | None) -> Callable:
    """A task that gives one row per text (size 0) and one per fingerprint.

    ``sizes``: lengths of short items, whose windows are the item itself.
    ``bits``: filter for document texts; None for benchmark items, of which the
    short ones give their whole text only.
    """

    def likely(hashes: np.ndarray, size: int) -> np.ndarray:
        return passing(bits, hashes ^ np.uint64(size)) if bits is not None else np.ones(len(hashes), dtype=bool)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            words = Words(part.column("text"))
            counts = np.diff(words.first)
            ids, versions = part.column("id"), part.column("version")
            n = len(ids)
            rows = pa.array(np.arange(n))
            found: list[tuple[np.ndarray, np.ndarray, int]] = []
            text_of = words.text_of()
            prints, at = words.grams(GRAM)
            kept = winnowed(prints, text_of[at], CHOICE)
            kept[kept] = likely(prints[kept], WINDOW)
            found.append((at[kept], prints[kept], WINDOW))
            for size in range(1, WINDOW) if bits is None else sizes:
                prints, at = words.grams(size)
                ok = counts[text_of[at]] == size if bits is None else likely(prints, size)
                found.append((at[ok], prints[ok], size))
            yield pa.RecordBatch.from_arrays(
                [ids, versions, pa.array(counts), pa.array(np.zeros(n, np.int32)), pa.array(np.arange(n)),
                 pa.array(np.zeros(n, np.int32)), pa.nulls(n, pa.list_(pa.string()))], names=NAMES)
            for at, prints, size in found:
                for begin in range(0, len(at), 20_000):
                    some = at[begin : begin + 20_000]
                    docs = text_of[some]
                    context = [around(words, int(i), size, int(words.first[d]), int(words.first[d + 1]))
                               for i, d in zip(some, docs, strict=True)]
                    rows = pa.array(docs)
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(rows), versions.take(rows), pa.nulls(len(some), pa.int64()),
                         pa.array(np.full(len(some), size, np.int32)),
                         pa.array(prints[begin : begin + 20_000].view(np.int64)),
                         pa.array((some - words.first[docs]).astype(np.int32)),
                         pa.array(context, pa.list_(pa.string()))], names=NAMES)

    return run


NAMES = ["id", "version", "n_words", "size", "print", "at", "words"]


def around(words: Words, at: int, size: int, first: int, last: int) -> list[str | None]:
    """The words of a short window, or a fingerprint's words with the five on
    either side that a window of ten can reach (null beyond the text)."""
    if size < WINDOW:
        return [words.word(i) for i in range(at, at + size)]
    reach = WINDOW - GRAM
    return [words.word(i) if first <= i < last else None for i in range(at - reach, at + GRAM + reach)]


def keyed(df: DataFrame, key: str) -> DataFrame:
    return df.select(F.col(key).alias("id"), ended(F.col("text")).alias("text"),
                     F.xxhash64(F.col("text")).alias("version"))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """What documents share with benchmark items.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored.  A null or wordless text shares
    nothing.  Rows that repeat both doc_id and text count once.

    Returns per document doc_id, n_words, n_hit (words inside any shared
    window), n_items and items (sorted item_ids as strings), contaminated and
    text_hash (xxhash64 of the text, which tells rows of one doc_id apart).
    """
    ship_package()
    item_type = dict(items.dtypes)["item_id"]
    theirs = keyed(items, "item_id").mapInArrow(fingerprints([], None), PRINTS.format(id=item_type))
    theirs = theirs.where("size > 0").select(F.col("id").cast("string").alias("item"), "size", "print",
                                             F.col("words").alias("item_words")).distinct()
    short = sorted(r["size"] for r in theirs.where(F.col("size") < WINDOW).select("size").distinct().collect())
    mine = keyed(docs, "doc_id").mapInArrow(fingerprints(short, bitmap(theirs.select(F.col("print").bitwiseXOR(F.col("size")).alias("hash")))),
                                            PRINTS.format(id=dict(docs.dtypes)["doc_id"]))

    same = F.zip_with("words", "item_words", lambda a, b: F.when(a == b, F.lit("1")).otherwise(F.lit("0")))
    same = F.array_join(same, "")
    reach = WINDOW - GRAM
    left = F.length(F.regexp_extract(F.substring(same, 1, reach), "1*$", 0))
    right = F.length(F.regexp_extract(F.substring(same, WINDOW + 1, reach), "^1*", 0))
    middle = F.substring(same, reach + 1, GRAM) == "1" * GRAM
    long = F.when(middle & (left + right >= reach), F.struct((F.col("at") - left).alias("begin"),
                                                            (F.col("at") + GRAM + right).alias("end")))
    whole = F.when(F.col("words") == F.col("item_words"), F.struct(F.col("at").alias("begin"),
                                                                  (F.col("at") + F.col("size")).alias("end")))
    met = (mine.join(theirs, ["size", "print"], "left")
           .withColumn("span", F.when(F.col("size") == WINDOW, long).otherwise(whole))
           .select("id", "version", "n_words", "span", F.when(F.col("span").isNotNull(), F.col("item")).alias("item")))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n")),
        lambda seen, x: F.struct(F.greatest(seen["end"], x["end"]).alias("end"),
                                 (seen["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(seen["end"], x["begin"]))).alias("n")),
        lambda seen: seen["n"])
    return (met.groupBy("id", "version")
            .agg(F.max("n_words").alias("n_words"), F.collect_set("span").alias("spans"),
                 F.array_sort(F.collect_set("item")).alias("items"))
            .select(F.col("id").alias("doc_id"), "n_words", covered.alias("n_hit"),
                    F.size("items").cast("bigint").alias("n_items"), "items",
                    (F.size("spans") > 0).alias("contaminated"), F.col("version").alias("text_hash")))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every document of ``documents`` by ``benchmark``, with a
    digest of the items found."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
