"""Near-duplicate documents: BagMinHash signatures, bands, exact overlap.

Each text is a multiset of five-word runs.  Texts with the same words are one
to begin with, so any number of exact copies costs one comparison.  Of the
others, those that share a band of their weighted MinHash signatures meet in a
bucket, where each is compared with the smallest doc_id, and with that of the
part of the bucket that shares the next band too.  That joins most classes, since
one link is enough.

Buckets whose members are still in different classes hold texts of one mould that
differ in their details.  Their members get many keys of twice as many registers,
which texts of similarity 0.8 still share but less similar ones hardly do, and
are compared with the most typical text of each finer bucket: the one that shares
most keys with others.  So comparisons grow in proportion to a bucket, not with
its square.  Every comparison counts the exact multiset overlap of both whole
texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bagminhash import REGISTERS, signatures, similarities
from tidewater.llm.bitfilter import bitmap, likely, passing
from tidewater.llm.components import components
from tidewater.llm.textarrays import Words, ended, mixed, parts, sequence_hashes
from tidewater.tables import new_workspace, table
from tidewater.util import ship_package

GRAM = 5
SIMILAR = 0.8
#: Texts of similarity 0.8 share one of 36 bands of 7 registers with a
#: probability of 0.9998, texts of similarity 0.5 with one of 0.25.
ROWS = 7
BANDS = REGISTERS // ROWS
#: Texts of similarity 0.8 share one of 96 keys of 14 registers with a
#: probability of 0.987, texts of similarity 0.5 with one of 0.006.
FINE_ROWS = 14
FINE_KEYS = 96


def word_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every run of GRAM words; a shorter text is one run."""
    hashes, at = words.grams(GRAM)
    text = words.text_of()
    owner = text[at]
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < GRAM))
    if len(short):
        whole = sequence_hashes(words.hashes, words.first, "short", 0xA0761D6478BD642F)[short]
        owner, hashes = np.concatenate([owner, short]), np.concatenate([hashes, whole])
    return owner, hashes


def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two digests and the bands of every text; no bands without words."""
    for part in parts(batches):
        words = Words(part.column("text"))
        digest = lambda name, base: sequence_hashes(words.hashes, words.first, name, base).view(np.int64)
        n = part.num_rows
        points = signatures(*word_runs(words), n)[:, : BANDS * ROWS].reshape(n, BANDS, ROWS)
        bands = np.zeros((n, BANDS), dtype=np.uint64)
        for row in range(ROWS):
            bands = mixed(bands + np.ascontiguousarray(points[:, :, row]).view(np.uint64))
        some = np.diff(words.first) > 0
        offsets = np.concatenate([[0], np.cumsum(some * BANDS)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), part.column("text_hash"), pa.array(digest("d1", 0xE7037ED1A0B428DB)),
             pa.array(digest("d2", 0x8EBC6AF09C88C6E3)), pa.ListArray.from_arrays(offsets, pa.array(bands[some].reshape(-1).view(np.int64)))],
            names=["id", "text_hash", "d1", "d2", "bands"])


def meeting(bits: np.ndarray):
    """A task that lists the bands of each text that others may share, with
    the key of the band after each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("bands").flatten().to_numpy().reshape(-1, BANDS)
            text, band = np.nonzero(passing(bits, keys.view(np.uint64)))
            after = np.column_stack([keys[:, 1:], np.zeros(len(keys), np.int64)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("first").take(pa.array(text)), pa.array(band.astype(np.int32)), pa.array(keys[text, band]),
                 pa.array(after[text, band])], names=["first", "band", "key", "next"])

    return run


def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact multiset similarity of the texts ``text`` and ``other``."""
    for part in parts(batches):
        one, two = (word_runs(Words(part.column(c))) for c in ("text", "other"))
        yield pa.RecordBatch.from_arrays(
            [part.column("a"), part.column("b"), pa.array(similarities(part.num_rows, one, two))],
            names=["a", "b", "similarity"])


def centres(members: DataFrame, *key: str) -> DataFrame:
    """The first member of every bucket that has several."""
    return members.groupBy(*key).agg(F.min("first").alias("centre"), F.max("first").alias("last")).where(
        "centre != last").drop("last")


def finely_keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's keys of FINE_ROWS registers: ``first`` and ``fine``."""
    taken = np.stack([np.random.default_rng(key).permutation(REGISTERS)[:FINE_ROWS] for key in range(FINE_KEYS)])
    for part in parts(batches):
        points = signatures(*word_runs(Words(part.column("text"))), part.num_rows).view(np.uint64)
        keys = np.arange(FINE_KEYS, dtype=np.uint64) + np.zeros((part.num_rows, 1), dtype=np.uint64)
        for row in range(FINE_ROWS):
            keys = mixed(keys + points[:, taken[:, row]])
        owner = pa.array(np.repeat(np.arange(part.num_rows), FINE_KEYS))
        yield pa.RecordBatch.from_arrays([part.column("id").take(owner), pa.array(keys.reshape(-1).view(np.int64))], names=["first", "fine"])


def unsettled(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The members (``first``) of buckets that hold several classes, with their class."""
    sorted_ = members.join(classes, F.col("first") == F.col("node"), "left").select(
        "band", "key", "first", F.coalesce("component", "first").alias("class"))
    several = sorted_.groupBy("band", "key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    return sorted_.join(several, ["band", "key"], "left_semi").select("first", "class").distinct()


def typical(keys: DataFrame) -> DataFrame:
    """Pairs ``first, centre``: every text with the most typical one of each of
    its finer buckets (of equal ones, that of the greatest id)."""
    sizes = keys.groupBy("fine").agg(F.count("*").alias("size")).where("size > 1")
    shared = keys.join(sizes, "fine")
    weights = shared.groupBy("first").agg(F.sum("size").alias("weight"))
    chosen = shared.join(weights, "first").groupBy("fine").agg(F.max(F.struct("weight", "first")).alias("most"))
    return (shared.join(chosen, "fine").select("first", F.col("most.first").alias("centre"))
            .where("first != centre").distinct())


def near_duplicates(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Classes of documents that are linked by a similarity of ``similar`` or
    more, directly or through others.

    ``docs`` needs doc_id and text.  Returns one row per input row: doc_id,
    class_id (the smallest doc_id of the class), kept (whether it is that one)
    and text_hash (xxhash64 of the text, which tells rows of one doc_id apart).  Texts without a word, null ones among them, are alike to nothing, as
    are rows without a doc_id.  Rows of one doc_id are one document.
    """
    ship_package()
    spark = docs.sparkSession
    folder = new_workspace(spark, "near-dedup")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    kind = dict(docs.dtypes)["doc_id"]
    texts = docs.select(F.col("doc_id").alias("id"), ended(F.col("text")).alias("text"))
    hashed = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), ended(F.col("text")).alias("text"))
    signs = written(hashed.mapInArrow(signed, f"id {kind}, text_hash bigint, d1 bigint, d2 bigint, bands array<bigint>"), "signs")
    worded = signs.where("id is not null and size(bands) > 0")
    unlike = written(worded.groupBy("d1", "d2").agg(
        F.min("id").alias("first"), F.first("bands").alias("bands")), "unlike")

    keys = unlike.select("first", F.posexplode("bands").alias("band", "key"))
    firsts = written(centres(keys, "band", "key"), "centres")
    crowded = unlike.select("first", "bands").mapInArrow(
        meeting(bitmap(firsts.select(F.col("key").alias("hash")))), f"first {kind}, band int, key bigint, next bigint")
    members = written(crowded.join(firsts, ["band", "key"]), "members")
    # Two keys in a row split a bucket further, so that the members of a large
    # one also meet others than its first.
    finer = members.join(centres(members, "band", "key", "next").withColumnRenamed("centre", "near"), ["band", "key", "next"])
    pairs = written(members.select("first", "centre").union(finer.select("first", "near"))
                    .where("first != centre").distinct(), "pairs")

    ids = pairs.select(F.explode(F.array("first", "centre")).alias("id")).distinct()
    wanted = likely(texts.withColumn("hash", F.xxhash64("id")), bitmap(ids.select(F.xxhash64("id").alias("hash"))))
    met = written(wanted.drop("hash").join(ids, "id", "left_semi"), "texts")

    def alike(pairs: DataFrame) -> DataFrame:
        """The pairs whose texts are similar, as ``a`` and ``b``."""
        sides = (pairs.join(met.withColumnRenamed("id", "first"), "first")
                 .join(met.select(F.col("id").alias("centre"), F.col("text").alias("other")), "centre"))
        found = sides.select(F.col("first").alias("a"), F.col("centre").alias("b"), "text", "other").mapInArrow(compared, f"a {kind}, b {kind}, similarity double")
        return found.where(F.col("similarity") >= similar).select("a", "b")

    links = written(alike(pairs), "links")
    classes = components(links)
    open_ = written(unsettled(members, classes), "unsettled")
    fine = met.join(open_, F.col("id") == F.col("first"), "left_semi").mapInArrow(finely_keyed, f"first {kind}, fine bigint")
    sides = typical(written(fine, "fine")).join(open_, "first").join(open_.toDF("centre", "other"), "centre")
    further = written(sides.where("class != other").select("first", "centre").join(pairs, ["first", "centre"], "left_anti"), "further")
    more = written(alike(further), "more-links")
    if not more.isEmpty():
        classes = components(links.union(more))

    firsts = (unlike.select("d1", "d2", "first").join(classes, F.col("first") == F.col("node"), "left")
              .select("d1", "d2", F.coalesce("component", "first").alias("class_id")))
    alone = signs.where("id is null or size(bands) = 0").select("id", "text_hash", F.col("id").alias("class_id"))
    found = worded.select("id", "text_hash", "d1", "d2").join(firsts, ["d1", "d2"]).select("id", "text_hash", "class_id").union(alone)
    return found.select(F.col("id").alias("doc_id"), "class_id",
                        F.coalesce(F.col("id") == F.col("class_id"), F.lit(True)).alias("kept"), "text_hash")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that each of ``documents`` belongs to."""
    return near_duplicates(table(spark, folder, "documents"))
