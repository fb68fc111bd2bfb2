"""Corpus-wide removal of repeated lines, kept as levelled sorted runs.

The state is a set of runs: Parquet tables of line hashes with the document
that holds each line first, bucketed and sorted by hash.  A new batch of
documents is reduced to its own distinct hashes, merge-anti-joined with every
run, and what is left becomes a new run.  When a level has collected
``fanout`` runs, they are merged into one run of the next level, so a batch
meets a logarithmic number of runs however many came before it.

All work is DataFrame expressions; texts are shuffled once, to meet the
numbers of their dropped lines.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.tables import new_workspace, table

#: Lines shorter than this (stripped, in code points) are never dropped.
MIN_CHARS = 10
BLANKS = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line without blanks at its ends and with A-Z lower-cased."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(F.length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, UPPER, UPPER.lower()))


class LineRuns:
    """Levelled runs of line hashes in the shared checkpoint folder.

    ``levels[i]`` holds the runs of level i, each a DataFrame (h1, h2, owner)
    with distinct 128-bit hashes, bucketed by them.
    """

    def __init__(self, spark: SparkSession, fanout: int = 3):
        self.spark, self.fanout = spark, fanout
        self.folder = new_workspace(spark, "line-runs")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _written(self, rows: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        (rows.repartition(self.buckets, "h1", "h2").write.format("parquet")
         .bucketBy(self.buckets, "h1", "h2").sortBy("h1", "h2")
         .option("path", f"{self.folder}/{name}").saveAsTable(name))
        run = self.spark.table(name)
        run.schema  # resolved before the name goes; the files stay
        self.spark.sql(f"DROP TABLE {name}")
        return run

    def add(self, lines: DataFrame) -> None:
        """Take in a batch of lines (doc_id, h1, h2).  Hashes that no run has
        are owned by the smallest doc_id of the batch that holds them."""
        fresh = lines.groupBy("h1", "h2").agg(F.min("doc_id").alias("owner"))
        for run in self.runs():
            fresh = fresh.join(run.select("h1", "h2"), ["h1", "h2"], "left_anti")
        self._push(0, self._written(fresh))

    def _push(self, level: int, run: DataFrame) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) >= self.fanout:
            merged = self._written(reduce(DataFrame.union, self.levels[level]))
            self.levels[level] = []
            self._push(level + 1, merged)


def hashed_lines(docs: DataFrame) -> DataFrame:
    """One row per line long enough to be dropped: doc_id, version (hash of
    the text), at (line number) and the two halves of the key's hash."""
    lines = docs.where("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    keys = lines.select("doc_id", "version", "at", line_key(F.col("line")).alias("key"))
    return keys.where(F.length("key") >= MIN_CHARS).select(
        "doc_id", "version", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def drop_repeated_lines(docs: DataFrame, batches: int = 4) -> DataFrame:
    """Keep every long line only in the smallest doc_id that holds it.

    ``docs`` needs an integer ``doc_id`` and ``text``.  It is taken in as
    ``batches`` batches in the order of doc_id, so that lines of a batch that
    an earlier one had are repeats.  All rows and columns come back, with
    ``text`` reduced to the kept lines joined by line feeds, and with
    ``n_lines`` and ``n_dropped`` appended (columns of these names are replaced).  A null text counts as one empty
    line.  Rows of one doc_id are one document: they don't make a line a repeat.
    Rows without a doc_id keep all their lines.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "lines")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    hashed_lines(texts).write.parquet(f"{folder}/hashed")
    lines = spark.read.parquet(f"{folder}/hashed")

    cuts = lines.select(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    runs = LineRuns(spark)
    bounds = [None, *sorted(set(cuts)), None]
    for low, high in zip(bounds, bounds[1:], strict=False):
        batch = lines if low is None else lines.where(F.col("doc_id") > low)
        runs.add(batch if high is None else batch.where(F.col("doc_id") <= high))

    # A line in very many documents must not meet its owner in one task, so
    # both sides are dealt by hash and document together.
    pair = lambda doc: (F.xxhash64("h1", doc).alias("p1"), F.xxhash64("h2", doc).alias("p2"))
    owned = reduce(DataFrame.union, runs.runs()).select(*pair(F.col("owner")))
    repeats = (lines.select("doc_id", "version", "at", *pair(F.col("doc_id")))
               .join(owned, ["p1", "p2"], "left_anti")
               .groupBy("doc_id", "version").agg(F.collect_set("at").alias("at")))
    # Under one name that no column of docs has.
    name = "_" * (1 + max(map(len, docs.columns)))
    repeats = repeats.select(F.struct("doc_id", "version", "at").alias(name))
    owner, gone = F.col(name), F.col(name)["at"]

    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.join(repeats, (F.col("doc_id") == owner["doc_id"]) & (F.xxhash64(text) == owner["version"]), "left")
    # The outer transform binds the split text once, for the inner one to index.
    kept = F.transform(F.array(F.split(text, "\n")), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: F.get(lines, i)), "\n"))
    shown = [F.when(gone.isNull(), text).otherwise(kept[0]).alias("text")
             if c == "text" else F.col(f"`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return found.select(*shown, F.size(F.split(text, "\n")).cast("bigint").alias("n_lines"),
                        F.coalesce(F.size(gone), F.lit(0)).cast("bigint").alias("n_dropped"))


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from every document of ``documents``, with a digest of
    the text that stays."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                            F.sha2("text", 256).alias("kept_sha256"))
