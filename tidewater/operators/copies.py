"""Files that repeat an earlier file's rows under another name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..tables import FEED_META_COLUMNS, new_workspace
from ..util import q


def resent_files(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Files with the same rows as an earlier file, each row equally often and
    in any order: ``file_path, file_modified_at, original_path, row_count``.

    ``rows`` needs ``file_path``, ``file_modified_at`` (a file's time is its
    latest) and the data ``columns``; a null equals an empty text.  The earliest
    file of a group is the original, ties going to the smaller path.
    """
    return resent_feed_files({"": rows.select("file_path", "file_modified_at", *map(q, columns))}).drop("feed")


def resent_feed_files(feeds: dict[str, DataFrame]) -> DataFrame:
    """:func:`resent_files` of several feeds, each compared within itself, with
    the ``feed`` as first column.  All columns but a row's file and time are data.

    A file's fingerprint is its row count with two sums of row hashes, so the
    order of rows doesn't matter, repeats do, and each task sends one partial
    row per file.  Files whose fingerprints meet are written to a table of their
    own, as Spark then knows how few they are and needn't shuffle all rows to
    find theirs, which are compared one by one.
    All feeds take the same joins: their number, and with it the memory that
    joins hold, doesn't grow with the number of feeds.
    """
    rows = reduce(DataFrame.unionAll, [landed.select(
        F.lit(feed).alias("feed"), "file_path", "file_modified_at",
        F.array(*[F.coalesce(F.col(q(c)).cast("string"), F.lit("")) for c in landed.columns if c not in FEED_META_COLUMNS]).alias("row"))
        for feed, landed in feeds.items()])
    sums = [F.sum(F.xxhash64(F.lit(seed), "row").cast("decimal(20,0)")) for seed in (1, 2)]
    prints = rows.groupBy("feed", "file_path").agg(
        F.max("file_modified_at").alias("file_modified_at"), F.count(F.lit(1)).alias("row_count"),
        F.struct(F.count(F.lit(1)), *sums).alias("print"))
    first = F.min(F.struct("file_modified_at", "file_path")).over(Window.partitionBy("feed", "print"))
    met = (prints.withColumn("first", first).where(F.col("file_path") != F.col("first.file_path"))
           .select("feed", "file_path", "file_modified_at", F.col("first.file_path").alias("original_path"), "row_count"))
    path = f"{new_workspace(rows.sparkSession, 'copies')}/alike"
    met.write.parquet(path)
    alike = rows.sparkSession.read.schema(met.schema).parquet(path)

    # Each pair's rows, the copy's counted up and the original's counted down.
    own = rows.select("feed", F.col("file_path").alias("side"), "row")
    sides = alike.select("feed", "file_path", F.explode(F.array(
        F.struct(F.col("file_path").alias("side"), F.lit(1).alias("step")),
        F.struct(F.col("original_path").alias("side"), F.lit(-1).alias("step")))).alias("s")).select("feed", "file_path", "s.side", "s.step")
    unequal = (own.join(sides, ["feed", "side"]).groupBy("feed", "file_path", "row").agg(F.sum("step").alias("more"))
               .where("more <> 0").select("feed", "file_path").distinct())
    return alike.join(unequal, ["feed", "file_path"], "left_anti")
