"""Exact duplicates, kept as the state of a stream.

New documents stream through a keyed aggregation whose state lies on disk
(RocksDB, saved to the checkpoint folder) and never expires: for each digest of
a blank-free text, how many rows had it, and the best row so far with its
doc_id and the place of its content (file and row number).  The next run goes
on from there and reads new files only.

A digest that more than one row has is a hit.  The texts of all hits are
compared byte by byte, and should two different texts ever share a digest, they
are grouped by their full bytes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.tables import new_workspace

BLANKS = " \t\n\x0b\f\r"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: State on disk; its logs take up disk space as they grow, not in advance.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def bare(text: Column) -> Column:
    """The text without any blank; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def placed(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """doc_id, digest, and the row's rank among equal texts: longest original
    first, then smallest doc_id, then the place of its content."""
    return docs.select(
        "doc_id", digest(bare(F.col("text"))).alias("digest"), F.col("text"),
        F.struct((-F.length(F.coalesce("text", F.lit("")))).alias("longest"), F.col("doc_id").alias("doc_id"),
                 F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("rank"))


def remember(spark: SparkSession, path: str, state: str, digest: Callable[[Column], Column] = sha256) -> None:
    """Take all files at ``path`` that the state has not seen into it.

    ``state`` is the stream's checkpoint folder.  A run that stops midway is
    finished by the next one; no row counts twice.
    """
    docs = spark.readStream.schema(spark.read.parquet(path).schema).parquet(path)
    grouped = placed(docs, digest).groupBy("digest").agg(F.min("rank").alias("best"), F.count("*").alias("n"))
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        query = (grouped.writeStream.format("noop").outputMode("update")
                 .option("checkpointLocation", state).trigger(availableNow=True).start())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value is not None else spark.conf.unset(key)
    query.awaitTermination()


def remembered(spark: SparkSession, state: str) -> DataFrame:
    """One row per digest: digest, best (the row that stays) and n."""
    return spark.read.format("statestore").load(state).select(
        "key.digest", F.col("value.min").alias("best"), F.col("value.count").alias("n"))


def clashes(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Digests whose rows do not all have the same bytes.

    Texts meet their digest through a hash of it, so that one very common text
    can be spread over tasks and is reduced there before the last comparison.
    """
    hits = groups.where("n > 1").select(F.xxhash64("digest").alias("hit"))
    texts = docs.select(F.xxhash64("digest").alias("hit"), "digest", bare(F.col("text")).alias("bytes"))
    return (texts.join(hits, "hit", "left_semi").groupBy("digest")
            .agg(F.min("bytes").alias("low"), F.max("bytes").alias("high"))
            .where("low != high").select("digest"))


def exact_duplicates(spark: SparkSession, path: str, state: str | None = None,
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group the documents at ``path`` (Parquet) by equal blank-free text.

    ``path`` needs doc_id and text; a single file is read as well as a folder.
    Returns one row per input row, dropped ones too: doc_id, keep_id,
    group_size, kept and digest.  Null texts count as empty and are equal to
    texts of blanks only.  Of rows that repeat a doc_id with the same text only
    one is kept; a null doc_id comes before all others.
    """
    path = path.rstrip("/")
    path = path if any(c in path for c in "*?[{") else f"{path[:-1]}[{path[-1]}]"  # streams take no single file
    state = state or new_workspace(spark, "exact-dedup")
    remember(spark, path, state, digest)
    groups = remembered(spark, state)
    docs = placed(spark.read.parquet(path), digest)
    different = f"{new_workspace(spark, 'digest-clashes')}/digests"
    clashes(docs, groups).write.parquet(different)
    different = spark.read.parquet(different)

    def shown(rows: DataFrame) -> DataFrame:
        return rows.select("doc_id", F.col("best.doc_id").alias("keep_id"), F.col("n").alias("group_size"),
                           (F.col("rank") == F.col("best")).alias("kept"), "digest")

    if different.isEmpty():
        return shown(docs.drop("text").join(groups, "digest"))
    alike = shown(docs.drop("text").join(groups, "digest").join(different, "digest", "left_anti"))
    texts = docs.join(different, "digest", "left_semi").withColumn("bytes", bare(F.col("text")))
    apart = texts.groupBy("digest", "bytes").agg(F.min("rank").alias("best"), F.count("*").alias("n"))
    return alike.unionByName(shown(texts.join(apart, ["digest", "bytes"])))


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The exact duplicates among ``documents``: which row stays for each."""
    found = exact_duplicates(spark, f"{folder.rstrip('/')}/documents.parquet")
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
