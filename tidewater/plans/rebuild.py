"""Rebuilding a bronze table from all of its landed files at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ..operators.cleanse import with_batch_lineage
from ..operators.sinks import swap_table
from ..sources.files import read_typed_batch
from ..util import base_name, q


def newest_rows(rows: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """One row per key (null is a key): the greatest by ``order``, then by the
    remaining ``columns`` in turn, nulls lowest and text by code point.

    Rows are compared while they are aggregated, so each task sends one row per
    key, however many rows one key has, and the result doesn't depend on how the
    rows are grouped or ordered.
    """
    ranked = [*order, *(c for c in columns if c not in order and c not in keys)]
    best = rows.groupBy(*map(q, keys)).agg(F.max(F.struct(*map(q, ranked))).alias("__best"))
    return best.select(*[F.col(q(c)) if c in keys else F.col("__best")[c].alias(c) for c in dict.fromkeys([*columns, *ranked])])


def newest_of_files(rows: DataFrame, files: DataFrame, keys: list[str], order_by: str, columns: list[str]) -> DataFrame:
    """The newest row per key over all files (ties: the later file, the greater
    path, the greater row): ``columns`` and ``_src_file_path``.

    The files' times go to the rows, so that a task compares the rows of the few
    files it reads, and only the newest of each task are shuffled.
    """
    times = files.groupBy("file_path").agg(F.max("file_modified_at").alias("file_modified_at"))
    dated = rows.join(F.broadcast(times), "file_path", "left")
    # All files lie below one root: their full paths order them as their relative ones do.
    return newest_rows(dated, keys, [order_by, "file_modified_at", "_src_file_path"], columns)


def rebuild_newest(spark: SparkSession, root: str, paths: list[str], files: DataFrame, schema: StructType, version: int,
                   keys: list[str], order_by: str, table: str, location: str, execution_id: str, ingested_at,
                   partition_col: str = "ingest_date") -> DataFrame:
    """Read all files below ``paths`` under the registry ``schema``, keep the
    newest row per key over all of them (ties: the later file, the greater
    path, the greater row) and put the result in place of ``table``.

    ``files`` gives each file's time (``file_path, file_modified_at``).  The new
    table is written beside the old one, which readers see until the swap.
    """
    rows = read_typed_batch(spark, root, paths, schema, keep_full_path=True)
    newest = newest_of_files(rows, files, keys, order_by, schema.fieldNames())
    trimmed = newest.select(*[F.trim(q(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(q(f.name))
                              for f in schema.fields], "_src_file_path", base_name("_src_file_path").alias("_src_file"))
    swap_table(with_batch_lineage(trimmed, execution_id, ingested_at, version, partition_col), table, location, partition_col)
    return spark.table(table)
