"""Audit ledgers built from a run history.

Each ledger is a transform over a table of runs and a table of per-file
attempts, so the same code records today's batch or recomputes years of
history.  Per-run counts are aggregated and joined back rather than taken
over a window, so a run holding a large share of all files is split by
adaptive skew-join handling instead of landing in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import path_exists
from ..util import base_name, extension, seconds_between

# Partitions of a ledger.
LEDGER_BUCKETS = 8
BYTES_PER_MB = 1_048_576.0


def unique_runs(runs: DataFrame) -> DataFrame:
    """One row per execution (repeated rows are copies) with its duration in
    seconds, null for runs that have not ended."""
    return runs.dropDuplicates(["execution_id"]).withColumn(
        "duration_seconds", seconds_between("started_at", "ended_at"))


def run_file_totals(run_files: DataFrame) -> DataFrame:
    """Per execution: number of file attempts and rows read."""
    return run_files.groupBy("execution_id").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.coalesce(F.sum("rows_read"), F.lit(0)).cast("bigint").alias("total_rows"),
    )


def rows_per_file(rows: DataFrame, manifest: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Exact rows per manifest file, 0 for files that gave no rows.

    Counts are aggregated map-side before the join, so a file holding a
    third of the rows ships one partial count per task.
    """
    counts = rows.groupBy(F.col(path_col).alias("file_path")).agg(F.count(F.lit(1)).alias("row_count"))
    files = manifest.select(F.col(path_col).alias("file_path")).distinct()
    return files.join(counts, "file_path", "left").select(
        "file_path", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"))


def batch_audit(runs: DataFrame, run_files: DataFrame) -> DataFrame:
    """One row per execution: files, rows, times, duration, user, status,
    mode, schema version and duplicates removed."""
    r = unique_runs(runs)
    totals = run_file_totals(run_files)
    return r.join(totals, "execution_id", "left").select(
        "execution_id", "domain",
        F.coalesce(F.col("file_count"), F.lit(0)).cast("bigint").alias("file_count"),
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.col("started_at").alias("start_time"),
        F.col("ended_at").alias("end_time"),
        F.col("duration_seconds").cast("double"),
        "user_name", "status", "processing_mode",
        F.col("schema_version").cast("int"),
        F.col("duplicates_removed").cast("bigint"),
    )


def appended(rows: DataFrame, path: str) -> DataFrame:
    """Append rows to the ledger at ``path``; returns the whole ledger."""
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.parquet(path)


def recorded(rows: DataFrame, path: str) -> DataFrame:
    """Put rows into the ledger at ``path``, in place of what it holds of the
    same executions, so a repeated run leaves one row per key; returns the whole
    ledger.

    A ledger is partitioned by a hash of the execution.  Only the partitions
    that the rows belong to are written anew, each swapped in when it is done.
    """
    spark = rows.sparkSession
    new = rows.withColumn("bucket", F.pmod(F.xxhash64("execution_id"), F.lit(LEDGER_BUCKETS)).cast("int"))
    schema = new.schema
    if path_exists(spark, path):
        held = spark.read.schema(schema).parquet(path).join(new.select("bucket").distinct(), "bucket", "left_semi")
        new = new.unionByName(held.join(new.select("execution_id").distinct(), "execution_id", "left_anti"))
    (new.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))
    return spark.read.schema(schema).parquet(path).select(*rows.columns)


def batch_files(run_files: DataFrame) -> DataFrame:
    """The batch-files detail ledger: one row per file of each execution with
    its exact row count."""
    return run_files.select(
        "execution_id",
        base_name("file_path").alias("file_name"),
        "file_path",
        F.col("file_size").cast("bigint"),
        F.col("file_modified_at").alias("file_modified_timestamp"),
        F.col("rows_read").cast("bigint").alias("row_count"),
        F.when(F.col("status") == "SUCCESS", "SUCCESS").otherwise("FAILED").alias("status"),
    )


def file_audit(run_files: DataFrame, runs: DataFrame) -> DataFrame:
    """The per-file audit ledger: one row per attempt, success or failure.

    Failures are recorded as ``FAILED`` whatever the attempt wrote.  Schema,
    read properties and processing details are JSON text.
    """
    r = runs.dropDuplicates(["execution_id"]).select(
        "execution_id", F.col("user_name").alias("__user"), F.col("domain").alias("__domain"),
        F.col("schema_version").alias("__version"), F.col("processing_mode").alias("__mode"))
    f = run_files.join(r, "execution_id", "left")
    return f.select(
        "execution_id",
        base_name("file_path").alias("file_name"),
        "file_path",
        F.col("file_size").cast("bigint"),
        F.col("file_modified_at").alias("file_modified_timestamp"),
        F.col("started_at").alias("start_time"),
        F.col("ended_at").alias("end_time"),
        F.col("__user").alias("user_name"),
        F.when(F.col("status") == "SUCCESS", "SUCCESS").otherwise("FAILED").alias("status"),
        F.col("rows_read").cast("bigint").alias("rows_processed"),
        F.to_json(F.struct(F.col("__domain").alias("domain"), F.col("__version").alias("schema_version"))).alias("schema_info"),
        F.to_json(F.struct(extension("file_path").alias("extension"), F.col("file_size").alias("size_bytes"),
                           F.col("file_modified_at").cast("string").alias("modified_at"))).alias("file_properties"),
        F.to_json(F.struct(F.col("status").alias("recorded_status"), F.col("error_message"),
                           F.col("__mode").alias("processing_mode"))).alias("processing_details"),
    )


def file_throughput(runs: DataFrame, run_files: DataFrame) -> DataFrame:
    """Per file attempt of a finished run: MB, an even share of the run's
    seconds, rows/s and MB/s (both 0 when the share is 0)."""
    r = unique_runs(runs).where(F.col("duration_seconds").isNotNull()).select(
        "execution_id", F.col("duration_seconds").alias("__run_secs"), F.col("ended_at").alias("timestamp"))
    n = run_files.groupBy("execution_id").agg(F.count(F.lit(1)).alias("__files"))
    f = run_files.join(r, "execution_id").join(n, "execution_id")
    secs = F.col("__run_secs") / F.col("__files")
    mb = F.col("file_size") / F.lit(BYTES_PER_MB)
    return f.select(
        "execution_id",
        base_name("file_path").alias("file_name"),
        "file_path",
        mb.cast("double").alias("file_size_mb"),
        F.col("rows_read").cast("bigint").alias("row_count"),
        secs.cast("double").alias("duration_seconds"),
        F.when(secs == 0, F.lit(0.0)).otherwise(F.col("rows_read") / secs).cast("double").alias("rows_per_second"),
        F.when(secs == 0, F.when(mb.isNotNull(), F.lit(0.0))).otherwise(mb / secs).cast("double").alias("mb_per_second"),
        "timestamp",
    )


def open_runs(runs: DataFrame, as_of, hours: float = 2) -> DataFrame:
    """Per domain, runs with no end that started within ``hours`` before
    ``as_of``.  An advisory report, not a lock."""
    r = runs.dropDuplicates(["execution_id"])
    t = F.lit(as_of).cast("timestamp_ntz")
    lo = t - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(hours) * 3600))
    is_open = F.col("ended_at").isNull() & (F.col("started_at") > lo) & (F.col("started_at") <= t)
    return r.groupBy("domain").agg(F.count_if(is_open).cast("bigint").alias("open_runs"))


def files_in_flight(claims: DataFrame) -> DataFrame:
    """(execution, file) pairs with a ``PROCESSING`` claim and no ``RELEASED``
    event, with the earliest claim time; one aggregation, no anti-join."""
    g = claims.groupBy("execution_id", "file_path").agg(
        F.min(F.when(F.col("status") == "PROCESSING", F.col("claimed_at"))).alias("claimed_at"),
        F.max((F.col("status") == "RELEASED").cast("int")).alias("__released"),
    )
    return g.where(F.col("claimed_at").isNotNull() & (F.col("__released") == 0)).drop("__released")


def run_outcomes(runs: DataFrame, run_files: DataFrame, slow_seconds: float = 600) -> DataFrame:
    """Each run's exit status and notice, first rule wins: failed; still open
    (left out); no files; files but no rows; slower than ``slow_seconds``;
    plain success."""
    r = unique_runs(runs)
    t = run_file_totals(run_files)
    j = r.join(t, "execution_id", "left").withColumns({
        "__files": F.coalesce(F.col("file_count"), F.lit(0)),
        "__rows": F.coalesce(F.col("total_rows"), F.lit(0)),
    })
    failed = F.col("status").isin("FAILED", "ERROR")
    j = j.where(failed | F.col("ended_at").isNotNull())
    outcome = (F.when(failed, "FAILED").when(F.col("__files") == 0, "SUCCESS")
               .when(F.col("__rows") == 0, "WARNING").otherwise("SUCCESS"))
    severity = (F.when(failed, "ERROR").when(F.col("__files") == 0, F.lit(None))
                .when(F.col("__rows") == 0, "WARNING")
                .when(F.col("duration_seconds") > slow_seconds, "WARNING"))
    message = (F.when(failed, F.format_string("Ingestion failed for %s: %s", F.col("domain"),
                                              F.coalesce(F.col("error_message"), F.lit("unknown error"))))
               .when(F.col("__files") == 0, F.lit(None))
               .when(F.col("__rows") == 0, F.format_string("Run processed %d files but wrote no rows", F.col("__files")))
               .when(F.col("duration_seconds") > slow_seconds,
                     F.format_string("Slow run: %.1f seconds for %d files", F.col("duration_seconds"), F.col("__files"))))
    return j.select(
        "execution_id", "domain", outcome.alias("outcome"), severity.cast("string").alias("severity"),
        F.coalesce(F.col("ended_at"), F.col("started_at")).alias("notice_time"),
        message.cast("string").alias("message"),
    )


def notifications(outcomes: DataFrame) -> DataFrame:
    """The notifications ledger rows for outcomes that raise a notice."""
    return outcomes.where(F.col("severity").isNotNull()).select(
        F.col("notice_time").alias("timestamp"), "severity", "message", "domain", "execution_id")


def run_notification(outcomes: DataFrame) -> DataFrame:
    """One notifications ledger row for each outcome: its notice, or an
    ``INFO`` row for a run that ended without one."""
    return outcomes.select(
        F.col("notice_time").alias("timestamp"), F.coalesce("severity", F.lit("INFO")).alias("severity"),
        F.coalesce("message", F.format_string("Ingestion of %s finished", F.col("domain"))).alias("message"),
        "domain", "execution_id")


def ingestion_log(rows: DataFrame, columns: list[str], ingested_at: dt.datetime | str, source_system: str,
                  user: str | None = None, path_col: str = "file_path",
                  status: str = "SUCCESS", error_message: str | None = None) -> DataFrame:
    """Nine-column log record per source file read: time, path, format,
    rows, schema, status, error, system and user.

    The user falls back to the session's user, else ``unknown_user``.
    """
    who = F.lit(user) if user is not None else F.coalesce(F.current_user(), F.lit("unknown_user"))
    schema_text = ",".join(columns)
    stamp = ingested_at if isinstance(ingested_at, str) else ingested_at.strftime("%Y-%m-%d %H:%M:%S")
    g = rows.groupBy(F.col(path_col).alias("source_file_path")).agg(F.count(F.lit(1)).alias("row_count"))
    return g.select(
        F.lit(stamp).alias("timestamp_utc"),
        "source_file_path",
        extension("source_file_path").alias("file_format"),
        F.col("row_count").cast("bigint"),
        F.lit(schema_text).alias("source_schema"),
        F.lit(status).alias("status"),
        F.lit(error_message).cast("string").alias("error_message"),
        F.lit(source_system).alias("source_system"),
        who.cast("string").alias("triggered_by"),
    )


def ingestion_log_from_layouts(layouts: DataFrame, ingested_at, source_system: str, user: str | None = None,
                               status=None, error_message=None) -> DataFrame:
    """Log records from per-file layouts (``file_path, names, rows``): each
    file's own columns become its ``source_schema``."""
    who = F.lit(user) if user is not None else F.coalesce(F.current_user(), F.lit("unknown_user"))
    stamp = ingested_at if isinstance(ingested_at, str) else ingested_at.strftime("%Y-%m-%d %H:%M:%S")
    st = status if status is not None else F.lit("SUCCESS")
    err = error_message if error_message is not None else F.lit(None).cast("string")
    return layouts.select(
        F.lit(stamp).alias("timestamp_utc"),
        F.col("file_path").alias("source_file_path"),
        extension("file_path").alias("file_format"),
        F.col("rows").cast("bigint").alias("row_count"),
        F.array_join("names", ",").alias("source_schema"),
        st.cast("string").alias("status"),
        err.cast("string").alias("error_message"),
        F.lit(source_system).alias("source_system"),
        who.cast("string").alias("triggered_by"),
    )
