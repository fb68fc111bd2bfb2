"""Multi-file batch ingestion into a bronze table, with its ledgers.

One run: report open runs of the domain; list pending files (no successful
audit row, by full path); claim them; record the batch (id, date, file list)
before any data is written; read all pending files in one scan under the
registry schema; deduplicate; trim; add lineage; write the batch; then write
the batch, file, throughput, cost and notification ledgers and release the
claims.

The table grows with its files: a column that it lacks is recorded before the
write, joins it as text (or as the registry types it) and is announced once.

Retries are safe.  The bronze table is partitioned by ingestion date and
execution id and each batch is written with dynamic partition overwrite, so
writing a batch again replaces its rows.  A run that finds a recorded batch
without a batch-audit row (it stopped between the data write and the
ledgers) reuses that batch's id, date and files, rewrites its rows and then
writes the missing ledger rows, once.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ..operators import cleanse as P
from ..operators import contracts as K
from ..operators import cost as C
from ..operators import dedup as D
from ..operators import ledger as L
from ..operators.growing import grow_table, read_growing
from ..operators.ingest import pending_files
from ..sources import files as S
from ..tables import path_exists
from ..util import base_name, q

LEDGER_SCHEMAS = {
    "batch_manifest": ("execution_id string, domain string, ingest_date date, ingested_at timestamp, "
                       "schema_version int, file_path string, file_modified_at timestamp_ntz, file_size bigint, "
                       "recorded_at timestamp"),
    "claims": "execution_id string, file_path string, status string, claimed_at timestamp_ntz",
    "file_audit": ("execution_id string, file_name string, file_path string, file_size bigint, "
                   "file_modified_timestamp timestamp_ntz, start_time timestamp_ntz, end_time timestamp_ntz, "
                   "user_name string, status string, rows_processed bigint, schema_info string, "
                   "file_properties string, processing_details string"),
    "batch_audit": ("execution_id string, domain string, file_count bigint, total_rows bigint, "
                    "start_time timestamp_ntz, end_time timestamp_ntz, duration_seconds double, user_name string, "
                    "status string, processing_mode string, schema_version int, duplicates_removed bigint"),
    "batch_files": ("execution_id string, file_name string, file_path string, file_size bigint, "
                    "file_modified_timestamp timestamp_ntz, row_count bigint, status string"),
    "notifications": "timestamp timestamp_ntz, severity string, message string, domain string, execution_id string",
}


@dataclass
class BatchConfig:
    """What to load and how.

    ``name_contains``/``name_suffix`` select files by base name (the suffix
    is case-sensitive); ``name_contains`` defaults to the registry's file
    pattern.  ``keys``/``order_by``/``tiebreak`` drive ``keep_latest``.
    """

    domain: str
    strategy: str = "keep_all"
    keys: list[str] = field(default_factory=list)
    order_by: str | None = None
    tiebreak: list[str] = field(default_factory=lambda: ["file_modified_at", "file_path"])
    name_contains: str | None = None
    name_suffix: str = ".csv"
    partition_col: str = "ingest_date"
    user: str = "svc-bronze-loader"
    processing_mode: str = "parallel_batch"
    cluster_id: str | None = None
    cluster_source: str | None = None
    num_workers: int | None = None
    driver_node_type: str | None = None
    worker_node_type: str | None = None
    open_run_hours: float = 2
    # A recorded batch without an audit row belongs to a live run until it is
    # this old; after that the next run takes it over and finishes it.
    takeover_hours: float = 2
    # Quoted fields may span lines; such files are read whole, one task each.
    # Feeds known to have no line breaks inside fields can set False so
    # Spark splits large files.
    multi_line: bool = True


@dataclass
class Workspace:
    """Where a pipeline keeps its tables: the bronze table and the ledgers."""

    root: str

    def ledger(self, name: str) -> str:
        return f"{self.root}/ledgers/{name}"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"


@dataclass
class BatchResult:
    success: bool
    execution_id: str | None
    files: int
    rows: int
    duration_seconds: float
    table: str
    status: str
    open_runs: int = 0
    duplicates_removed: int = 0
    retried: bool = False
    error: str | None = None


def read_ledger(spark: SparkSession, ws: Workspace, name: str) -> DataFrame:
    """A ledger as a DataFrame; an absent ledger reads as empty."""
    path = ws.ledger(name)
    schema = LEDGER_SCHEMAS[name]
    if path_exists(spark, path):
        cols = [c.strip().split(" ")[0] for c in schema.split(",")]
        return spark.read.schema(schema).parquet(path).select(*cols)
    return spark.createDataFrame([], schema)


# Each ledger is partitioned by execution (claims also by event), and every
# write replaces only its own partitions: a retried run rewrites its ledger
# rows instead of adding a second copy.
LEDGER_KEYS = {"claims": ["execution_id", "status"]}


def _append(df: DataFrame, ws: Workspace, name: str) -> None:
    keys = LEDGER_KEYS.get(name, ["execution_id"])
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys)
     .parquet(ws.ledger(name)))


def read_bronze(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The bronze table with every batch's columns."""
    return read_growing(spark, ws.bronze)


def select_files(manifest: DataFrame, cfg: BatchConfig, pattern: str | None) -> DataFrame:
    name = base_name("file_path")
    contains = pattern if cfg.name_contains is None else cfg.name_contains
    cond = name.endswith(cfg.name_suffix)
    if contains:
        cond = cond & name.contains(contains)
    return manifest.where(cond)


def find_pending(spark: SparkSession, ws: Workspace, manifest: DataFrame, history: DataFrame | None,
                 cfg: BatchConfig, pattern: str | None) -> DataFrame:
    """Files of the feed with no successful attempt in the history or in
    this workspace's file audit."""
    audit = read_ledger(spark, ws, "file_audit").select("file_path", "status")
    if history is not None:
        audit = audit.unionByName(history.select("file_path", "status"))
    return pending_files(select_files(manifest, cfg, pattern), audit)


def unfinished_batches(spark: SparkSession, ws: Workspace, domain: str) -> DataFrame:
    """Recorded files of the domain's batches that have no batch-audit row:
    still being loaded, or left by a run that stopped."""
    recorded = read_ledger(spark, ws, "batch_manifest").where(F.col("domain") == domain)
    return recorded.join(read_ledger(spark, ws, "batch_audit").select("execution_id"), "execution_id", "left_anti")


def abandoned_batch(unfinished: DataFrame, hours: float):
    """The oldest unfinished batch recorded at least ``hours`` ago, as one
    row with its file count, or None."""
    age = F.unix_micros(F.current_timestamp()) - F.unix_micros("recorded_at")
    runs = unfinished.groupBy("execution_id", "ingested_at", "schema_version").agg(
        F.min("recorded_at").alias("recorded_at"), F.count(F.lit(1)).alias("files"))
    return runs.where(age >= hours * 3_600_000_000).orderBy("recorded_at", "execution_id").first()


def load_batch(raw: DataFrame, files: DataFrame, schema: StructType, cfg: BatchConfig, execution_id: str,
               ingested_at, schema_version: int) -> tuple[DataFrame, Observation]:
    """Typed, deduplicated, trimmed rows of the batch's files with lineage,
    under the table's columns."""
    typed = S.type_columns(raw, schema, keep=("file_path", "_src_file_path", "_src_file"))
    obs_in = Observation(f"read-{execution_id}")
    typed = typed.observe(obs_in, F.count(F.lit(1)).alias("rows_read"))
    if cfg.strategy == "keep_latest":
        meta = files.select("file_path", "file_modified_at")
        typed = typed.join(meta, "file_path", "left")
        kept, _ = D.dedup_latest(typed, cfg.keys, F.col(q(cfg.order_by)), "keep_latest", cfg.tiebreak)
    else:
        kept, _ = D.dedup_latest(typed, cfg.keys, None, cfg.strategy)
    trimmed = kept.select(
        *[F.trim(F.col(q(f.name))).alias(f.name) if isinstance(f.dataType, StringType) else F.col(q(f.name))
          for f in schema.fields],
        "_src_file_path", "_src_file",
    )
    return P.with_batch_lineage(trimmed, execution_id, ingested_at, schema_version, cfg.partition_col), obs_in


def write_batch(df: DataFrame, ws: Workspace, cfg: BatchConfig) -> int:
    """Write (or rewrite) one batch's partition; returns rows written."""
    obs = Observation("bronze-write")
    # Rebalance so adaptive execution sizes the output files, instead of one
    # small file per landed file (or per shuffle partition).
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows")).hint("rebalance")
    (counted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(cfg.partition_col, "_execution_id").parquet(ws.bronze))
    return int((obs.get or {}).get("rows", 0))


def record_batch(spark: SparkSession, ws: Workspace, files: DataFrame, cfg: BatchConfig, execution_id: str,
                 ingested_at, schema_version: int) -> int:
    """The batch's id, date and file list, recorded before any data write;
    returns the number of files recorded."""
    obs = Observation(f"record-{execution_id}")
    rec = files.select(
        F.lit(execution_id).alias("execution_id"), F.lit(cfg.domain).alias("domain"),
        F.to_date(F.lit(ingested_at).cast("timestamp")).alias("ingest_date"),
        F.lit(ingested_at).cast("timestamp").alias("ingested_at"),
        F.lit(schema_version).cast("int").alias("schema_version"),
        "file_path", F.col("file_modified_at").cast("timestamp_ntz"),
        F.col("file_size").cast("bigint"), F.current_timestamp().alias("recorded_at")) \
        .observe(obs, F.count(F.lit(1)).alias("files"))
    _append(rec, ws, "batch_manifest")
    return int((obs.get or {}).get("files", 0))


def claim(ws: Workspace, files: DataFrame, execution_id: str, status: str) -> None:
    rows = files.select(F.lit(execution_id).alias("execution_id"), "file_path", F.lit(status).alias("status"),
                        F.localtimestamp().cast("timestamp_ntz").alias("claimed_at"))
    _append(rows, ws, "claims")


def write_ledgers(spark: SparkSession, ws: Workspace, cfg: BatchConfig, execution_id: str, files: DataFrame,
                  rows_per_file: DataFrame, started: dt.datetime, ended: dt.datetime, status: str,
                  schema_version: int, duplicates_removed: int, rates: DataFrame | None,
                  error: str | None = None, new_columns: list[str] | None = None) -> None:
    """Batch audit, batch files, file audit, throughput, cost and notification
    rows of one run, derived with the same operators that rebuild them from
    history."""
    run = spark.createDataFrame([(
        execution_id, cfg.domain, started, ended, status, error, cfg.user, cfg.processing_mode, schema_version,
        cfg.strategy, cfg.cluster_id, cfg.cluster_source, cfg.num_workers, cfg.driver_node_type,
        cfg.worker_node_type, duplicates_removed)],
        "execution_id string, domain string, started_at timestamp_ntz, ended_at timestamp_ntz, status string, "
        "error_message string, user_name string, processing_mode string, schema_version int, "
        "dedup_strategy string, cluster_id string, cluster_source string, num_workers int, "
        "driver_node_type string, worker_node_type string, duplicates_removed bigint")
    detail = files.join(rows_per_file, "file_path", "left").select(
        F.lit(execution_id).alias("execution_id"), base_name("file_path").alias("file_name"), "file_path",
        F.col("file_size").cast("bigint"), F.col("file_modified_at").cast("timestamp_ntz").alias("file_modified_timestamp"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.lit("SUCCESS" if status == "SUCCESS" else "FAILED").alias("status"))
    # The batch-files ledger is written first; every other ledger is derived
    # from that written table, so the batch's files are not recomputed.
    _append(detail, ws, "batch_files")
    written = read_ledger(spark, ws, "batch_files").where(F.col("execution_id") == execution_id)
    attempts = written.select(
        "execution_id", "file_path", "file_size", F.col("file_modified_timestamp").alias("file_modified_at"),
        F.lit(started.isoformat()).cast("timestamp_ntz").alias("started_at"),
        F.lit(ended.isoformat()).cast("timestamp_ntz").alias("ended_at"),
        "status", F.col("row_count").alias("rows_read"), F.lit(error).cast("string").alias("error_message"))
    incoming = run.select(F.col("ended_at").alias("timestamp"), "domain", "execution_id",
                          F.array(*[F.lit(c) for c in new_columns or []]).cast("array<string>").alias("names"))
    notices = L.run_notification(L.run_outcomes(run, attempts)).unionByName(
        K.new_column_notices(incoming, []).drop("new_columns"))
    ledgers = [
        (L.file_audit(attempts, run), "file_audit"),
        (L.file_throughput(run, attempts), "throughput"),
        (notices, "notifications"),
    ]
    if rates is not None:
        ledgers.append((C.file_cost(run, attempts, rates), "costs"))
    # The derived ledgers are independent small jobs; Spark runs jobs
    # submitted from several threads side by side.
    with ThreadPoolExecutor(max_workers=len(ledgers)) as pool:
        # The threads keep the caller's job group.
        append = inheritable_thread_target(spark)(_append)
        for f in [pool.submit(append, df, ws, name) for df, name in ledgers]:
            f.result()
    # The batch-audit row marks the batch as complete, so it is written last.
    _append(L.batch_audit(run, attempts), ws, "batch_audit")


def ingest_batch(spark: SparkSession, ws: Workspace, landing_root: str, manifest: DataFrame, registry: DataFrame,
                 cfg: BatchConfig, history: DataFrame | None = None, runs: DataFrame | None = None,
                 rates: DataFrame | None = None, execution_id: str | None = None,
                 ingested_at: dt.datetime | str | None = None, stop_after_data: bool = False) -> BatchResult:
    """Load every pending file of one feed once and record the run.

    ``manifest``: ``file_path`` (relative to ``landing_root``),
    ``file_modified_at``, ``file_size``.  ``history``: earlier file
    attempts (``file_path, status``); ``runs``: earlier runs, for the open
    runs report.  ``stop_after_data`` ends the run right after the data
    write, leaving its ledgers to a retry.
    """
    t0 = time.monotonic()
    clock = dt.datetime.now(dt.timezone.utc)
    # Ledger columns without a zone hold the UTC clock.
    started = clock.replace(tzinfo=None)
    version, schema, hints = K.domain_schema(registry, cfg.domain)
    open_now = 0
    if runs is not None:
        as_of = ingested_at or started.isoformat(sep=" ")
        rep = L.open_runs(runs.where(F.col("domain") == cfg.domain), as_of, cfg.open_run_hours).collect()
        open_now = int(rep[0]["open_runs"]) if rep else 0

    unfinished = abandoned = None
    if path_exists(spark, ws.ledger("batch_manifest")):
        unfinished = unfinished_batches(spark, ws, cfg.domain)
        abandoned = abandoned_batch(unfinished, cfg.takeover_hours)
    retried = abandoned is not None
    if retried:
        n_files = abandoned["files"]
        execution_id = abandoned["execution_id"]
        ingested_at = abandoned["ingested_at"]
        if abandoned["schema_version"] != version:
            version, schema, _ = K.domain_schema(registry, cfg.domain, abandoned["schema_version"])
    else:
        pend = find_pending(spark, ws, manifest, history, cfg, hints.get("file_pattern"))
        if unfinished is not None:
            pend = pend.join(unfinished.select("file_path"), "file_path", "left_anti")
        execution_id = execution_id or str(uuid.uuid4())
        ingested_at = ingested_at or clock
        n_files = record_batch(spark, ws, pend, cfg, execution_id, ingested_at, version)
        if n_files == 0:
            return BatchResult(True, None, 0, 0, time.monotonic() - t0, ws.bronze, "NO_FILES", open_now)
    # The recorded file list is the batch: stable across claims, reads and ledgers.
    files = read_ledger(spark, ws, "batch_manifest").where(F.col("execution_id") == execution_id) \
        .select("file_path", "file_modified_at", "file_size")

    claim(ws, files, execution_id, "PROCESSING")
    status, error = "SUCCESS", None
    rows = removed = 0
    added: list[str] = []
    try:
        paths = [r["file_path"] for r in files.select("file_path").collect()]
        raw = S.read_csv(spark, landing_root, paths, keep_full_path=True, multi_line=cfg.multi_line)
        found = [c for c in raw.columns if c != "file_path"]
        columns, added = grow_table(spark, ws.bronze, execution_id, schema, found, cfg.partition_col)
        batch, obs_in = load_batch(raw, files, columns, cfg, execution_id, ingested_at, version)
        rows = write_batch(batch, ws, cfg)
        rows_in = int((obs_in.get or {}).get("rows_read", rows))
        removed = max(rows_in - rows, 0)
        if stop_after_data:
            return BatchResult(False, execution_id, n_files, rows, time.monotonic() - t0, ws.bronze,
                               "STOPPED", open_now, removed, retried)
    except Exception as exc:
        status, error = "FAILED", f"{type(exc).__name__}: {exc}"
    ended = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if status == "SUCCESS":
        # Only this batch's partition and one column are read back: partition
        # pruning on the execution id, no schema merge over the whole table.
        written = spark.read.parquet(ws.bronze).where(F.col("_execution_id") == execution_id) \
            .select("_src_file_path")
        per_file = _rows_by_file(written, files, landing_root)
    else:
        per_file = files.select("file_path", F.lit(0).cast("bigint").alias("row_count"))
    write_ledgers(spark, ws, cfg, execution_id, files, per_file, started, ended, status, version, removed, rates, error,
                  added)
    claim(ws, files, execution_id, "RELEASED")
    return BatchResult(status == "SUCCESS", execution_id, n_files, rows, time.monotonic() - t0, ws.bronze,
                       status, open_now, removed, retried, error)


def _rows_by_file(written: DataFrame, files: DataFrame, landing_root: str) -> DataFrame:
    """Exact rows written per file of the batch (0 for files with none),
    keyed by the file's path relative to the landing root."""
    counts = written.groupBy(S.relative_path(F.col("_src_file_path"), landing_root).alias("file_path")) \
        .agg(F.count(F.lit(1)).alias("__n"))
    return files.select("file_path").join(counts, "file_path", "left").select(
        "file_path", F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("row_count"))


TIMINGS_SCHEMA = ("file_count int, files_loaded bigint, rows_loaded bigint, seconds double, rows_per_second double, "
                  "job_count bigint")


def time_batches(spark: SparkSession, landings: dict[int, str], root: str, registry: DataFrame, cfg: BatchConfig,
                 rates: DataFrame | None = None) -> DataFrame:
    """Load each landing root as one batch into an empty table of its own and
    report, per number of files, what was loaded and how long it took from
    listing the files to the last ledger row, with the Spark jobs started."""
    sc = spark.sparkContext
    timings = []
    for files, landing in landings.items():
        ws = Workspace(f"{root}/{files}")
        group = f"load-{uuid.uuid4()}"
        sc.setJobGroup(group, f"load of {files} files")
        began = time.monotonic()
        try:
            manifest = S.list_files(spark, landing).select(
                "file_path", F.col("modified_at").alias("file_modified_at"), F.col("size").alias("file_size"))
            result = ingest_batch(spark, ws, landing, manifest, registry, cfg, rates=rates)
            seconds = time.monotonic() - began
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
            sc.setLocalProperty("spark.job.description", None)
        jobs = len(sc.statusTracker().getJobIdsForGroup(group))
        if not result.success:
            raise RuntimeError(f"loading {files} files failed: {result.error}")
        loaded = read_ledger(spark, ws, "file_audit").where("status = 'SUCCESS'").count()
        rows = read_bronze(spark, ws).count()
        timings.append((files, loaded, rows, seconds, rows / seconds, jobs))
    return spark.createDataFrame(timings, TIMINGS_SCHEMA)
