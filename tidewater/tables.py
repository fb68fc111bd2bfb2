"""Loading the landing-zone tables and locating shared scratch space."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Columns that every feed table carries besides its business columns.
FEED_META_COLUMNS = ("file_path", "file_modified_at")

# Feed table name -> dataset (landing folder) name.
FEED_DATASETS = {
    "invoice_lines": "ap_invoices",
    "po_lines": "purchase_orders",
    "freight_loads": "freight_loads",
    "supplier_master": "supplier_master",
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the Hadoop file system that
    serves the path (local, HDFS or an object store), without running a job."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    return path_exists(spark, f"{folder.rstrip('/')}/{name}.parquet")


def business_columns(df: DataFrame) -> list[str]:
    """The columns of a feed table that came from the landed file itself."""
    return [c for c in df.columns if c not in FEED_META_COLUMNS]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts and job-owned tables live there, because on a cluster it is
    the folder every executor can reach.  Only a local-mode session without
    the setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    base = tempfile.mkdtemp(prefix="tidewater-ckpt-")
    spark.conf.set("spark.checkpoint.dir", base)
    sc.setCheckpointDir(base)
    return base


def new_workspace(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if root.startswith("/") or root.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
