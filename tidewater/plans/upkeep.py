"""Jobs that maintain bronze tables: partitioned appends with widening,
drift-gated appends, domain overwrites and Z-order clustering rewrites.

Each takes ``(spark, folder)``, works in a fresh folder under the session's
checkpoint root and returns the resulting table's rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleanse as P
from ..operators import contracts as K
from ..operators import sinks as W
from ..tables import business_columns, new_workspace, table
from .feed_tables import typed_feed

SPLIT_AT = "2024-04-01 00:00:00"


def _database(spark: SparkSession, purpose: str) -> tuple[str, str]:
    ws = new_workspace(spark, purpose)
    db = f"tw_{purpose}_{uuid.uuid4().hex[:8]}"
    W.ensure_database(spark, db, f"{ws}/db")
    return db, ws


def append_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Freight rows typed by registry version 1 (files before April), then
    by version 2 (the rest), appended to a table partitioned by the file
    date; the second append widens the table by five columns."""
    db, _ = _database(spark, "append")
    target = f"{db}.freight_bronze"
    raw = table(spark, folder, "freight_loads")
    dates = raw.select("file_path", F.to_date("file_modified_at").alias("ingest_date")).distinct()
    early = raw.where(F.col("file_modified_at") < F.lit(SPLIT_AT).cast("timestamp_ntz")).select("file_path").distinct()
    v1 = typed_feed(spark, folder, "freight_loads", "freight_loads", 1).join(early, "file_path", "left_semi")
    v2 = typed_feed(spark, folder, "freight_loads", "freight_loads", 2).join(early, "file_path", "left_anti")
    first = W.append_partitioned(v1.join(dates, "file_path"), target, "ingest_date")
    second = W.append_partitioned(v2.join(dates, "file_path"), target, "ingest_date")
    if not first.created or len(second.added_columns) == 0:
        raise RuntimeError(f"unexpected append results: {first}, {second}")
    cols = ["file_path", "load_number", "current_tender_timestamp", "customer_name", "current_tender_carrier",
            "origin_city", "origin_state", "destination_city", "destination_state", "pickup_date", "weight_lbs",
            "miles", "linehaul_amount", "load_status", "ingest_date"]
    return spark.table(target).select(*cols)


def append_gated(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice rows of early files create the table; the purchase-order feed
    is refused by the drift gate; the remaining invoice rows are appended."""
    db, _ = _database(spark, "gated")
    target = f"{db}.ap_bronze"
    inv = table(spark, folder, "invoice_lines")
    po = table(spark, folder, "po_lines")
    cut = F.lit(SPLIT_AT).cast("timestamp_ntz")
    first = inv.where(F.col("file_modified_at") < cut).select(*business_columns(inv))
    rest = inv.where(~(F.col("file_modified_at") < cut)).select(*business_columns(inv))
    results = [
        W.append_gated(first, target, 0.8, 0.4),
        W.append_gated(po.select(*business_columns(po)), target, 0.8, 0.4),
        W.append_gated(rest, target, 0.8, 0.4),
    ]
    if results[1].status == "appended":
        raise RuntimeError("the purchase-order batch should have been refused")
    return spark.table(target).select(*business_columns(inv))


def overwrite_table(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase-order domain table replaced by the mapped feed."""
    db, _ = _database(spark, "overwrite")
    target = f"{db}.purchase_orders"
    po = table(spark, folder, "po_lines")
    mapped = P.map_to_domain(po, "purchase orders", P.default_mapping(po, "purchase orders"))
    earlier = mapped.select(*[F.upper(F.col(c)).alias(c) for c in mapped.columns])
    W.overwrite_table(earlier, target)
    W.overwrite_table(mapped, target)
    return spark.table(target)


def cluster_table(spark: SparkSession, folder: str) -> DataFrame:
    """Freight rows rewritten along a Z-order curve of the registry's
    clustering columns, at a new location."""
    registry = table(spark, folder, "schema_registry")
    _, _, hints = K.domain_schema(registry, "freight_loads")
    src_ws = new_workspace(spark, "cluster-src")
    typed = typed_feed(spark, folder, "freight_loads", "freight_loads")
    typed.write.parquet(f"{src_ws}/freight")
    source = spark.read.parquet(f"{src_ws}/freight")
    dst = new_workspace(spark, "cluster-dst")
    n_in = len(source.inputFiles())
    W.cluster_table(source, f"{dst}/freight", hints["zorder_by"], target_files=max(1, n_in // 4))
    return spark.read.parquet(f"{dst}/freight").select(*typed.columns)
