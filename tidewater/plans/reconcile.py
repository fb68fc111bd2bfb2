"""Comparisons across feeds and ledgers: re-sent files, rows against the file
audit, and ordered against invoiced spend."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import parse_accounting_amount
from ..operators.copies import resent_feed_files
from ..operators.dedup import counted_rows
from ..tables import FEED_DATASETS, business_columns, table
from .feed_tables import INVOICE_COLUMNS, accounting_amount_sql

LOADED_FEEDS = ("invoice_lines", "po_lines", "freight_loads")


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files of every feed that repeat an earlier file of their feed."""
    return resent_feed_files({feed: table(spark, folder, feed) for feed in FEED_DATASETS})


def reconciled(loaded: DataFrame, audit: DataFrame) -> DataFrame:
    """One row per file of the loaded rows (``file_path``) or the file audit
    (``file_path, status, rows_read``), with the first outcome that fits:
    unaudited (rows without a success), failed, matched, missing (audited rows
    of which none is there) or count_differs."""
    there = loaded.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows_in_table"))
    success = F.col("status").eqNullSafe("SUCCESS")
    audited = audit.groupBy("file_path").agg(
        F.count_if(success).alias("successes"), F.count_if(~success).alias("failures"),
        F.sum(F.when(success, F.col("rows_read"))).alias("rows_audited"))
    both = there.join(audited, "file_path", "full_outer").na.fill(0, ["rows_in_table", "successes", "failures"])
    outcome = (F.when((F.col("successes") == 0) & (F.col("rows_in_table") > 0), "unaudited")
               .when(F.col("successes") == 0, "failed").when(F.col("rows_in_table") == F.col("rows_audited"), "matched")
               .when(F.col("rows_in_table") == 0, "missing").otherwise("count_differs"))
    return both.select("file_path", "rows_in_table", "successes", "failures", "rows_audited", outcome.alias("outcome"))


def audit_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that each file left in the loaded feeds against the file audit."""
    loaded = reduce(DataFrame.unionAll, [table(spark, folder, feed).select("file_path") for feed in LOADED_FEEDS])
    return reconciled(loaded, table(spark, folder, "run_files"))


def latest_names(master: DataFrame) -> DataFrame:
    """``supplier_id, supplier_name`` of each supplier's latest master record
    (of several, the greatest name)."""
    newest = F.max(F.struct("file_modified_at", "supplier_name")).alias("newest")
    return master.groupBy("supplier_id").agg(newest).select("supplier_id", F.col("newest.supplier_name").alias("supplier_name"))


def supplier_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered against invoiced spend per supplier.  Lines that are repeated or
    sent again in another file count once."""
    sides = []
    for feed, amount, kind in (("po_lines", "total_spend_usd", "ordered"), ("invoice_lines", "invoice_net_amount_usd", "invoiced")):
        rows = table(spark, folder, feed)
        lines = counted_rows(rows.select(*business_columns(rows)))
        sides.append(lines.select("supplier_master_id", F.lit(kind).alias("kind"), parse_accounting_amount(F.col(amount)).alias("amount")))

    def total(kind: str):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("amount"))), F.lit(0)).cast("decimal(38,6)").alias(f"{kind}_usd")

    spend = sides[0].unionAll(sides[1]).groupBy("supplier_master_id").agg(
        *[F.count_if(F.col("kind") == kind).alias(f"{kind}_lines") for kind in ("ordered", "invoiced")],
        total("ordered"), total("invoiced"), F.count_if(F.col("amount").isNull()).alias("unread_amounts"))
    names = latest_names(table(spark, folder, "supplier_master")).withColumnRenamed("supplier_id", "supplier_master_id")
    return spend.join(names, "supplier_master_id", "left").select(
        "supplier_master_id", "supplier_name", "ordered_lines", "invoiced_lines", "ordered_usd", "invoiced_usd", "unread_amounts")


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the same tables (views under their names) stating what the
# jobs above return; the test suite compares the jobs with it.

# File paths with all rows of their file as one sorted list.
_COLUMNS = {
    "invoice_lines": [c for c in INVOICE_COLUMNS if c not in ("file_path", "file_modified_at")],
    "po_lines": ["purchase_order_num", "purchase_order_line_num", "purchase_order_date", "supplier_master_id", "supplier_name",
                 "part_number", "total_spend_local", "total_spend_usd", "received_date"],
    "freight_loads": ["load_number", "current_tender_timestamp", "customer_name", "current_tender_carrier", "origin_city",
                      "origin_state", "destination_city", "destination_state", "pickup_date", "weight_lbs", "miles",
                      "linehaul_amount", "load_status"],
    "supplier_master": ["supplier_id", "supplier_name", "country", "payment_terms", "tax_id"],
}

_FILES = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, file_path, max(file_modified_at) AS file_modified_at, count(*) AS row_count, "
    f"list_sort(list([{', '.join(f'ifnull({c}, {chr(39) * 2})' for c in columns)}])) AS rows FROM {feed} GROUP BY file_path"
    for feed, columns in _COLUMNS.items())

RESENT_FILES_SQL = f"""
WITH f AS ({_FILES}),
o AS (SELECT *, first_value(file_path) OVER (PARTITION BY feed, rows ORDER BY file_modified_at, file_path) AS original_path FROM f)
SELECT feed, file_path, file_modified_at, original_path, row_count FROM o WHERE file_path <> original_path
"""

AUDIT_RECONCILIATION_SQL = """
WITH t AS (SELECT file_path FROM invoice_lines UNION ALL SELECT file_path FROM po_lines UNION ALL SELECT file_path FROM freight_loads),
p AS (SELECT file_path FROM t UNION SELECT file_path FROM run_files),
j AS (SELECT file_path, (SELECT count(*) FROM t WHERE t.file_path = p.file_path) AS rows_in_table,
             (SELECT count(*) FROM run_files r WHERE r.file_path = p.file_path AND r.status = 'SUCCESS') AS successes,
             (SELECT count(*) FROM run_files r WHERE r.file_path = p.file_path AND r.status IS DISTINCT FROM 'SUCCESS') AS failures,
             (SELECT sum(rows_read) FROM run_files r WHERE r.file_path = p.file_path AND r.status = 'SUCCESS')::BIGINT AS rows_audited
      FROM p)
SELECT *, CASE WHEN successes = 0 AND rows_in_table > 0 THEN 'unaudited' WHEN successes = 0 THEN 'failed'
               WHEN rows_in_table = rows_audited THEN 'matched' WHEN rows_in_table = 0 THEN 'missing' ELSE 'count_differs' END AS outcome
FROM j
"""

SUPPLIER_SPEND_SQL = f"""
WITH i AS (SELECT DISTINCT {', '.join(_COLUMNS['invoice_lines'])} FROM invoice_lines),
o AS (SELECT DISTINCT {', '.join(_COLUMNS['po_lines'])} FROM po_lines),
l AS (SELECT supplier_master_id, 0 AS ordered, {accounting_amount_sql('invoice_net_amount_usd')} AS amount FROM i
      UNION ALL SELECT supplier_master_id, 1, {accounting_amount_sql('total_spend_usd')} FROM o),
m AS (SELECT supplier_id, supplier_name,
             row_number() OVER (PARTITION BY supplier_id ORDER BY file_modified_at DESC, supplier_name DESC NULLS LAST) AS n
      FROM supplier_master)
SELECT supplier_master_id, any_value(m.supplier_name) AS supplier_name, sum(ordered)::BIGINT AS ordered_lines,
       sum(1 - ordered)::BIGINT AS invoiced_lines,
       coalesce(sum(amount) FILTER (ordered = 1), 0)::DECIMAL(38, 6) AS ordered_usd,
       coalesce(sum(amount) FILTER (ordered = 0), 0)::DECIMAL(38, 6) AS invoiced_usd,
       count(*) FILTER (amount IS NULL) AS unread_amounts
FROM l LEFT JOIN m ON m.supplier_id = l.supplier_master_id AND m.n = 1
GROUP BY supplier_master_id
"""
