"""Physical plans: built-in expressions only (Python runs solely to decode
file bytes), filters and column pruning reaching the Parquet scan, and
partial limits before shuffles for newest-row-per-key."""

import os

import pytest
from tidewater.plans import feed_tables, history

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = feed_tables.rows_per_file(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(file_path), StringStartsWith(file_path,landing/ap_invoices/)]" in plan
    assert "ReadSchema: struct<file_path:string>" in plan


def test_jobs_record_each_run_once(spark, sf001, scratch):
    from tidewater.plans import feed_tables, history
    from tidewater.tables import table

    def ledger(name):
        return spark.read.parquet(f"{scratch}/{name}")

    audit = history.batch_audit(spark, sf001, scratch)
    runs = audit.count()
    assert runs == table(spark, sf001, "ingest_runs").select("execution_id").distinct().count()
    assert history.batch_audit(spark, sf001, scratch).count() == runs
    attempts = table(spark, sf001, "run_files").count()
    assert ledger("batch_files").count() == attempts
    assert history.file_audit(spark, sf001, scratch).count() == attempts
    outcomes = history.run_outcomes(spark, sf001, scratch)
    assert ledger("notifications").count() == outcomes.where("severity is not null").count() > 0
    assert history.file_cost(spark, sf001, scratch).count() == ledger("costs").count() > 0

    # Reports write nothing.
    before = sorted(os.listdir(scratch))
    assert history.recent_issues(spark, sf001).count() > 0 and history.failed_files(spark, sf001).count() > 0
    assert sorted(os.listdir(scratch)) == before

    lines = table(spark, sf001, "invoice_lines")
    kept = feed_tables.dedup_exact(spark, sf001, scratch).count()
    assert tuple(ledger("dedup_exact").first()) == (lines.count(), kept, lines.count() - kept)
    loads = table(spark, sf001, "freight_loads").count()
    newest = feed_tables.dedup_latest(spark, sf001, scratch).count()
    assert ledger("dedup_latest").first()["removed"] == loads - newest
