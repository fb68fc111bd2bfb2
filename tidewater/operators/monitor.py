"""Monitoring reports over the ledgers: recent runs, slow files, daily and
monthly cost, issues, failures, throughput, anomalies, service levels and
alerts.

"Last n days" means on or after midnight n days before ``as_of`` and not
after ``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..util import round_half_up, safe_ratio


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def last_days(col: str, as_of, days: int = 7) -> Column:
    t = _ts(as_of)
    start = F.date_sub(F.to_date(t), days).cast("timestamp_ntz")
    return (F.col(col) >= start) & (F.col(col) <= t)


def recent_runs(batch_audit: DataFrame, k: int = 10) -> DataFrame:
    """The k newest runs (ties to the smaller execution id), duration
    rounded half-up to one place."""
    return batch_audit.orderBy(F.col("start_time").desc(), F.col("execution_id").asc()).limit(k).select(
        "execution_id", "domain", "status", "start_time",
        round_half_up("duration_seconds", 1).alias("duration_seconds"),
        "file_count", "total_rows",
    )


def busiest_run(throughput: DataFrame) -> DataFrame:
    """The execution with the most throughput rows, ties to the smallest id."""
    return throughput.groupBy("execution_id").agg(F.count(F.lit(1)).alias("__n")) \
        .orderBy(F.col("__n").desc(), F.col("execution_id").asc()).limit(1).select("execution_id")


def slowest_files(throughput: DataFrame, execution_id: str | DataFrame) -> DataFrame:
    """One run's files, slowest first, with rounded rates and seconds."""
    if isinstance(execution_id, DataFrame):
        rows = throughput.join(execution_id, "execution_id", "left_semi")
    else:
        rows = throughput.where(F.col("execution_id") == execution_id)
    return rows.orderBy(F.col("duration_seconds").desc(), F.col("file_path").asc()).select(
        "file_name", "file_path", "row_count",
        round_half_up("rows_per_second", 0).alias("rows_per_second"),
        round_half_up("duration_seconds", 2).alias("duration_seconds"),
    )


def daily_cost(costs: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per day of the last ``days`` days: files, rows, total cost (4 places)
    and the unweighted mean cost per row (8 places), newest first."""
    rows = costs.where(last_days("start_time", as_of, days))
    return rows.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.sum("rows_processed").cast("bigint").alias("rows"),
        round_half_up(F.sum("total_cost_usd"), 4).alias("total_cost"),
        round_half_up(F.avg("cost_per_row"), 8).alias("avg_cost_per_row"),
    ).orderBy(F.col("day").desc())


def recent_issues(outcomes: DataFrame, as_of, days: int = 7) -> DataFrame:
    """ERROR and WARNING notices of the last ``days`` days, newest first."""
    return outcomes.where(F.col("severity").isin("ERROR", "WARNING") & last_days("notice_time", as_of, days)) \
        .orderBy(F.col("notice_time").desc(), F.col("execution_id").asc()) \
        .select("notice_time", "severity", "domain", "execution_id", "message")


def failed_files(file_audit: DataFrame, run_files: DataFrame | None = None) -> DataFrame:
    """Failed file attempts, newest first, with their error."""
    fa = file_audit.where(F.col("status") == "FAILED")
    if run_files is not None:
        err = run_files.select("execution_id", "file_path", "error_message").dropDuplicates(["execution_id", "file_path"])
        fa = fa.join(err, ["execution_id", "file_path"], "left")
    else:
        fa = fa.withColumn("error_message", F.get_json_object("processing_details", "$.error_message"))
    return fa.orderBy(F.col("start_time").desc(), "execution_id", "file_path").select(
        "execution_id", "file_name", "file_path", "start_time", "end_time", "error_message")


def cost_by_cluster(costs: DataFrame) -> DataFrame:
    """Per cluster id (null is one group): cost rows, mean cost per row
    (8 places) and total (2 places), costliest first."""
    g = costs.groupBy("cluster_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.avg("cost_per_row").alias("__avg"),
        F.sum("total_cost_usd").alias("__total"),
    )
    return g.orderBy(F.col("__total").desc_nulls_last(), F.col("cluster_id").asc_nulls_first()).select(
        "cluster_id", "runs",
        round_half_up("__avg", 8).alias("avg_cost_per_row"),
        round_half_up("__total", 2).alias("total_cost"),
    )


def throughput_summary(throughput: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Files, mean and minimum rows/s over files of the last ``days`` days."""
    return throughput.where(last_days("timestamp", as_of, days)).agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.avg("rows_per_second").cast("double").alias("avg_rows_per_second"),
        F.min("rows_per_second").cast("double").alias("min_rows_per_second"),
    )


def cost_breakdown(costs: DataFrame, dimensions: tuple[str, ...] = ("compute_class", "domain")) -> DataFrame:
    """Total cost, rows, MB, cost per row and per MB (ratios of sums), by
    each dimension in turn, stacked."""
    stacked = costs.select(
        F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                           for d in dimensions])),
        "total_cost_usd", "rows_processed", "file_size_mb",
    )
    g = stacked.groupBy("dimension", "value").agg(
        F.sum("total_cost_usd").cast("double").alias("total_cost"),
        F.sum("rows_processed").cast("bigint").alias("rows"),
        F.sum("file_size_mb").cast("double").alias("mb"),
    )
    return g.withColumns({
        "cost_per_row": safe_ratio("total_cost", "rows"),
        "cost_per_mb": safe_ratio("total_cost", "mb"),
    })


def monthly_cost_projection(costs: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Month-to-date cost / days elapsed x days in the month."""
    d = F.lit(as_of).cast("date")
    month = F.trunc(d, "month")
    mtd = costs.where((F.to_date("start_time") >= month) & (F.to_date("start_time") <= d)) \
        .agg(F.coalesce(F.sum("total_cost_usd"), F.lit(0.0)).cast("double").alias("mtd_cost"))
    return mtd.select(
        month.alias("month"), "mtd_cost",
        F.dayofmonth(d).cast("int").alias("days_elapsed"),
        F.dayofmonth(F.last_day(d)).cast("int").alias("days_in_month"),
    ).withColumn("projected_cost", F.col("mtd_cost") / F.col("days_elapsed") * F.col("days_in_month"))


def daily_cost_per_row(costs: DataFrame) -> DataFrame:
    """Per (domain, day): sum of cost / sum of rows; days with no rows have
    no value."""
    g = costs.groupBy("domain", F.to_date("start_time").alias("day")).agg(
        F.sum("total_cost_usd").alias("__cost"), F.sum("rows_processed").alias("__rows"))
    return g.where(F.col("__rows") != 0).select(
        "domain", "day", (F.col("__cost") / F.col("__rows")).cast("double").alias("cost_per_row"))


def cost_anomalies(costs: DataFrame, factor: float = 2.0, lookback_days: int = 7) -> DataFrame:
    """Domain-days whose cost per row exceeds ``factor`` x the domain's mean
    daily value over the previous ``lookback_days`` days.

    The window runs over daily aggregates (one row per domain and day), so
    its partitions stay small however many files a day holds.
    """
    daily = daily_cost_per_row(costs).withColumn("__d", F.unix_date("day"))
    w = Window.partitionBy("domain").orderBy("__d").rangeBetween(-lookback_days, -1)
    b = daily.withColumn("baseline", F.avg("cost_per_row").over(w))
    return b.where(F.col("baseline").isNotNull() & (F.col("cost_per_row") > F.lit(factor) * F.col("baseline"))).select(
        "domain", "day", "cost_per_row", "baseline",
        F.when(F.col("baseline") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("cost_per_row") / F.col("baseline")).alias("ratio"),
    )


def service_levels(runs: DataFrame, throughput: DataFrame, costs: DataFrame,
                   rows_per_second: float = 1000, success_pct: float = 99,
                   cost_per_row: float = 0.0001, p95_seconds: float = 120) -> DataFrame:
    """The four service targets with their values and whether each is met."""
    from .ledger import unique_runs

    r = unique_runs(runs)
    rps = throughput.agg(F.avg("rows_per_second").cast("double").alias("value"))
    success = r.agg(F.when(F.count(F.lit(1)) > 0,
                           100.0 * F.count_if(F.col("status") == "SUCCESS") / F.count(F.lit(1))).cast("double").alias("value"))
    cpr = costs.agg(F.try_divide(F.sum("total_cost_usd"), F.sum("rows_processed")).cast("double").alias("value"))
    p95 = r.where(F.col("ended_at").isNotNull()).agg(
        F.percentile(F.col("duration_seconds"), F.lit(0.95)).cast("double").alias("value"))

    def row(df, metric, target, op):
        v = F.col("value")
        met = (v > F.lit(target)) if op == ">" else (v < F.lit(target))
        return df.select(F.lit(metric).alias("metric"), v, F.lit(float(target)).alias("target"),
                         F.when(v.isNotNull(), met).alias("met"))

    return (row(rps, "rows_per_second", rows_per_second, ">")
            .unionByName(row(success, "success_rate", success_pct, ">"))
            .unionByName(row(cpr, "cost_per_row", cost_per_row, "<"))
            .unionByName(row(p95, "p95_duration_seconds", p95_seconds, "<")))


def run_alerts(batch_audit: DataFrame, anomalies: DataFrame, slow_seconds: float = 300) -> DataFrame:
    """One row per rule a run breaks (failed, slow, no_rows) plus one per cost
    anomaly."""
    rules = F.array(
        F.when(F.col("status").isin("FAILED", "ERROR"), F.lit("failed")),
        F.when(F.col("duration_seconds") > slow_seconds, F.lit("slow")),
        F.when(F.col("end_time").isNotNull() & (F.col("file_count") > 0) & (F.col("total_rows") == 0), F.lit("no_rows")),
    )
    per_run = batch_audit.select(
        F.explode(F.array_compact(rules)).alias("rule"), "execution_id", "domain",
        F.to_date("start_time").alias("day"))
    per_anomaly = anomalies.select(F.lit("cost_anomaly").alias("rule"), F.lit(None).cast("string").alias("execution_id"),
                                   "domain", "day")
    return per_run.unionByName(per_anomaly)
