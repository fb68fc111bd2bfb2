"""Jobs over the run history: audit ledgers, cost ledgers and monitoring
reports.  Each takes ``(spark, folder)`` where ``folder`` holds the
``ingest_runs``, ``run_files``, ``file_claims`` and ``compute_rates``
tables, and returns the report as a DataFrame.

The jobs that write a ledger replace their executions' rows in
``<ledgers>/<ledger name>`` and return that ledger; without ``ledgers`` they
start one in a new folder below the session's checkpoint folder.  Reports write
nothing.

Report parameters (the clock ``as_of`` and windows) are module constants so
the reports are reproducible; callers wanting live reports pass their own
values to the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cost as C
from ..operators import ledger as L
from ..operators import monitor as M
from ..tables import new_workspace, table

# The reporting clock of the standard reports.
AS_OF = "2024-06-01 00:00:00"
# The day the month-to-date projection is taken on.
PROJECTION_AS_OF = "2024-05-20"
LOOKBACK_DAYS = 7
OPEN_RUN_HOURS = 2


def _runs(spark, folder):
    return table(spark, folder, "ingest_runs")


def _files(spark, folder):
    return table(spark, folder, "run_files")


def _rates(spark, folder):
    return table(spark, folder, "compute_rates")


def _costs(spark, folder):
    return C.file_cost(_runs(spark, folder), _files(spark, folder), _rates(spark, folder))


def _throughput(spark, folder):
    return L.file_throughput(_runs(spark, folder), _files(spark, folder))


def _batch_audit(spark, folder):
    return L.batch_audit(_runs(spark, folder), _files(spark, folder))


def _file_audit(spark, folder):
    return L.file_audit(_files(spark, folder), _runs(spark, folder))


def _outcomes(spark, folder):
    return L.run_outcomes(_runs(spark, folder), _files(spark, folder))


def batch_audit(spark: SparkSession, folder: str, ledgers: str | None = None) -> DataFrame:
    """One audit row per execution of the history, after the ``batch_files``
    ledger has got one detail row per file."""
    ledgers = ledgers or new_workspace(spark, "ledgers")
    L.recorded(L.batch_files(_files(spark, folder)), f"{ledgers}/batch_files")
    return L.recorded(_batch_audit(spark, folder), f"{ledgers}/batch_audit")


def file_audit(spark: SparkSession, folder: str, ledgers: str | None = None) -> DataFrame:
    """One audit row per file attempt, failures included."""
    ledgers = ledgers or new_workspace(spark, "ledgers")
    return L.recorded(_file_audit(spark, folder), f"{ledgers}/file_audit")


def file_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Per file attempt of a finished run: MB, an even share of the run's seconds, rows/s and MB/s."""
    return _throughput(spark, folder)


def open_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Per domain, runs still open that started in the two hours before the reporting clock."""
    return L.open_runs(_runs(spark, folder), AS_OF, OPEN_RUN_HOURS)


def files_in_flight(spark: SparkSession, folder: str) -> DataFrame:
    """Files claimed by an execution and never released."""
    return L.files_in_flight(table(spark, folder, "file_claims"))


def run_outcomes(spark: SparkSession, folder: str, ledgers: str | None = None) -> DataFrame:
    """Each finished or failed run's exit status and the notice it raises;
    the notices are recorded in the ``notifications`` ledger."""
    outcomes = _outcomes(spark, folder)
    L.recorded(L.notifications(outcomes), f"{ledgers or new_workspace(spark, 'ledgers')}/notifications")
    return outcomes


def classify_compute(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's compute class from its cluster id and source."""
    return C.classify_compute(_runs(spark, folder))


def run_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Usage units, usage cost, machine cost and total cost of each finished run."""
    return C.run_cost(_runs(spark, folder), _rates(spark, folder))


def file_cost(spark: SparkSession, folder: str, ledgers: str | None = None) -> DataFrame:
    """The cost ledger: run cost spread evenly over its files, plus storage cost."""
    return L.recorded(_costs(spark, folder), f"{ledgers or new_workspace(spark, 'ledgers')}/costs")


def recent_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The ten newest runs with rounded durations, files and rows."""
    return M.recent_runs(_batch_audit(spark, folder), 10)


def slowest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files of the run with the most files, slowest first."""
    tp = _throughput(spark, folder)
    return M.slowest_files(tp, M.busiest_run(tp))


def daily_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Files, rows, cost and mean cost per row for each of the last seven days."""
    return M.daily_cost(_costs(spark, folder), AS_OF, LOOKBACK_DAYS)


def recent_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Error and warning notices of the last seven days, newest first."""
    return M.recent_issues(_outcomes(spark, folder), AS_OF, LOOKBACK_DAYS)


def failed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every failed file attempt, newest first, with its error."""
    return M.failed_files(_file_audit(spark, folder), _files(spark, folder))


def cost_by_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Cost rows, mean cost per row and total cost per cluster, costliest first."""
    return M.cost_by_cluster(_costs(spark, folder))


def throughput_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Files, mean and minimum rows per second over the last seven days."""
    return M.throughput_summary(_throughput(spark, folder), AS_OF, LOOKBACK_DAYS)


def cost_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Total cost, rows, MB and unit costs by compute class and by domain."""
    return M.cost_breakdown(_costs(spark, folder))


def monthly_cost_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Month-to-date cost projected to the whole month."""
    return M.monthly_cost_projection(_costs(spark, folder), PROJECTION_AS_OF)


def cost_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Domain-days whose cost per row is over twice the previous week's mean."""
    return M.cost_anomalies(_costs(spark, folder), 2.0, LOOKBACK_DAYS)


def service_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Throughput, success rate, cost per row and p95 duration against their targets."""
    return M.service_levels(_runs(spark, folder), _throughput(spark, folder), _costs(spark, folder))


def run_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per broken run rule plus one per cost anomaly."""
    return M.run_alerts(_batch_audit(spark, folder), cost_anomalies(spark, folder))


def numeric_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sums of the numeric columns of the run and file-attempt tables."""
    from ..operators.profile import numeric_totals as totals

    return totals(_runs(spark, folder), "ingest_runs").unionByName(totals(_files(spark, folder), "run_files"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the same tables (registered as views under their names)
# stating what each report returns; the test suite compares the jobs with it.

_RUNS_SQL = """
runs AS (
  SELECT DISTINCT * FROM ingest_runs
),
runs_d AS (
  SELECT *, date_diff('microsecond', started_at, ended_at) / 1e6 AS duration_seconds FROM runs
)"""

_CLASS_SQL = """
  CASE WHEN cluster_id IS NULL THEN 'unknown'
       WHEN lower(cluster_id) = '' OR contains(lower(cluster_id), 'serverless') THEN 'serverless'
       WHEN contains(lower(cluster_id), 'sql') OR coalesce(cluster_source = 'SQL', false) THEN 'warehouse'
       WHEN contains(lower(cluster_id), 'dlt') OR coalesce(cluster_source = 'DLT', false) THEN 'pipeline'
       WHEN contains(lower(cluster_id), 'job-') OR coalesce(cluster_source = 'JOB', false) THEN 'job'
       WHEN coalesce(cluster_source IN ('UI', 'INTERACTIVE_NOTEBOOK'), false) THEN 'interactive'
       ELSE 'classic' END"""

BATCH_AUDIT_SQL = f"""
WITH {_RUNS_SQL},
f AS (SELECT execution_id, count(*) AS n, sum(rows_read) AS r FROM run_files GROUP BY execution_id)
SELECT d.execution_id, d.domain, coalesce(f.n, 0)::BIGINT AS file_count, coalesce(f.r, 0)::BIGINT AS total_rows,
       d.started_at AS start_time, d.ended_at AS end_time, d.duration_seconds, d.user_name, d.status,
       d.processing_mode, d.schema_version, d.duplicates_removed
FROM runs_d d LEFT JOIN f USING (execution_id)
"""

FILE_THROUGHPUT_SQL = f"""
WITH {_RUNS_SQL},
n AS (SELECT execution_id, count(*) AS files FROM run_files GROUP BY execution_id),
j AS (
  SELECT f.execution_id, regexp_extract(f.file_path, '[^/]*$') AS file_name, f.file_path,
         f.file_size / 1048576.0 AS file_size_mb, f.rows_read AS row_count,
         d.duration_seconds / n.files AS secs, d.ended_at AS ts
  FROM run_files f JOIN runs_d d USING (execution_id) JOIN n USING (execution_id)
  WHERE d.duration_seconds IS NOT NULL
)
SELECT execution_id, file_name, file_path, file_size_mb, row_count, secs AS duration_seconds,
       CASE WHEN secs = 0 THEN 0.0 ELSE row_count / secs END AS rows_per_second,
       CASE WHEN file_size_mb IS NULL THEN NULL WHEN secs = 0 THEN 0.0 ELSE file_size_mb / secs END AS mb_per_second,
       ts AS "timestamp"
FROM j
"""

OPEN_RUNS_SQL = f"""
WITH {_RUNS_SQL}
SELECT domain, count(*) FILTER (WHERE ended_at IS NULL AND started_at > TIMESTAMP '{AS_OF}' - INTERVAL {OPEN_RUN_HOURS} HOUR
                                 AND started_at <= TIMESTAMP '{AS_OF}')::BIGINT AS open_runs
FROM runs GROUP BY domain
"""

FILES_IN_FLIGHT_SQL = """
SELECT execution_id, file_path, min(claimed_at) FILTER (WHERE status = 'PROCESSING') AS claimed_at
FROM file_claims GROUP BY execution_id, file_path
HAVING count(*) FILTER (WHERE status = 'PROCESSING') > 0 AND count(*) FILTER (WHERE status = 'RELEASED') = 0
"""

CLASSIFY_COMPUTE_SQL = f"""
WITH {_RUNS_SQL}
SELECT execution_id, cluster_id, cluster_source, {_CLASS_SQL} AS compute_class FROM runs
"""

RUN_COST_SQL = f"""
WITH {_RUNS_SQL},
c AS (
  SELECT execution_id, driver_node_type, worker_node_type, {_CLASS_SQL} AS compute_class,
         duration_seconds / 3600.0 AS h, coalesce(num_workers, 0)::DOUBLE AS w
  FROM runs_d WHERE ended_at IS NOT NULL
),
m AS (SELECT regexp_replace(lower(category), '[_ -]', '', 'g') AS k, max(rate) AS rate
      FROM compute_rates WHERE cost_type = 'machine' GROUP BY 1),
u AS (SELECT category, max(rate) AS rate FROM compute_rates WHERE cost_type = 'usage_unit' GROUP BY 1),
unk AS (SELECT max(rate) AS rate FROM compute_rates WHERE cost_type = 'machine' AND category = 'unknown'),
x AS (
  SELECT c.*, u.rate AS usage_rate,
         CASE c.compute_class WHEN 'serverless' THEN 5 * h WHEN 'warehouse' THEN 8 * h WHEN 'pipeline' THEN 6 * h
              ELSE 2 * (1 + w) * h END AS usage_units,
         CASE WHEN c.compute_class IN ('serverless', 'warehouse', 'pipeline') THEN 0.0
              ELSE (coalesce(md.rate, unk.rate) + w * coalesce(mw.rate, unk.rate)) * h END AS machine_cost
  FROM c LEFT JOIN u ON u.category = c.compute_class
  LEFT JOIN m md ON md.k = regexp_replace(lower(c.driver_node_type), '[_ -]', '', 'g')
  LEFT JOIN m mw ON mw.k = regexp_replace(lower(c.worker_node_type), '[_ -]', '', 'g')
  CROSS JOIN unk
)
SELECT execution_id, compute_class, h AS hours, usage_units, usage_rate, usage_units * usage_rate AS usage_cost,
       machine_cost, usage_units * usage_rate + machine_cost AS total_cost
FROM x
"""

FILE_COST_SQL = f"""
WITH rc AS ({RUN_COST_SQL}),
{_RUNS_SQL},
n AS (SELECT execution_id, count(*) AS files FROM run_files GROUP BY execution_id),
st AS (SELECT max(rate) AS rate FROM compute_rates WHERE cost_type = 'storage' AND category = 'hot_tier'),
j AS (
  SELECT f.execution_id, f.file_path, d.domain, rc.compute_class, d.cluster_id, d.num_workers,
         d.started_at AS start_time, d.ended_at AS end_time, d.duration_seconds / n.files AS duration_seconds,
         f.rows_read AS rows_processed, coalesce(f.file_size, 0) / 1048576.0 AS file_size_mb,
         rc.total_cost / n.files AS compute_cost_usd,
         coalesce(f.file_size, 0) / 1048576.0 / 1024.0 * st.rate / 30.0 AS storage_cost_usd
  FROM run_files f JOIN rc USING (execution_id) JOIN runs_d d USING (execution_id) JOIN n USING (execution_id)
  CROSS JOIN st
)
SELECT *, 0.0 AS data_transfer_cost_usd_, compute_cost_usd + storage_cost_usd AS total_cost_usd
FROM j
"""

FILE_COST_LEDGER_SQL = f"""
WITH k AS ({FILE_COST_SQL})
SELECT execution_id, file_path, domain, compute_class, cluster_id, num_workers, start_time, end_time,
       duration_seconds, rows_processed, file_size_mb, compute_cost_usd, storage_cost_usd,
       data_transfer_cost_usd_ AS data_transfer_cost_usd, total_cost_usd,
       CASE WHEN rows_processed = 0 THEN 0.0 ELSE total_cost_usd / rows_processed END AS cost_per_row,
       CASE WHEN file_size_mb = 0 THEN 0.0 ELSE total_cost_usd / file_size_mb END AS cost_per_mb
FROM k
"""

RECENT_RUNS_SQL = f"""
WITH b AS ({BATCH_AUDIT_SQL})
SELECT execution_id, domain, status, start_time, round(duration_seconds::DECIMAL(38, 12), 1)::DOUBLE AS duration_seconds,
       file_count, total_rows
FROM b ORDER BY start_time DESC, execution_id ASC LIMIT 10
"""

SLOWEST_FILES_SQL = f"""
WITH t AS ({FILE_THROUGHPUT_SQL}),
top AS (SELECT execution_id FROM t GROUP BY execution_id ORDER BY count(*) DESC, execution_id ASC LIMIT 1)
SELECT file_name, file_path, row_count, round(rows_per_second::DECIMAL(38, 12), 0)::DOUBLE AS rows_per_second,
       round(duration_seconds::DECIMAL(38, 12), 2)::DOUBLE AS duration_seconds
FROM t WHERE execution_id IN (SELECT execution_id FROM top)
ORDER BY duration_seconds DESC, file_path
"""

_LAST_7 = f"""BETWEEN CAST(CAST(TIMESTAMP '{AS_OF}' AS DATE) - INTERVAL {LOOKBACK_DAYS} DAY AS TIMESTAMP)
                   AND TIMESTAMP '{AS_OF}'"""

DAILY_COST_SQL = f"""
WITH k AS ({FILE_COST_LEDGER_SQL})
SELECT CAST(start_time AS DATE) AS day, count(*)::BIGINT AS files, sum(rows_processed)::BIGINT AS rows,
       round(sum(total_cost_usd)::DECIMAL(38, 12), 4)::DOUBLE AS total_cost,
       round(avg(cost_per_row)::DECIMAL(38, 12), 8)::DOUBLE AS avg_cost_per_row
FROM k WHERE start_time {_LAST_7}
GROUP BY 1 ORDER BY 1 DESC
"""

FAILED_FILES_SQL = """
SELECT execution_id, regexp_extract(file_path, '[^/]*$') AS file_name, file_path, started_at AS start_time,
       ended_at AS end_time, error_message
FROM run_files WHERE status IS DISTINCT FROM 'SUCCESS'
ORDER BY start_time DESC, execution_id, file_path
"""

COST_BY_CLUSTER_SQL = f"""
WITH k AS ({FILE_COST_LEDGER_SQL})
SELECT cluster_id, count(*)::BIGINT AS runs, round(avg(cost_per_row)::DECIMAL(38, 12), 8)::DOUBLE AS avg_cost_per_row,
       round(sum(total_cost_usd)::DECIMAL(38, 12), 2)::DOUBLE AS total_cost
FROM k GROUP BY cluster_id ORDER BY sum(total_cost_usd) DESC
"""

THROUGHPUT_SUMMARY_SQL = f"""
WITH t AS ({FILE_THROUGHPUT_SQL})
SELECT count(*)::BIGINT AS files, avg(rows_per_second) AS avg_rows_per_second, min(rows_per_second) AS min_rows_per_second
FROM t WHERE "timestamp" {_LAST_7}
"""

COST_BREAKDOWN_SQL = f"""
WITH k AS ({FILE_COST_LEDGER_SQL}),
s AS (
  SELECT 'compute_class' AS dimension, compute_class AS value, total_cost_usd, rows_processed, file_size_mb FROM k
  UNION ALL
  SELECT 'domain', domain, total_cost_usd, rows_processed, file_size_mb FROM k
),
g AS (SELECT dimension, value, sum(total_cost_usd) AS total_cost, sum(rows_processed)::BIGINT AS rows,
             sum(file_size_mb) AS mb FROM s GROUP BY 1, 2)
SELECT *, CASE WHEN rows = 0 THEN 0.0 ELSE total_cost / rows END AS cost_per_row,
       CASE WHEN mb = 0 THEN 0.0 ELSE total_cost / mb END AS cost_per_mb
FROM g
"""

MONTHLY_COST_PROJECTION_SQL = f"""
WITH k AS ({FILE_COST_LEDGER_SQL}),
m AS (SELECT coalesce(sum(total_cost_usd), 0.0) AS mtd_cost FROM k
      WHERE CAST(start_time AS DATE) BETWEEN date_trunc('month', DATE '{PROJECTION_AS_OF}') AND DATE '{PROJECTION_AS_OF}')
SELECT CAST(date_trunc('month', DATE '{PROJECTION_AS_OF}') AS DATE) AS month, mtd_cost,
       dayofmonth(DATE '{PROJECTION_AS_OF}')::INTEGER AS days_elapsed,
       dayofmonth(last_day(DATE '{PROJECTION_AS_OF}'))::INTEGER AS days_in_month,
       mtd_cost / dayofmonth(DATE '{PROJECTION_AS_OF}') * dayofmonth(last_day(DATE '{PROJECTION_AS_OF}')) AS projected_cost
FROM m
"""

COST_ANOMALIES_SQL = f"""
WITH k AS ({FILE_COST_LEDGER_SQL}),
d AS (SELECT domain, CAST(start_time AS DATE) AS day, sum(total_cost_usd) / sum(rows_processed) AS cost_per_row
      FROM k GROUP BY 1, 2 HAVING sum(rows_processed) <> 0),
b AS (SELECT a.domain, a.day, a.cost_per_row, avg(p.cost_per_row) AS baseline
      FROM d a LEFT JOIN d p ON p.domain = a.domain AND p.day BETWEEN a.day - {LOOKBACK_DAYS} AND a.day - 1
      GROUP BY 1, 2, 3)
SELECT domain, day, cost_per_row, baseline, CASE WHEN baseline = 0 THEN NULL ELSE cost_per_row / baseline END AS ratio
FROM b WHERE baseline IS NOT NULL AND cost_per_row > 2 * baseline
"""

SERVICE_LEVELS_SQL = f"""
WITH {_RUNS_SQL},
t AS ({FILE_THROUGHPUT_SQL}),
k AS ({FILE_COST_LEDGER_SQL}),
v AS (
  SELECT 'rows_per_second' AS metric, (SELECT avg(rows_per_second) FROM t) AS value, 1000.0 AS target, '>' AS op
  UNION ALL SELECT 'success_rate',
    (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE status = 'SUCCESS') / count(*) END FROM runs),
    99.0, '>'
  UNION ALL SELECT 'cost_per_row',
    (SELECT CASE WHEN sum(rows_processed) = 0 THEN NULL ELSE sum(total_cost_usd) / sum(rows_processed) END FROM k),
    0.0001, '<'
  UNION ALL SELECT 'p95_duration_seconds',
    (SELECT quantile_cont(duration_seconds, 0.95) FROM runs_d WHERE ended_at IS NOT NULL), 120.0, '<'
)
SELECT metric, value, target, CASE WHEN value IS NULL THEN NULL WHEN op = '>' THEN value > target ELSE value < target END AS met
FROM v
"""

RUN_ALERTS_SQL = f"""
WITH b AS ({BATCH_AUDIT_SQL}),
a AS ({COST_ANOMALIES_SQL})
SELECT 'failed' AS rule, execution_id, domain, CAST(start_time AS DATE) AS day FROM b WHERE status IN ('FAILED', 'ERROR')
UNION ALL SELECT 'slow', execution_id, domain, CAST(start_time AS DATE) FROM b WHERE duration_seconds > 300
UNION ALL SELECT 'no_rows', execution_id, domain, CAST(start_time AS DATE) FROM b
          WHERE end_time IS NOT NULL AND file_count > 0 AND total_rows = 0
UNION ALL SELECT 'cost_anomaly', NULL, domain, day FROM a
"""

NUMERIC_TOTALS_SQL = """
SELECT dataset, column_name, total FROM (
  SELECT 'ingest_runs' AS dataset, 'schema_version' AS column_name, sum(schema_version)::DECIMAL(38, 6) AS total,
         count(schema_version) AS n FROM ingest_runs
  UNION ALL SELECT 'ingest_runs', 'num_workers', sum(num_workers)::DECIMAL(38, 6), count(num_workers) FROM ingest_runs
  UNION ALL SELECT 'ingest_runs', 'duplicates_removed', sum(duplicates_removed)::DECIMAL(38, 6),
                   count(duplicates_removed) FROM ingest_runs
  UNION ALL SELECT 'run_files', 'file_size', sum(file_size)::DECIMAL(38, 6), count(file_size) FROM run_files
  UNION ALL SELECT 'run_files', 'rows_read', sum(rows_read)::DECIMAL(38, 6), count(rows_read) FROM run_files
) WHERE n > 0
"""

