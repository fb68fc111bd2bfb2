"""Reference SQL of the registered jobs, by job name."""

from . import feed_tables as T
from . import history as H
from . import reconcile as R

ORACLES = {
    "batch_audit": H.BATCH_AUDIT_SQL,
    "file_throughput": H.FILE_THROUGHPUT_SQL,
    "open_runs": H.OPEN_RUNS_SQL,
    "files_in_flight": H.FILES_IN_FLIGHT_SQL,
    "classify_compute": H.CLASSIFY_COMPUTE_SQL,
    "run_cost": H.RUN_COST_SQL,
    "file_cost": H.FILE_COST_LEDGER_SQL,
    "recent_runs": H.RECENT_RUNS_SQL,
    "slowest_files": H.SLOWEST_FILES_SQL,
    "daily_cost": H.DAILY_COST_SQL,
    "failed_files": H.FAILED_FILES_SQL,
    "cost_by_cluster": H.COST_BY_CLUSTER_SQL,
    "throughput_summary": H.THROUGHPUT_SUMMARY_SQL,
    "cost_breakdown": H.COST_BREAKDOWN_SQL,
    "monthly_cost_projection": H.MONTHLY_COST_PROJECTION_SQL,
    "cost_anomalies": H.COST_ANOMALIES_SQL,
    "service_levels": H.SERVICE_LEVELS_SQL,
    "run_alerts": H.RUN_ALERTS_SQL,
    "numeric_totals": H.NUMERIC_TOTALS_SQL,
    "clean_text": T.CLEAN_TEXT_SQL,
    "strip_currency": T.STRIP_CURRENCY_SQL,
    "parse_accounting_amount": T.PARSE_ACCOUNTING_AMOUNT_SQL,
    "parse_posting_period": T.PARSE_POSTING_PERIOD_SQL,
    "fill_nulls": T.FILL_NULLS_SQL,
    "recode_values": T.RECODE_VALUES_SQL,
    "map_to_domain": T.MAP_TO_DOMAIN_SQL,
    "trim_columns": T.TRIM_COLUMNS_SQL,
    "standard_cleanse": T.STANDARD_CLEANSE_SQL,
    "with_batch_lineage": T.WITH_BATCH_LINEAGE_SQL,
    "with_tenant_lineage": T.WITH_TENANT_LINEAGE_SQL,
    "align_to_schema": T.ALIGN_TO_SCHEMA_SQL,
    "dedup_exact": T.DEDUP_EXACT_SQL,
    "profile_columns": T.PROFILE_COLUMNS_SQL,
    "ingestion_summary": T.INGESTION_SUMMARY_SQL,
    "rows_per_file": T.ROWS_PER_FILE_SQL,
    "pending_files": T.PENDING_FILES_SQL,
    "active_schemas": T.ACTIVE_SCHEMAS_SQL,
    "diff_schemas": T.DIFF_SCHEMAS_SQL,
    "landing_contract_check": T.LANDING_CONTRACT_CHECK_SQL,
    "check_column_names": T.CHECK_COLUMN_NAMES_SQL,
    "check_column_types": T.CHECK_COLUMN_TYPES_SQL,
    "check_contract": T.CHECK_CONTRACT_SQL,
    "resent_files": R.RESENT_FILES_SQL,
    "audit_reconciliation": R.AUDIT_RECONCILIATION_SQL,
    "supplier_spend": R.SUPPLIER_SPEND_SQL,
}
