"""Jobs over the feed tables (``invoice_lines``, ``po_lines``,
``freight_loads``, ``supplier_master``): each table holds the rows of one
feed exactly as a header-only reader returns them (all business columns
text, untrimmed), tagged with ``file_path`` and ``file_modified_at``.

Each job takes ``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ..operators import cleanse as P
from ..operators import contracts as K
from ..operators import dedup as D
from ..operators import ledger as L
from ..operators import profile as A
from ..sources.files import type_columns
from ..tables import FEED_DATASETS, business_columns, new_workspace, table

# Parameters of the standard cleansing jobs.
INGESTED_AT = "2024-06-01 00:00:00"
STATUS_RECODES = {"PAID": "Paid", "Paid": "Settled", "rejected": None}
INVOICE_DEFAULTS = {"status": "unknown", "country": "US", "currency_code": "USD"}
SAMPLE_SEED = 42


def _t(spark, folder, name):
    return table(spark, folder, name)


def as_read(df: DataFrame) -> DataFrame:
    """Rows as a header CSV reader returns them: empty text fields are null."""
    return df.select(*[
        F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ])


def typed_feed(spark: SparkSession, folder: str, feed: str, domain: str, version: int | None = None) -> DataFrame:
    """A feed's rows typed by a registry schema, as the typed batch reader
    returns them: ``file_path`` plus the schema's fields."""
    _, schema, _ = K.domain_schema(_t(spark, folder, "schema_registry"), domain, version)
    return type_columns(as_read(_t(spark, folder, feed)).drop("file_modified_at"), schema)


# ---------------------------------------------------------------- cleansing
def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Freight customer names with white-space runs collapsed, trimmed and lower-cased."""
    return P.clean_text(_t(spark, folder, "freight_loads"), "customer_name")


def strip_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice amounts reduced to digits and '.', read as unsigned decimals."""
    return P.strip_currency(_t(spark, folder, "invoice_lines"), "invoice_net_amount", "amount_cleaned")


def parse_accounting_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice amounts read as signed accounting amounts."""
    return P.parse_accounting_amount(_t(spark, folder, "invoice_lines"), "invoice_net_amount", "net_amount")


def parse_posting_period(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice posting periods turned into the first day of their month."""
    return P.parse_posting_period(_t(spark, folder, "invoice_lines"), "invoice_posting_period",
                                  "posting_period_normalized")


def fill_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines with defaults for null status, country and currency."""
    return P.fill_nulls(_t(spark, folder, "invoice_lines"), INVOICE_DEFAULTS)


def recode_values(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice statuses recoded by exact, non-chaining replacement."""
    return P.recode_values(_t(spark, folder, "invoice_lines"), "status", STATUS_RECODES)


def map_to_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines mapped to the accounts-payable fields, leaving the USD
    amount unmapped."""
    df = _t(spark, folder, "invoice_lines")
    mapping = P.default_mapping(df, "accounts payable", leave_out=("INVOICE_NET_AMOUNT_USD",))
    return P.map_to_domain(df, "accounts payable", mapping)


def trim_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines with leading and trailing spaces trimmed from text columns."""
    return P.trim_columns(_t(spark, folder, "invoice_lines"))


def standard_cleanse(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines through the standard cleanse."""
    return P.standard_cleanse(_t(spark, folder, "invoice_lines"))


def with_batch_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Freight rows tagged with ingestion time, execution id, schema version and date."""
    return P.with_batch_lineage(_t(spark, folder, "freight_loads"), "exec-0001", INGESTED_AT, 2, "ingest_date")


def with_tenant_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase-order rows tagged with source file, execution, tenant, user and time."""
    return P.with_tenant_lineage(_t(spark, folder, "po_lines"), "exec-0002", "C042", "BU-7", "analyst_0412",
                                 INGESTED_AT)


def align_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase-order rows padded to the accounts-payable registry schema."""
    _, schema, _ = K.domain_schema(_t(spark, folder, "schema_registry"), "ap_invoices", 1)
    return P.align_to_schema(_t(spark, folder, "po_lines"), schema)


# ---------------------------------------------------------------- dedup
def dedup_exact(spark: SparkSession, folder: str, ledgers: str | None = None) -> DataFrame:
    """Invoice lines without fully repeated rows; the row counts before and
    after are appended to the ``dedup_exact`` ledger below ``ledgers``."""
    ledgers = ledgers or new_workspace(spark, "ledgers")
    rows, report = D.written_exact(_t(spark, folder, "invoice_lines"), new_workspace(spark, "distinct"))
    L.appended(report, f"{ledgers}/dedup_exact")
    return rows


def dedup_latest(spark: SparkSession, folder: str, ledgers: str | None = None) -> DataFrame:
    """Newest tender per load within one batch of all freight rows; the number
    of removed rows is appended to the ``dedup_latest`` ledger below ``ledgers``."""
    df = _t(spark, folder, "freight_loads")
    ledgers = ledgers or new_workspace(spark, "ledgers")
    rows, report = D.written_latest(df, ["load_number"], D.tender_time(), ["file_modified_at", "file_path"],
                                    new_workspace(spark, "newest"))
    L.appended(report, f"{ledgers}/dedup_latest")
    return rows


# ---------------------------------------------------------------- profile
def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Exact per-column profile of the invoice lines."""
    return A.profile_columns(_t(spark, folder, "invoice_lines"))


def profile_columns_approx(spark: SparkSession, folder: str) -> DataFrame:
    """One-pass per-column profile of the invoice lines with sketched distinct counts."""
    return A.profile_columns_approx(_t(spark, folder, "invoice_lines"))


def sample_values(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five seeded random example values per invoice column."""
    return A.sample_values(_t(spark, folder, "invoice_lines"), 5, 20, SAMPLE_SEED)


def ingestion_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, duplicates, spend, suppliers and parts of the purchase-order feed."""
    return A.ingestion_summary(_t(spark, folder, "po_lines"), "po_lines", "supplier_master_id", "part_number")


def rows_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per accounts-payable file, listing landed files that gave none."""
    rows = _t(spark, folder, "invoice_lines").select("file_path")
    landed = _t(spark, folder, "landed_files").where(F.col("file_path").startswith("landing/ap_invoices/"))
    manifest = rows.unionByName(landed.select("file_path"))
    return L.rows_per_file(rows, manifest)


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Feed files without a successful attempt, with their failed attempts."""
    feeds = [_t(spark, folder, t).select("file_path", "file_modified_at")
             for t in ("invoice_lines", "po_lines", "freight_loads")]
    manifest = feeds[0].unionByName(feeds[1]).unionByName(feeds[2]).distinct()
    from ..operators.ingest import pending_files as pending

    return pending(manifest, _t(spark, folder, "run_files"))


# ---------------------------------------------------------------- schemas
def _feed_schemas(spark, folder) -> dict[str, StructType]:
    out = {}
    for name, dataset in FEED_DATASETS.items():
        df = _t(spark, folder, name)
        out[dataset] = StructType([df.schema[c] for c in business_columns(df)])
    return out


def _typed_schemas(spark, folder) -> dict[str, StructType]:
    reg = _t(spark, folder, "schema_registry")
    _, ap, _ = K.domain_schema(reg, "ap_invoices", 1)
    _, fl, _ = K.domain_schema(reg, "freight_loads", 2)
    return {"ap_invoices": ap, "freight_loads": fl}


def schema_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of every landing-zone table that is present."""
    from ..tables import table_exists

    names = ["invoice_lines", "po_lines", "freight_loads", "supplier_master", "landed_files", "ingest_runs",
             "run_files", "file_claims", "schema_registry", "feed_contracts", "compute_rates"]
    schemas = {n: _t(spark, folder, n).schema for n in names if table_exists(spark, folder, n)}
    return K.schema_catalog(spark, schemas)


def _contracts(spark, folder):
    return K.parse_contracts(_t(spark, folder, "feed_contracts"))


def check_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed's column names against its contract list."""
    catalog = K.schema_catalog(spark, _feed_schemas(spark, folder))
    return K.check_column_names(catalog, _contracts(spark, folder), case_sensitive=False)


def check_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Typed feeds' column types against their contracts' expected types."""
    typed = _typed_schemas(spark, folder)
    catalog = K.schema_catalog(spark, {"freight_loads_typed": typed["freight_loads"],
                                       "ap_invoices_typed": typed["ap_invoices"]})
    contracts = _contracts(spark, folder).where(F.col("dataset").isin("freight_loads_typed", "ap_invoices_typed"))
    return K.check_column_types(catalog, contracts)


def check_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Every dataset against its JSON contract, names and types."""
    typed = _typed_schemas(spark, folder)
    feeds = _feed_schemas(spark, folder)
    schemas = {
        "ap_invoices": typed["ap_invoices"], "ap_invoices_typed": typed["ap_invoices"],
        "freight_loads": typed["freight_loads"], "freight_loads_typed": typed["freight_loads"],
        "purchase_orders": feeds["purchase_orders"], "supplier_master": feeds["supplier_master"],
    }
    return K.check_contract(K.schema_catalog(spark, schemas), _contracts(spark, folder))


def diff_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Each registry version against the next higher version of its domain."""
    left, right, pairs = K.version_pairs(_t(spark, folder, "schema_registry"))
    keys = ["domain", "left_version", "right_version"]
    out = K.diff_schemas(left, right, keys, ignore_case=False, pairs=pairs)
    return out.select("domain", F.col("left_version").cast("int"), F.col("right_version").cast("int"),
                      "only_left", "only_right", "mismatched")


def active_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """The highest active registry version of each domain, one row per field."""
    return K.active_schemas(_t(spark, folder, "schema_registry"))


def landing_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed file against its feed's contract, in one job."""
    parts = []
    for name in FEED_DATASETS:
        df = _t(spark, folder, name)
        cols = business_columns(df)
        parts.append(df.select("file_path").distinct().select(
            "file_path", F.array(*[F.lit(c) for c in cols]).alias("names")))
    files = parts[0]
    for p in parts[1:]:
        files = files.unionByName(p)
    from ..operators.ingest import check_files_against_contracts

    return check_files_against_contracts(files, _contracts(spark, folder))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the same tables (views under their names), stating what
# the jobs above return; the test suite compares the jobs with it.

INVOICE_COLUMNS = [
    "file_path", "file_modified_at", "invoice_number", "invoice_line_num", "invoice_date", "supplier_master_id",
    "supplier_name", "part_number", "invoice_qty", "invoice_net_amount", "invoice_net_amount_usd", "currency_code",
    "invoice_posting_period", "received_date", "status", "country", "line_description",
]

_ACCOUNTING_SQL = """
CASE WHEN regexp_full_match(regexp_replace(CASE WHEN regexp_matches(replace(replace({c}, '$', ''), ',', ''), '\\(.*\\)')
          THEN replace(replace(replace(replace({c}, '$', ''), ',', ''), '(', ''), ')', '')
          ELSE replace(replace({c}, '$', ''), ',', '') END, '^\\s+|\\s+$', '', 'g'), '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
     THEN (CASE WHEN regexp_matches(replace(replace({c}, '$', ''), ',', ''), '\\(.*\\)') THEN -1 ELSE 1 END)
          * TRY_CAST(regexp_replace(CASE WHEN regexp_matches(replace(replace({c}, '$', ''), ',', ''), '\\(.*\\)')
              THEN replace(replace(replace(replace({c}, '$', ''), ',', ''), '(', ''), ')', '')
              ELSE replace(replace({c}, '$', ''), ',', '') END, '^\\s+|\\s+$', '', 'g') AS DECIMAL(24, 6))
END"""


def accounting_amount_sql(column: str) -> str:
    """DuckDB form of the accounting-amount parser, for reference SQL."""
    return _ACCOUNTING_SQL.format(c=column)


CLEAN_TEXT_SQL = """
SELECT * REPLACE (lower(regexp_replace(regexp_replace(customer_name, '[ \\t\\r\\n\\v\\f]+', ' ', 'g'), '^ +| +$', '', 'g')) AS customer_name)
FROM freight_loads
"""

STRIP_CURRENCY_SQL = """
SELECT *, CASE WHEN regexp_full_match(regexp_replace(invoice_net_amount, '[^0-9.]', '', 'g'), '([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
               THEN TRY_CAST(regexp_replace(invoice_net_amount, '[^0-9.]', '', 'g') AS DECIMAL(24, 6)) END AS amount_cleaned
FROM invoice_lines
"""

PARSE_ACCOUNTING_AMOUNT_SQL = f"""
SELECT *, {accounting_amount_sql('invoice_net_amount')} AS net_amount FROM invoice_lines
"""

PARSE_POSTING_PERIOD_SQL = """
SELECT *, CASE WHEN regexp_full_match(invoice_posting_period, '[0-9]{1,2}/[0-9]{4}')
                    AND CAST(split_part(invoice_posting_period, '/', 1) AS INTEGER) BETWEEN 1 AND 12
               THEN make_date(CAST(split_part(invoice_posting_period, '/', 2) AS INTEGER),
                              CAST(split_part(invoice_posting_period, '/', 1) AS INTEGER), 1) END
          AS posting_period_normalized
FROM invoice_lines
"""

FILL_NULLS_SQL = """
SELECT * REPLACE (coalesce(status, 'unknown') AS status, coalesce(country, 'US') AS country,
                  coalesce(currency_code, 'USD') AS currency_code)
FROM invoice_lines
"""

RECODE_VALUES_SQL = """
SELECT * REPLACE (CASE WHEN status = 'PAID' THEN 'Paid' WHEN status = 'Paid' THEN 'Settled'
                       WHEN status = 'rejected' THEN NULL ELSE status END AS status)
FROM invoice_lines
"""

MAP_TO_DOMAIN_SQL = """
SELECT invoice_number AS INVOICE_NUMBER, invoice_line_num AS INVOICE_LINE_NUM, invoice_date AS INVOICE_DATE,
       supplier_master_id AS SUPPLIER_MASTER_ID, supplier_name AS SUPPLIER_NAME,
       invoice_net_amount AS INVOICE_NET_AMOUNT, received_date AS RECEIVED_DATE
FROM invoice_lines
"""

TRIM_COLUMNS_SQL = "SELECT " + ", ".join(
    c if c == "file_modified_at" else f"regexp_replace({c}, '^ +| +$', '', 'g') AS {c}" for c in INVOICE_COLUMNS) + " FROM invoice_lines"

STANDARD_CLEANSE_SQL = """
SELECT * REPLACE (lower(regexp_replace(regexp_replace(supplier_name, '[ \\t\\r\\n\\v\\f]+', ' ', 'g'), '^ +| +$', '', 'g')) AS supplier_name,
                  coalesce(status, 'unknown') AS status, coalesce(country, 'US') AS country)
FROM invoice_lines
"""

WITH_BATCH_LINEAGE_SQL = f"""
SELECT *, TIMESTAMP '{INGESTED_AT}' AS _ingestion_timestamp, 'exec-0001' AS _execution_id,
       2 AS _schema_version, DATE '{INGESTED_AT[:10]}' AS ingest_date
FROM freight_loads
"""

WITH_TENANT_LINEAGE_SQL = f"""
SELECT *, regexp_extract(file_path, '[^/]*$') AS src_file, 'exec-0002' AS execution_id, 'C042' AS company_id,
       'BU-7' AS business_unit_id, 'analyst_0412' AS ingested_by, TIMESTAMP '{INGESTED_AT}' AS ingestion_dt
FROM po_lines
"""

ALIGN_TO_SCHEMA_SQL = """
SELECT *, CAST(NULL AS VARCHAR) AS invoice_number, CAST(NULL AS INTEGER) AS invoice_line_num,
       CAST(NULL AS DATE) AS invoice_date, CAST(NULL AS DOUBLE) AS invoice_qty,
       CAST(NULL AS VARCHAR) AS invoice_net_amount, CAST(NULL AS DECIMAL(18, 2)) AS invoice_net_amount_usd,
       CAST(NULL AS VARCHAR) AS currency_code, CAST(NULL AS VARCHAR) AS invoice_posting_period,
       CAST(NULL AS VARCHAR) AS status, CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS line_description
FROM po_lines
"""

DEDUP_EXACT_SQL = "SELECT DISTINCT * FROM invoice_lines"

_PROFILE_CELLS = " UNION ALL ".join(
    f"SELECT {i} AS pos, '{c}' AS column_name, "
    f"'{'timestamp_ntz' if c == 'file_modified_at' else 'string'}' AS data_type, CAST({c} AS VARCHAR) AS v "
    f"FROM invoice_lines"
    for i, c in enumerate(INVOICE_COLUMNS))

PROFILE_COLUMNS_SQL = f"""
WITH cells AS ({_PROFILE_CELLS}),
g AS (SELECT pos, column_name, data_type, count(v) AS non_null_count, count(*) - count(v) AS null_count,
             count(DISTINCT v) + CASE WHEN count(*) > count(v) THEN 1 ELSE 0 END AS distinct_count,
             count(*) AS row_count
      FROM cells GROUP BY 1, 2, 3)
SELECT column_name, data_type, non_null_count::BIGINT AS non_null_count, null_count::BIGINT AS null_count,
       CASE WHEN row_count = 0 THEN 0.0 ELSE 100.0 * null_count / row_count END AS null_pct,
       distinct_count::BIGINT AS distinct_count, CAST(NULL AS DECIMAL(38, 6)) AS total, row_count::BIGINT AS row_count,
       {len(INVOICE_COLUMNS)} AS column_count
FROM g
"""

INGESTION_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM po_lines)
SELECT 'po_lines' AS src, (SELECT count(*) FROM po_lines)::BIGINT AS total_rows,
       ((SELECT count(*) FROM po_lines) - count(*))::BIGINT AS duplicate_rows_removed,
       coalesce(sum({accounting_amount_sql('total_spend_usd')}), 0)::DECIMAL(38, 6) AS total_spend,
       (count(DISTINCT supplier_master_id) + max(CASE WHEN supplier_master_id IS NULL THEN 1 ELSE 0 END))::BIGINT
         AS unique_suppliers,
       (count(DISTINCT part_number) + max(CASE WHEN part_number IS NULL THEN 1 ELSE 0 END))::BIGINT AS unique_skus
FROM d
"""

ROWS_PER_FILE_SQL = """
WITH m AS (SELECT file_path FROM invoice_lines
           UNION SELECT file_path FROM landed_files WHERE starts_with(file_path, 'landing/ap_invoices/')),
c AS (SELECT file_path, count(*) AS n FROM invoice_lines GROUP BY 1)
SELECT m.file_path, coalesce(c.n, 0)::BIGINT AS row_count FROM m LEFT JOIN c USING (file_path)
"""

PENDING_FILES_SQL = """
WITH m AS (SELECT DISTINCT file_path, file_modified_at FROM (
             SELECT file_path, file_modified_at FROM invoice_lines
             UNION ALL SELECT file_path, file_modified_at FROM po_lines
             UNION ALL SELECT file_path, file_modified_at FROM freight_loads)),
a AS (SELECT file_path, count(*) FILTER (WHERE status = 'SUCCESS') AS ok,
             count(*) FILTER (WHERE status = 'FAILED') AS failed FROM run_files GROUP BY 1)
SELECT m.file_path, m.file_modified_at, coalesce(a.failed, 0)::BIGINT AS failed_attempts
FROM m LEFT JOIN a USING (file_path) WHERE coalesce(a.ok, 0) = 0
"""

_REGISTRY_FIELDS_SQL = """
reg AS (SELECT DISTINCT * FROM schema_registry),
f AS (
  SELECT r.domain, r.schema_version, r.is_active, r.file_pattern, r.partition_by, r.zorder_by,
         unnest(range(1, len(CAST(json_extract(r.schema_json, '$.fields') AS JSON[])) + 1)) AS position,
         unnest(CAST(json_extract(r.schema_json, '$.fields') AS JSON[])) AS fld
  FROM reg r
),
fields AS (
  SELECT domain, schema_version, is_active, file_pattern, partition_by, zorder_by, position::INTEGER AS position,
         json_extract_string(fld, '$.name') AS field_name,
         CASE trim(json_extract_string(fld, '$.type'))
              WHEN 'LongType()' THEN 'bigint' WHEN 'IntegerType()' THEN 'int' WHEN 'DoubleType()' THEN 'double'
              WHEN 'FloatType()' THEN 'float' WHEN 'BooleanType()' THEN 'boolean'
              WHEN 'TimestampType()' THEN 'timestamp' WHEN 'DateType()' THEN 'date' WHEN 'StringType()' THEN 'string'
              ELSE CASE WHEN regexp_full_match(trim(json_extract_string(fld, '$.type')),
                                               'DecimalType\\(\\s*[0-9]+\\s*,\\s*[0-9]+\\s*\\)')
                        THEN 'decimal(' || CAST(regexp_extract(json_extract_string(fld, '$.type'),
                                                 '\\(\\s*([0-9]+)', 1) AS INTEGER)
                             || ',' || CAST(regexp_extract(json_extract_string(fld, '$.type'),
                                                 ',\\s*([0-9]+)', 1) AS INTEGER) || ')'
                        ELSE 'string' END END AS data_type,
         coalesce(CAST(json_extract(fld, '$.nullable') AS BOOLEAN), true) AS nullable
  FROM f
)"""

ACTIVE_SCHEMAS_SQL = f"""
WITH {_REGISTRY_FIELDS_SQL},
top AS (SELECT domain, max(schema_version) AS v FROM reg WHERE is_active GROUP BY domain)
SELECT fields.domain, schema_version, position, field_name, data_type, nullable, file_pattern,
       CASE WHEN trim(partition_by) <> '' THEN partition_by END AS partition_by,
       list_filter(list_transform(string_split(coalesce(zorder_by, ''), ','), lambda x: trim(x)), lambda x: x <> '')
         AS zorder_by
FROM fields JOIN top ON top.domain = fields.domain AND top.v = fields.schema_version
WHERE is_active
"""

DIFF_SCHEMAS_SQL = f"""
WITH {_REGISTRY_FIELDS_SQL},
v AS (SELECT DISTINCT domain, schema_version FROM fields),
p AS (SELECT domain, schema_version AS left_version,
             lead(schema_version) OVER (PARTITION BY domain ORDER BY schema_version) AS right_version FROM v),
pairs AS (SELECT * FROM p WHERE right_version IS NOT NULL),
l AS (SELECT DISTINCT domain, schema_version, field_name, data_type FROM fields),
lf AS (SELECT pairs.*, l.field_name, l.data_type FROM pairs
       JOIN l ON l.domain = pairs.domain AND l.schema_version = pairs.left_version),
rf AS (SELECT pairs.*, l.field_name, l.data_type FROM pairs
       JOIN l ON l.domain = pairs.domain AND l.schema_version = pairs.right_version),
ol AS (SELECT domain, left_version, list(field_name) AS names FROM lf
       WHERE NOT EXISTS (SELECT 1 FROM rf WHERE rf.domain = lf.domain AND rf.left_version = lf.left_version
                                              AND rf.field_name = lf.field_name)
       GROUP BY 1, 2),
orr AS (SELECT domain, left_version, list(field_name) AS names FROM rf
        WHERE NOT EXISTS (SELECT 1 FROM lf WHERE lf.domain = rf.domain AND lf.left_version = rf.left_version
                                               AND lf.field_name = rf.field_name)
        GROUP BY 1, 2),
mm AS (SELECT lf.domain, lf.left_version, list(lf.field_name || ': ' || lf.data_type || ' != ' || rf.data_type) AS names
       FROM lf JOIN rf ON rf.domain = lf.domain AND rf.left_version = lf.left_version AND rf.field_name = lf.field_name
       WHERE lf.data_type <> rf.data_type GROUP BY 1, 2)
SELECT pairs.domain, pairs.left_version::INTEGER AS left_version, pairs.right_version::INTEGER AS right_version,
       list_sort(coalesce(ol.names, [])) AS only_left, list_sort(coalesce(orr.names, [])) AS only_right,
       list_sort(coalesce(mm.names, [])) AS mismatched
FROM pairs
LEFT JOIN ol ON ol.domain = pairs.domain AND ol.left_version = pairs.left_version
LEFT JOIN orr ON orr.domain = pairs.domain AND orr.left_version = pairs.left_version
LEFT JOIN mm ON mm.domain = pairs.domain AND mm.left_version = pairs.left_version
"""

_CONTRACTS_SQL = """
c AS (
  SELECT dataset,
         CASE WHEN NOT json_valid(contract_json) THEN 'invalid'
              WHEN json_type(contract_json) = 'ARRAY' THEN 'list'
              WHEN json_type(contract_json) = 'OBJECT' THEN 'object' ELSE 'invalid' END AS kind,
         CASE WHEN json_valid(contract_json) AND json_type(contract_json) = 'ARRAY'
                   THEN CAST(contract_json AS VARCHAR[])
              WHEN json_valid(contract_json) AND json_type(contract_json) = 'OBJECT'
                   AND json_type(contract_json, '$.columns') = 'ARRAY'
                   THEN CAST(json_extract(contract_json, '$.columns') AS VARCHAR[]) END AS names,
         CASE WHEN json_valid(contract_json) AND json_type(contract_json) = 'OBJECT'
                   AND json_type(contract_json, '$.types') = 'OBJECT'
                   THEN CAST(json_extract(contract_json, '$.types') AS MAP(VARCHAR, VARCHAR)) END AS types
  FROM feed_contracts
)"""

LANDING_CONTRACT_CHECK_SQL = f"""
WITH {_CONTRACTS_SQL},
files AS (
  SELECT DISTINCT file_path, ['invoice_number', 'invoice_line_num', 'invoice_date', 'supplier_master_id',
         'supplier_name', 'part_number', 'invoice_qty', 'invoice_net_amount', 'invoice_net_amount_usd',
         'currency_code', 'invoice_posting_period', 'received_date', 'status', 'country', 'line_description'] AS cols
  FROM invoice_lines
  UNION ALL SELECT DISTINCT file_path, ['purchase_order_num', 'purchase_order_line_num', 'purchase_order_date',
         'supplier_master_id', 'supplier_name', 'part_number', 'total_spend_local', 'total_spend_usd', 'received_date']
  FROM po_lines
  UNION ALL SELECT DISTINCT file_path, ['load_number', 'current_tender_timestamp', 'customer_name',
         'current_tender_carrier', 'origin_city', 'origin_state', 'destination_city', 'destination_state',
         'pickup_date', 'weight_lbs', 'miles', 'linehaul_amount', 'load_status']
  FROM freight_loads
  UNION ALL SELECT DISTINCT file_path, ['supplier_id', 'supplier_name', 'country', 'payment_terms', 'tax_id']
  FROM supplier_master
),
j AS (
  SELECT regexp_extract(f.file_path, '^landing/([^/]+)/', 1) AS dataset, f.file_path, f.cols, c.names, c.types
  FROM files f LEFT JOIN c ON c.dataset = regexp_extract(f.file_path, '^landing/([^/]+)/', 1)
),
k AS (
  SELECT *, list_sort(list_distinct(list_filter(list_transform(coalesce(names, []), lambda x: lower(x)),
                                                lambda x: NOT list_contains(list_transform(cols, lambda y: lower(y)), x))))
              AS missing_,
         list_sort(list_distinct(list_filter(list_transform(cols, lambda x: lower(x)),
                                             lambda x: NOT list_contains(list_transform(coalesce(names, []), lambda y: lower(y)), x))))
              AS unexpected_
  FROM j
)
SELECT dataset, file_path,
       CASE WHEN names IS NOT NULL THEN len(missing_) = 0 AND len(unexpected_) = 0 END AS names_ok,
       CASE WHEN types IS NOT NULL THEN list_bool_and(list_transform(map_keys(types),
            lambda x: list_contains(list_transform(cols, lambda y: lower(y)), lower(x)) AND types[x] = 'string')) END AS types_ok,
       coalesce(CASE WHEN names IS NOT NULL THEN len(missing_) = 0 AND len(unexpected_) = 0 END, true)
         AND coalesce(CASE WHEN types IS NOT NULL THEN list_bool_and(list_transform(map_keys(types),
            lambda x: list_contains(list_transform(cols, lambda y: lower(y)), lower(x)) AND types[x] = 'string')) END, true) AS valid,
       CASE WHEN names IS NOT NULL THEN missing_ ELSE [] END AS missing,
       CASE WHEN names IS NOT NULL THEN unexpected_ ELSE [] END AS unexpected
FROM k
"""

_FEED_COLUMNS_SQL = """
cols AS (
  SELECT 'ap_invoices' AS dataset, unnest(['invoice_number', 'invoice_line_num', 'invoice_date',
         'supplier_master_id', 'supplier_name', 'part_number', 'invoice_qty', 'invoice_net_amount',
         'invoice_net_amount_usd', 'currency_code', 'invoice_posting_period', 'received_date', 'status', 'country',
         'line_description']) AS column_name, 'string' AS data_type
  UNION ALL SELECT 'purchase_orders', unnest(['purchase_order_num', 'purchase_order_line_num', 'purchase_order_date',
         'supplier_master_id', 'supplier_name', 'part_number', 'total_spend_local', 'total_spend_usd',
         'received_date']), 'string'
  UNION ALL SELECT 'freight_loads', unnest(['load_number', 'current_tender_timestamp', 'customer_name',
         'current_tender_carrier', 'origin_city', 'origin_state', 'destination_city', 'destination_state',
         'pickup_date', 'weight_lbs', 'miles', 'linehaul_amount', 'load_status']), 'string'
  UNION ALL SELECT 'supplier_master', unnest(['supplier_id', 'supplier_name', 'country', 'payment_terms', 'tax_id']),
         'string'
)"""

CHECK_COLUMN_NAMES_SQL = f"""
WITH {_CONTRACTS_SQL}, {_FEED_COLUMNS_SQL},
have AS (SELECT dataset, list(DISTINCT lower(column_name)) AS h FROM cols GROUP BY 1),
j AS (SELECT have.dataset, h, list_distinct(list_transform(c.names, lambda x: lower(x))) AS w
      FROM have LEFT JOIN c USING (dataset))
SELECT dataset,
       CASE WHEN w IS NULL THEN false
            ELSE len(list_filter(w, lambda x: NOT list_contains(h, x))) = 0
                 AND len(list_filter(h, lambda x: NOT list_contains(w, x))) = 0 END AS valid,
       CASE WHEN w IS NULL THEN [] ELSE list_sort(list_filter(w, lambda x: NOT list_contains(h, x))) END AS missing,
       CASE WHEN w IS NULL THEN [] ELSE list_sort(list_filter(h, lambda x: NOT list_contains(w, x))) END AS unexpected,
       CASE WHEN w IS NULL THEN 'contract has no column list' END AS error
FROM j
"""

_TYPED_COLUMNS_SQL = f"""
{_REGISTRY_FIELDS_SQL},
typed AS (
  SELECT 'ap_invoices_typed' AS dataset, field_name AS column_name, data_type FROM fields
  WHERE domain = 'ap_invoices' AND schema_version = 1
  UNION ALL SELECT 'freight_loads_typed', field_name, data_type FROM fields
  WHERE domain = 'freight_loads' AND schema_version = 2
)"""

CHECK_COLUMN_TYPES_SQL = f"""
WITH {_CONTRACTS_SQL}, {_TYPED_COLUMNS_SQL},
actual AS (SELECT DISTINCT dataset, lower(column_name) AS column_name, data_type FROM typed),
expected AS (SELECT dataset, lower(unnest(map_keys(types))) AS column_name, unnest(map_values(types)) AS expected_type
             FROM c WHERE types IS NOT NULL AND dataset IN ('ap_invoices_typed', 'freight_loads_typed'))
SELECT e.dataset, e.column_name, e.expected_type, a.data_type AS actual_type,
       coalesce(a.data_type = e.expected_type, false) AS ok
FROM expected e LEFT JOIN actual a USING (dataset, column_name)
"""

CHECK_CONTRACT_SQL = f"""
WITH {_CONTRACTS_SQL}, {_FEED_COLUMNS_SQL}, {_TYPED_COLUMNS_SQL},
all_cols AS (
  SELECT 'ap_invoices' AS dataset, column_name, data_type FROM typed WHERE dataset = 'ap_invoices_typed'
  UNION ALL SELECT 'ap_invoices_typed', column_name, data_type FROM typed WHERE dataset = 'ap_invoices_typed'
  UNION ALL SELECT 'freight_loads', column_name, data_type FROM typed WHERE dataset = 'freight_loads_typed'
  UNION ALL SELECT 'freight_loads_typed', column_name, data_type FROM typed WHERE dataset = 'freight_loads_typed'
  UNION ALL SELECT dataset, column_name, data_type FROM cols WHERE dataset IN ('purchase_orders', 'supplier_master')
),
have AS (SELECT dataset, list(DISTINCT lower(column_name)) AS h,
                map_from_entries(list((lower(column_name), data_type))) AS t FROM all_cols GROUP BY 1),
j AS (SELECT c.*, coalesce(have.h, []) AS h, have.t,
             list_distinct(list_transform(c.names, lambda x: lower(x))) AS w FROM c LEFT JOIN have USING (dataset)),
k AS (SELECT dataset, kind,
             CASE WHEN kind <> 'invalid' AND names IS NOT NULL THEN
                  len(list_filter(w, lambda x: NOT list_contains(h, x))) = 0
                  AND len(list_filter(h, lambda x: NOT list_contains(w, x))) = 0 END AS names_valid,
             CASE WHEN kind <> 'invalid' AND types IS NOT NULL THEN
                  coalesce(list_bool_and(list_transform(map_keys(types),
                      lambda x: coalesce(t[lower(x)] = types[x], false))), true) END AS types_valid
      FROM j)
SELECT dataset, names_valid, types_valid,
       CASE WHEN kind = 'invalid' THEN false ELSE coalesce(names_valid, true) AND coalesce(types_valid, true) END
         AS valid,
       CASE WHEN kind = 'invalid' THEN 'invalid contract' END AS error
FROM k
"""


# ---------------------------------------------------------------- feed history
def supplier_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each supplier's names over time from the supplier-master files: one
    row per name change (the first name included), valid from the file that
    brought it until the file that changed it (null while current).

    The window runs per supplier over one row per file, so its size is the
    number of files that mention the supplier, not the data volume.
    """
    from pyspark.sql import Window

    sm = _t(spark, folder, "supplier_master")
    per_file = sm.groupBy("supplier_id", "file_path", "file_modified_at").agg(
        F.min(F.trim("supplier_name")).alias("supplier_name"))
    order = Window.partitionBy("supplier_id").orderBy("file_modified_at", "file_path")
    marked = per_file.withColumns({"__prev": F.lag("supplier_name").over(order),
                                   "__rn": F.row_number().over(order)})
    changed = marked.where((F.col("__rn") == 1) | ~F.col("__prev").eqNullSafe(F.col("supplier_name")))
    return changed.select(
        "supplier_id", "supplier_name",
        F.col("file_modified_at").alias("valid_from"),
        F.lead("file_modified_at").over(order).alias("valid_to"),
        F.col("file_path").alias("source_file"),
    )


# A date written in a file name: yyyymmdd or yyyy-mm-dd.
_NAME_DATE = r"(20[0-9]{2})-?([01][0-9])-?([0-3][0-9])"


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    """Feed files that arrived after the date their name carries: dataset,
    file, the name's date, arrival time and days late (arrival date minus
    name date, only files at least a day late)."""
    parts = []
    for name, dataset in FEED_DATASETS.items():
        parts.append(_t(spark, folder, name).select(F.lit(dataset).alias("dataset"), "file_path",
                                                    "file_modified_at").distinct())
    files = parts[0]
    for p in parts[1:]:
        files = files.unionByName(p)
    name = F.regexp_extract("file_path", r"[^/]*$", 0)
    raw = F.regexp_extract(name, _NAME_DATE, 0)
    name_date = F.try_to_date(F.regexp_replace(raw, "-", ""), "yyyyMMdd") if hasattr(F, "try_to_date") else \
        F.to_date(F.try_to_timestamp(F.regexp_replace(raw, "-", ""), F.lit("yyyyMMdd")))
    out = files.select("dataset", "file_path", name_date.alias("name_date"),
                       F.col("file_modified_at").alias("arrived_at"))
    out = out.withColumn("days_late", F.datediff(F.to_date("arrived_at"), F.col("name_date")))
    return out.where(F.col("days_late") >= 1)
