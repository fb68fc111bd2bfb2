"""Cleansing transforms: column names, trimming, defaults, recoding, mapping
to business domains, lineage columns and schema alignment.

All are DataFrame -> DataFrame and build one projection, so Catalyst folds
them into the scan's whole-stage code-generated stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ..functions import names as N
from ..functions import text as T
from ..util import base_name, q

# Business domains: canonical field names, in domain order.
DOMAINS = {
    "purchase orders": [
        "PURCHASE_ORDER_NUM", "PURCHASE_ORDER_LINE_NUM", "PURCHASE_ORDER_DATE", "SUPPLIER_MASTER_ID",
        "SUPPLIER_NAME", "TOTAL_SPEND_LOCAL", "TOTAL_SPEND_USD", "RECEIVED_DATE",
    ],
    "accounts payable": [
        "INVOICE_NUMBER", "INVOICE_LINE_NUM", "INVOICE_DATE", "SUPPLIER_MASTER_ID", "SUPPLIER_NAME",
        "INVOICE_NET_AMOUNT", "INVOICE_NET_AMOUNT_USD", "RECEIVED_DATE",
    ],
    "item master": ["PART_NUMBER", "PART_NAME", "PART_DESCRIPTION"],
    "supplier master": ["SUPPLIER_ID", "SUPPLIER_NAME"],
}


def standardize_names(df: DataFrame) -> DataFrame:
    """Strip and lower-case every column name; spaces become '_'.

    Collisions are left as they are.
    """
    return df.toDF(*[N.standardize_name(c) for c in df.columns])


def sanitize_names(df: DataFrame) -> DataFrame:
    """Runs of characters other than ASCII letters, digits and '$' -> '_',
    lower-cased; a repeated name takes the first free suffix ``_1``, ``_2``...
    """
    return df.toDF(*N.sanitize_names_list(df.columns))


def trim_columns(df: DataFrame, stringify: bool = False) -> DataFrame:
    """Remove leading and trailing U+0020 spaces from string columns.

    Columns whose names start with '_' (lineage) are left alone, as are other
    types.  With ``stringify=True`` every column is trimmed and so becomes a
    string.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(q(f.name))
        if stringify:
            cols.append(F.trim(c.cast("string")).alias(f.name))
        elif isinstance(f.dataType, StringType) and not f.name.startswith("_"):
            cols.append(F.trim(c).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def fill_nulls(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace nulls with a default per column; unknown columns are an error."""
    missing = [c for c in defaults if c not in df.columns]
    if missing:
        raise ValueError(f"fill_nulls: columns not in the input: {missing}")
    return df.withColumns({c: F.coalesce(F.col(q(c)), F.lit(v)) for c, v in defaults.items()})


def recode_values(df: DataFrame, column: str, mapping: dict) -> DataFrame:
    """Exact-match replacement tested against the original value.

    Replacements never chain, a target may be None, and a null value never
    matches.
    """
    src = F.col(q(column))
    expr = None
    for old, new in mapping.items():
        if old is None:
            continue
        cond = src == F.lit(old)
        expr = F.when(cond, F.lit(new).cast(df.schema[column].dataType)) if expr is None else \
            expr.when(cond, F.lit(new).cast(df.schema[column].dataType))
    if expr is None:
        return df
    return df.withColumn(column, expr.otherwise(src))


def map_to_domain(df: DataFrame, domain: str, mapping: dict[str, str | None]) -> DataFrame | None:
    """Select and rename source columns to a domain's fields, in domain order.

    ``mapping`` is field -> source column; unmapped fields and other columns
    are dropped.  An empty mapping yields no result (None).
    """
    fields = DOMAINS[domain] if domain in DOMAINS else list(mapping)
    chosen = [(f, mapping[f]) for f in fields if mapping.get(f)]
    if not chosen:
        return None
    unknown = [s for _, s in chosen if s not in df.columns]
    if unknown:
        raise ValueError(f"map_to_domain: source columns not found: {unknown}")
    return df.select(*[F.col(q(src)).alias(f) for f, src in chosen])


def default_mapping(df: DataFrame, domain: str, leave_out: tuple[str, ...] = ()) -> dict[str, str]:
    """Each domain field from the lower-case column of the same name, if present."""
    return {f: f.lower() for f in DOMAINS[domain] if f.lower() in df.columns and f not in leave_out}


def with_source_file(df: DataFrame, path_col: Column | None = None) -> DataFrame:
    """Add ``_src_file_path`` (full location) and ``_src_file`` (base name).

    File-source paths are percent-encoded URIs; both columns are decoded so
    names with spaces, '#', '%' or accents read as written.
    """
    raw = path_col if path_col is not None else F.col("_metadata.file_path")
    full = decode_path(raw)
    return df.withColumns({"_src_file_path": full, "_src_file": base_name(full)})


def decode_path(raw) -> Column:
    """Percent-decode a file-source path, keeping literal '+' characters."""
    c = raw if isinstance(raw, Column) else F.col(raw)
    # Most paths have nothing to decode, and this runs for every row that a file gives.
    return F.when(c.contains("%"), F.try_url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))).otherwise(c)


def with_batch_lineage(df: DataFrame, execution_id: str, ingested_at: dt.datetime | str,
                       schema_version: int, partition_col: str | None = "ingest_date") -> DataFrame:
    """Add ``_ingestion_timestamp``, ``_execution_id``, ``_schema_version`` and,
    optionally, a partition column holding the ingestion date."""
    ts = F.lit(ingested_at).cast("timestamp")
    cols = {
        "_ingestion_timestamp": ts,
        "_execution_id": F.lit(execution_id).cast("string"),
        "_schema_version": F.lit(schema_version).cast("int"),
    }
    if partition_col:
        cols[partition_col] = F.to_date(ts)
    return df.withColumns(cols)


def with_tenant_lineage(df: DataFrame, execution_id: str, company_id: str, business_unit_id: str,
                        user: str | None, ingested_at, path_col: str = "file_path") -> DataFrame:
    """Add source file, execution id, company, business unit, user and time."""
    who = F.lit(user) if user is not None else F.coalesce(F.current_user(), F.lit("unknown_user"))
    src = base_name(F.col(q(path_col))) if path_col in df.columns else base_name(decode_path(F.col("_metadata.file_path")))
    return df.withColumns({
        "src_file": src,
        "execution_id": F.lit(execution_id).cast("string"),
        "company_id": F.lit(company_id).cast("string"),
        "business_unit_id": F.lit(business_unit_id).cast("string"),
        "ingested_by": who.cast("string"),
        "ingestion_dt": F.lit(ingested_at).cast("timestamp"),
    })


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Add each target column missing from ``df`` as a typed null.

    Existing columns keep their name, order, type and value; extra columns
    stay.  Nothing is cast.
    """
    have = set(df.columns)
    extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in have]
    return df.select(*[F.col(q(c)) for c in df.columns], *extra)


def standard_cleanse(df: DataFrame) -> DataFrame:
    """Standardise names, then where each column exists: normalise
    ``posting_period``, strip ``currency_amount``, clean ``supplier_name``,
    and default ``status`` to 'unknown' and ``country`` to 'US'."""
    out = standardize_names(df)
    cols = set(out.columns)
    add = {}
    if "posting_period" in cols:
        add["posting_period_normalized"] = T.parse_posting_period("posting_period")
    if "currency_amount" in cols:
        add["amount_cleaned"] = T.strip_currency("currency_amount")
    if "supplier_name" in cols:
        add["supplier_name"] = T.clean_text("supplier_name")
    if "status" in cols:
        add["status"] = F.coalesce(F.col("status"), F.lit("unknown"))
    if "country" in cols:
        add["country"] = F.coalesce(F.col("country"), F.lit("US"))
    return out.withColumns(add) if add else out


# Column-level transforms as DataFrame operators -------------------------------
def clean_text(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, T.clean_text(q(column)))


def strip_currency(df: DataFrame, column: str, out: str = "amount_cleaned") -> DataFrame:
    return df.withColumn(out, T.strip_currency(F.col(q(column))))


def parse_accounting_amount(df: DataFrame, column: str, out: str = "net_amount") -> DataFrame:
    return df.withColumn(out, T.parse_accounting_amount(F.col(q(column))))


def parse_posting_period(df: DataFrame, column: str, out: str = "posting_period_normalized") -> DataFrame:
    return df.withColumn(out, T.parse_posting_period(F.col(q(column))))
