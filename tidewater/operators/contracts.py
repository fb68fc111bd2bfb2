"""Schemas as tables: catalogs, contract checks, schema diffs, drift limits
and the versioned schema registry.

Schemas of many files or tables are held as one long DataFrame
``(dataset, position, column_name, data_type)`` so a whole landing zone is
checked in one job instead of one driver loop per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.types import registry_type_col, struct_from_fields

CATALOG_SCHEMA = "dataset string, position int, column_name string, data_type string"
REGISTRY_FIELDS = "struct<fields: array<struct<name: string, type: string, nullable: boolean>>>"
NO_COLUMN_LIST = "contract has no column list"
INVALID_CONTRACT = "invalid contract"


# ------------------------------------------------------------------ catalogs
def schema_catalog(spark: SparkSession, schemas: dict[str, StructType]) -> DataFrame:
    """One row per column of each named schema, positions 1-based, types as
    Spark short type names."""
    rows = [(name, i + 1, f.name, f.dataType.simpleString())
            for name, schema in schemas.items() for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def catalog_from_headers(headers: DataFrame, dataset_col: str = "file_path",
                         names_col: str = "names", type_name: str = "string") -> DataFrame:
    """Catalog rows from a table of header-name arrays (one per file)."""
    return headers.select(
        F.col(dataset_col).alias("dataset"),
        F.posexplode(names_col).alias("p", "column_name"),
    ).select("dataset", (F.col("p") + 1).cast("int").alias("position"), "column_name",
             F.lit(type_name).alias("data_type"))


# ------------------------------------------------------------------ contracts
def parse_contracts(contracts: DataFrame, dataset_col: str = "dataset",
                    json_col: str = "contract_json") -> DataFrame:
    """Decode contract JSON into ``dataset, kind, names, types``.

    kind is 'list' (a JSON array of names), 'object' (may hold ``columns``
    and ``types``) or 'invalid'.  names is null when there is no column list;
    types is null when there are no types.
    """
    j = F.col(json_col)
    is_array = F.json_array_length(j).isNotNull()
    is_object = F.json_object_keys(j).isNotNull()
    obj = F.from_json(j, "struct<columns: array<string>, types: map<string,string>>")
    arr = F.from_json(j, "array<string>")
    return contracts.select(
        F.col(dataset_col).alias("dataset"),
        F.when(is_array, "list").when(is_object, "object").otherwise("invalid").alias("kind"),
        F.when(is_array, arr).when(is_object, obj["columns"]).alias("names"),
        F.when(is_object, obj["types"]).alias("types"),
    )


def _names_set(col: Column, case_sensitive: bool) -> Column:
    return F.array_distinct(col if case_sensitive else F.transform(col, lambda x: F.lower(x)))


def check_column_names(catalog: DataFrame, contracts: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Per dataset of the catalog: missing and unexpected names against the
    contract's column list; valid only if both are empty.

    ``contracts`` is the output of :func:`parse_contracts`.  A dataset whose
    contract has no column list is invalid with error ``contract has no
    column list``.
    """
    have = catalog.groupBy("dataset").agg(F.collect_list("column_name").alias("__have"))
    joined = have.join(contracts.select("dataset", "names"), "dataset", "left")
    h = _names_set(F.col("__have"), case_sensitive)
    want = _names_set(F.col("names"), case_sensitive)
    missing = F.array_sort(F.array_except(want, h))
    unexpected = F.array_sort(F.array_except(h, want))
    empty = F.array().cast("array<string>")
    has_list = F.col("names").isNotNull()
    return joined.select(
        "dataset",
        F.when(has_list, (F.size(missing) == 0) & (F.size(unexpected) == 0)).otherwise(F.lit(False)).alias("valid"),
        F.when(has_list, missing).otherwise(empty).alias("missing"),
        F.when(has_list, unexpected).otherwise(empty).alias("unexpected"),
        F.when(has_list, F.lit(None).cast("string")).otherwise(F.lit(NO_COLUMN_LIST)).alias("error"),
    )


def check_column_types(catalog: DataFrame, contracts: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Per (dataset, expected column) of each contract's ``types``: the actual
    type (null when absent) and whether it equals the expected type string
    exactly.  Extra columns pass."""
    norm = (lambda c: c) if case_sensitive else F.lower
    expected = contracts.where(F.col("types").isNotNull()).select(
        "dataset", F.explode("types").alias("column_name", "expected_type")
    ).select("dataset", norm(F.col("column_name")).alias("column_name"), "expected_type")
    actual = catalog.select("dataset", norm(F.col("column_name")).alias("column_name"),
                            F.col("data_type").alias("actual_type"))
    # A name present twice (case variants) keeps its first type.
    actual = actual.groupBy("dataset", "column_name").agg(F.first("actual_type").alias("actual_type"))
    return expected.join(actual, ["dataset", "column_name"], "left").select(
        "dataset", "column_name", "expected_type", "actual_type",
        F.coalesce(F.col("actual_type") == F.col("expected_type"), F.lit(False)).alias("ok"),
    )


def check_contract(catalog: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per contract: names check if it lists columns, types check if it gives
    types; valid when every present check passes (true when there are none).
    Text that is not valid JSON is invalid with error ``invalid contract``."""
    names = check_column_names(catalog, contracts.where(F.col("names").isNotNull()))
    names = names.select("dataset", F.col("valid").alias("names_valid"))
    types = check_column_types(catalog, contracts).groupBy("dataset").agg(F.bool_and("ok").alias("types_valid"))
    out = contracts.select("dataset", "kind", "names", "types") \
        .join(names, "dataset", "left").join(types, "dataset", "left")
    names_valid = F.when(F.col("names").isNotNull(), F.coalesce(F.col("names_valid"), F.lit(False)))
    types_valid = F.when(F.col("types").isNotNull(), F.coalesce(F.col("types_valid"), F.lit(True)))
    invalid = F.col("kind") == "invalid"
    return out.select(
        "dataset",
        F.when(~invalid, names_valid).alias("names_valid"),
        F.when(~invalid, types_valid).alias("types_valid"),
        F.when(invalid, F.lit(False)).otherwise(
            F.coalesce(names_valid, F.lit(True)) & F.coalesce(types_valid, F.lit(True))).alias("valid"),
        F.when(invalid, F.lit(INVALID_CONTRACT)).alias("error"),
    )


# ------------------------------------------------------------------ diffs
def diff_schemas(left: DataFrame, right: DataFrame, keys: list[str], ignore_case: bool = False,
                 pairs: DataFrame | None = None) -> DataFrame:
    """Compare pairs of schemas given as long tables ``keys..., column_name,
    data_type``: names only on the left, only on the right, and shared names
    whose types differ ('name: lefttype != righttype'), each sorted.  ``pairs``
    lists the keys to report; without it, pairs of two empty schemas give none."""
    norm = F.lower if ignore_case else (lambda c: c)
    lt = left.select(*keys, norm(F.col("column_name")).alias("__name"), F.col("data_type").alias("__lt"))
    rt = right.select(*keys, norm(F.col("column_name")).alias("__name"), F.col("data_type").alias("__rt"))
    both = lt.join(rt, keys + ["__name"], "full_outer")
    mismatch = F.when(F.col("__lt").isNotNull() & F.col("__rt").isNotNull() & (F.col("__lt") != F.col("__rt")),
                      F.concat(F.col("__name"), F.lit(": "), F.col("__lt"), F.lit(" != "), F.col("__rt")))
    found = both.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.when(F.col("__rt").isNull(), F.col("__name")))).alias("only_left"),
        F.array_sort(F.collect_list(F.when(F.col("__lt").isNull(), F.col("__name")))).alias("only_right"),
        F.array_sort(F.collect_list(mismatch)).alias("mismatched"),
    )
    if pairs is None:
        return found
    none = F.array().cast("array<string>")
    return pairs.select(*keys).distinct().join(found, keys, "left").select(
        *keys, *[F.coalesce(c, none).alias(c) for c in ("only_left", "only_right", "mismatched")])


# ------------------------------------------------------------------ drift
def schema_drift(incoming: DataFrame, target: list[str], min_match: float = 0.8,
                 max_new: float = 0.4, names_col: str = "names") -> DataFrame:
    """Drift of each incoming header (one row per batch) against the target
    table's column names: match = shared / existing, new = added / existing.

    Refuses with ``too_few_shared`` when match < min_match (tested first) or
    ``too_many_new`` when new > max_new; an empty target passes with both
    ratios 0.  Names compare case-sensitively.
    """
    tgt = F.array(*[F.lit(t) for t in dict.fromkeys(target)]).cast("array<string>")
    names = F.array_distinct(F.col(names_col))
    existing = F.size(tgt)
    shared = F.size(F.array_intersect(names, tgt))
    new_cols = F.array_except(names, tgt)
    new = F.size(new_cols)
    match_ratio = F.when(existing == 0, F.lit(0.0)).otherwise(shared / existing)
    new_ratio = F.when(existing == 0, F.lit(0.0)).otherwise(new / existing)
    status = (F.when(existing == 0, F.lit("pass"))
              .when(match_ratio < F.lit(min_match), F.lit("too_few_shared"))
              .when(new_ratio > F.lit(max_new), F.lit("too_many_new"))
              .otherwise(F.lit("pass")))
    keep = [c for c in incoming.columns if c != names_col]
    return incoming.select(
        *keep, status.alias("status"),
        existing.cast("int").alias("existing_count"),
        F.size(names).cast("int").alias("incoming_count"),
        shared.cast("int").alias("shared_count"),
        new.cast("int").alias("new_count"),
        match_ratio.cast("double").alias("match_ratio"),
        new_ratio.cast("double").alias("new_ratio"),
        F.array_sort(new_cols).alias("new_columns"),
    )


def new_column_notices(incoming: DataFrame, target: list[str], names_col: str = "names") -> DataFrame:
    """One ``INFO`` notice per batch that brings names the target lacks,
    naming them in header order; computed before anything is written."""
    tgt = F.array(*[F.lit(t) for t in dict.fromkeys(target)]).cast("array<string>")
    added = F.filter(F.col(names_col), lambda x: ~F.array_contains(tgt, x))
    keep = [c for c in incoming.columns if c != names_col]
    out = incoming.select(*keep, added.alias("new_columns")).where(F.size("new_columns") > 0)
    return out.select(
        *keep, F.lit("INFO").alias("severity"), "new_columns",
        F.concat(F.lit("New columns detected: "), F.array_join("new_columns", ", ")).alias("message"),
    )


# ------------------------------------------------------------------ registry
def registry_fields(registry: DataFrame) -> DataFrame:
    """Every registry version's fields in long form: ``domain,
    schema_version, is_active, position, field_name, data_type, nullable``
    plus the layout hints.  Repeated registry rows count once."""
    reg = registry.dropDuplicates()
    parsed = reg.withColumn("__f", F.from_json("schema_json", REGISTRY_FIELDS)["fields"])
    return parsed.select(
        "domain", "schema_version", "is_active", "file_pattern", "partition_by", "zorder_by",
        F.posexplode("__f").alias("__p", "__fld"),
    ).select(
        "domain", "schema_version", "is_active",
        (F.col("__p") + 1).cast("int").alias("position"),
        F.col("__fld.name").alias("field_name"),
        registry_type_col(F.col("__fld.type")).alias("data_type"),
        F.coalesce(F.col("__fld.nullable"), F.lit(True)).alias("nullable"),
        "file_pattern", "partition_by", "zorder_by",
    )


def active_schemas(registry: DataFrame) -> DataFrame:
    """For every domain with an active version, the highest active version's
    fields, file pattern, partition column (empty -> null) and clustering
    columns (split at ',', trimmed, empties dropped)."""
    active = registry.where(F.col("is_active")).dropDuplicates()
    top = active.groupBy("domain").agg(F.max("schema_version").alias("schema_version"))
    chosen = active.join(top, ["domain", "schema_version"], "left_semi")
    fields = registry_fields(chosen)
    zorder = F.filter(F.transform(F.split(F.coalesce(F.col("zorder_by"), F.lit("")), ","), lambda s: F.trim(s)),
                      lambda s: s != "")
    return fields.select(
        "domain", "schema_version", "position", "field_name", "data_type", "nullable", "file_pattern",
        F.when(F.trim(F.col("partition_by")) != "", F.col("partition_by")).alias("partition_by"),
        zorder.alias("zorder_by"),
    )


def domain_schema(registry: DataFrame, domain: str, version: int | None = None) -> tuple[int, StructType, dict]:
    """Resolve one domain's schema (highest active version unless a version is
    given) into a StructType and its layout hints.  Collects only that
    schema's field list, bounded by the number of fields.

    Raises ValueError when the domain has no such version.
    """
    if version is None:
        rows = active_schemas(registry.where(F.col("domain") == domain)).orderBy("position").collect()
    else:
        rows = (registry_fields(registry.where((F.col("domain") == domain) & (F.col("schema_version") == version)))
                .orderBy("position").collect())
    if not rows:
        raise ValueError(f"no {'active ' if version is None else ''}schema for domain {domain!r}"
                         + (f" version {version}" if version is not None else ""))
    fields = [(r["field_name"], r["data_type"], r["nullable"]) for r in rows]
    r0 = rows[0]
    zorder = r0["zorder_by"]
    if isinstance(zorder, str):
        zorder = [z.strip() for z in zorder.split(",") if z.strip()]
    hints = {
        "file_pattern": r0["file_pattern"],
        "partition_by": r0["partition_by"] or None,
        "zorder_by": list(zorder or []),
    }
    return r0["schema_version"], struct_from_fields(fields), hints


def version_pairs(registry: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Long field tables for each (domain, version) as the left side and the
    next higher version of the same domain as the right side, keyed by
    ``domain, left_version, right_version``; and all these keys."""
    fields = registry_fields(registry)
    versions = registry.select("domain", "schema_version").distinct()  # also those without fields
    w = Window.partitionBy("domain").orderBy("schema_version")
    pairs = versions.select("domain", F.col("schema_version").alias("left_version"),
                            F.lead("schema_version").over(w).alias("right_version")) \
        .where(F.col("right_version").isNotNull())
    f = fields.select("domain", "schema_version", F.col("field_name").alias("column_name"), "data_type")
    left = pairs.join(f.withColumnRenamed("schema_version", "left_version"), ["domain", "left_version"])
    right = pairs.join(f.withColumnRenamed("schema_version", "right_version"), ["domain", "right_version"])
    return left, right, pairs
