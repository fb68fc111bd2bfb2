"""Operators on small rows built here, including odd rows: nulls, repeated
rows, repeated keys and empty inputs."""

import datetime as dt
from decimal import Decimal

import pytest

from tidewater.operators import cleanse as P
from tidewater.operators import contracts as K
from tidewater.operators import ledger as L


def test_fill_nulls_strict(spark):
    df = spark.createDataFrame([(None, 2), ("", 3)], "col1 string, col2 int")
    out = P.fill_nulls(df, {"col1": "d"}).collect()
    assert [r.col1 for r in out] == ["d", ""]
    with pytest.raises(ValueError):
        P.fill_nulls(df, {"nope": "x"})


def test_recode_values_never_chains(spark):
    df = spark.createDataFrame([("a",), ("b",), ("n",), (None,), ("c",)], "category string")
    out = P.recode_values(df, "category", {"a": "b", "b": "c", "n": None}).collect()
    assert [r.category for r in out] == ["b", "c", None, None, "c"]


def test_map_to_domain(spark):
    df = spark.createDataFrame([("1", "x", "y")], "supplier_id string, supplier_name string, other string")
    out = P.map_to_domain(df, "supplier master", {"SUPPLIER_ID": "supplier_id", "SUPPLIER_NAME": "supplier_name"})
    assert out.columns == ["SUPPLIER_ID", "SUPPLIER_NAME"]
    assert P.map_to_domain(df, "supplier master", {}) is None


def test_standard_cleanse_skips_absent_columns(spark):
    df = spark.createDataFrame([(" ACME  Co ", None, "5/2024")], "`Supplier Name` string, Status string, "
                                                                  "posting_period string")
    out = P.standard_cleanse(df)
    assert out.columns == ["supplier_name", "status", "posting_period", "posting_period_normalized"]
    r = out.first()
    assert (r.supplier_name, r.status, r.posting_period_normalized) == ("acme co", "unknown", dt.date(2024, 5, 1))


def test_trim_keeps_types_and_lineage(spark):
    df = spark.createDataFrame([(" a ", 1, " b ")], "x string, n int, _lineage string")
    r = P.trim_columns(df).first()
    assert (r.x, r.n, r._lineage) == ("a", 1, " b ")
    assert dict(P.trim_columns(df, stringify=True).dtypes)["n"] == "string"


def test_align_to_schema(spark):
    from pyspark.sql.types import DecimalType, StringType, StructField, StructType

    df = spark.createDataFrame([("1", "extra")], "a string, z string")
    target = StructType([StructField("a", StringType()), StructField("b", DecimalType(18, 2))])
    out = P.align_to_schema(df, target)
    assert out.dtypes == [("a", "string"), ("z", "string"), ("b", "decimal(18,2)")]


def _catalog(spark, names, dataset="d"):
    return spark.createDataFrame([(dataset, i + 1, n, "string") for i, n in enumerate(names)], K.CATALOG_SCHEMA)


def test_check_contract_empty_object_passes(spark):
    contracts = K.parse_contracts(spark.createDataFrame([("d", "{}"), ("e", '["a"'), ("f", '["a"]')],
                                                        "dataset string, contract_json string"))
    cat = _catalog(spark, ["a"], "d").unionByName(_catalog(spark, ["a"], "e")).unionByName(_catalog(spark, ["A"], "f"))
    out = {r.dataset: r for r in K.check_contract(cat, contracts).collect()}
    assert out["d"].valid is True and out["d"].names_valid is None
    assert out["e"].valid is False and out["e"].error == "invalid contract"
    assert out["f"].valid is True


def test_check_column_names(spark):
    contracts = K.parse_contracts(spark.createDataFrame([("d", '["id", "name"]'), ("e", "{}")],
                                                        "dataset string, contract_json string"))
    cat = _catalog(spark, ["ID", "extra"], "d").unionByName(_catalog(spark, ["x"], "e"))
    out = {r.dataset: r for r in K.check_column_names(cat, contracts).collect()}
    assert (out["d"].valid, out["d"].missing, out["d"].unexpected) == (False, ["name"], ["extra"])
    assert (out["e"].valid, out["e"].error) == (False, "contract has no column list")


def test_check_column_types(spark):
    contracts = K.parse_contracts(spark.createDataFrame(
        [("d", '{"types": {"ID": "int", "gone": "string", "n": "bigint"}}')], "dataset string, contract_json string"))
    cat = spark.createDataFrame([("d", 1, "id", "int"), ("d", 2, "n", "int"), ("d", 3, "x", "string")],
                                K.CATALOG_SCHEMA)
    out = {r.column_name: (r.actual_type, r.ok) for r in K.check_column_types(cat, contracts).collect()}
    assert out == {"id": ("int", True), "gone": (None, False), "n": ("int", False)}


@pytest.mark.parametrize("shared,new,status", [(8, 4, "pass"), (7, 5, "too_few_shared"), (10, 5, "too_many_new")])
def test_schema_drift_limits(spark, shared, new, status):
    target = [f"c{i}" for i in range(10)]
    incoming = [f"c{i}" for i in range(shared)] + [f"n{i}" for i in range(new)]
    df = spark.createDataFrame([("f", incoming)], "file_path string, names array<string>")
    r = K.schema_drift(df, target, 0.8, 0.4).first()
    assert r.status == status
    assert (r.shared_count, r.new_count, r.existing_count) == (shared, new, 10)


def test_schema_drift_empty_target_passes(spark):
    df = spark.createDataFrame([("f", ["a"])], "file_path string, names array<string>")
    r = K.schema_drift(df, [], 0.8, 0.4).first()
    assert (r.status, r.match_ratio, r.new_ratio) == ("pass", 0.0, 0.0)


def test_diff_schemas(spark):
    left = spark.createDataFrame([("p", "id", "bigint"), ("p", "name", "string")], "k string, column_name string, "
                                                                                    "data_type string")
    right = spark.createDataFrame([("p", "id", "int")], "k string, column_name string, data_type string")
    r = K.diff_schemas(left, right, ["k"]).first()
    assert (r.only_left, r.only_right, r.mismatched) == (["name"], [], ["id: bigint != int"])


def _runs(spark, rows):
    schema = ("execution_id string, domain string, started_at timestamp_ntz, ended_at timestamp_ntz, status string, "
              "error_message string, user_name string, processing_mode string, schema_version int, "
              "dedup_strategy string, cluster_id string, cluster_source string, num_workers int, "
              "driver_node_type string, worker_node_type string, duplicates_removed bigint")
    return spark.createDataFrame(rows, schema)


def _files(spark, rows):
    schema = ("execution_id string, file_path string, file_size bigint, file_modified_at timestamp_ntz, "
              "started_at timestamp_ntz, ended_at timestamp_ntz, status string, rows_read bigint, error_message string")
    return spark.createDataFrame(rows, schema)


T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


def _run(eid, secs, status="SUCCESS", cluster="job-1", source="JOB", workers=2, node="GP_D4-v3"):
    end = None if secs is None else T0 + dt.timedelta(seconds=secs)
    return (eid, "d", T0, end, status, None, "u", "parallel_batch", 1, "keep_all", cluster, source, workers, node,
            node, 0)


def _file(eid, rows, path="landing/d/incoming/f.csv"):
    return (eid, path, 1024, T0, T0, T0, "SUCCESS", rows, None)


def test_run_outcomes_rules(spark):
    runs = _runs(spark, [_run("a", 600), _run("b", 601), _run("c", 10), _run("d", 10, "ERROR"), _run("e", None),
                         _run("f", 10), _run("a", 600)])
    files = _files(spark, [_file("a", 5), _file("b", 5), _file("c", 0, "x1"), _file("c", 0, "x2"), _file("d", 1)])
    out = {r.execution_id: (r.outcome, r.severity) for r in L.run_outcomes(runs, files).collect()}
    assert out == {"a": ("SUCCESS", None), "b": ("SUCCESS", "WARNING"), "c": ("WARNING", "WARNING"),
                   "d": ("FAILED", "ERROR"), "f": ("SUCCESS", None)}


def test_files_in_flight(spark):
    rows = [("e", "f1", "PROCESSING", T0), ("e", "f1", "RELEASED", T0), ("e", "f1", "RELEASED", T0),
            ("e", "f2", "PROCESSING", T0 + dt.timedelta(seconds=5)), ("e", "f2", "PROCESSING", T0)]
    claims = spark.createDataFrame(rows, "execution_id string, file_path string, status string, "
                                         "claimed_at timestamp_ntz")
    out = [tuple(r) for r in L.files_in_flight(claims).collect()]
    assert out == [("e", "f2", T0)]


def test_rows_per_file_counts_exactly(spark):
    rows = spark.createDataFrame([("a",), ("a",), ("b",)], "file_path string")
    manifest = spark.createDataFrame([("a",), ("b",), ("c",)], "file_path string")
    out = dict(map(tuple, L.rows_per_file(rows, manifest).collect()))
    assert out == {"a": 2, "b": 1, "c": 0}
    assert sum(out.values()) == rows.count()


def test_ingestion_log_records(spark):
    rows = spark.createDataFrame([("landing/a/x.CSV",), ("landing/a/x.CSV",), ("landing/b/y.tsv",)], "file_path string")
    out = {r.source_file_path: r for r in L.ingestion_log(rows, ["c1", "c2"], "2024-06-01 00:00:00", "erp",
                                                          None).collect()}
    assert (out["landing/a/x.CSV"].row_count, out["landing/a/x.CSV"].file_format) == (2, "csv")
    assert out["landing/b/y.tsv"].source_schema == "c1,c2" and out["landing/b/y.tsv"].triggered_by
    layouts = spark.createDataFrame([("landing/a/x.csv", ["a", "b"], 0)], "file_path string, names array<string>, "
                                                                          "rows bigint")
    r = L.ingestion_log_from_layouts(layouts, "2024-06-01 00:00:00", "erp", "u").first()
    assert (r.row_count, r.source_schema, r.status, r.triggered_by) == (0, "a,b", "SUCCESS", "u")


def test_supplier_name_history_versions(spark, scratch):
    from tidewater.plans.feed_tables import supplier_name_history

    t1, t2, t3 = (dt.datetime(2024, 4, d) for d in (1, 2, 3))
    rows = [("f1", t1, "S1", "Acme "), ("f1", t1, "S1", "Acme "), ("f2", t2, "S1", "Acme"), ("f3", t3, "S1", "Acme Co"),
            ("f1", t1, "S2", None), ("f2", t2, "S2", "Beta"), ("f3", t3, "S2", None)]
    df = spark.createDataFrame(rows, "file_path string, file_modified_at timestamp_ntz, supplier_id string, "
                                     "supplier_name string")
    df.write.parquet(f"{scratch}/supplier_master.parquet")
    got = sorted((tuple(r) for r in supplier_name_history(spark, scratch).collect()), key=repr)
    assert got == sorted([("S1", "Acme", t1, t3, "f1"), ("S1", "Acme Co", t3, None, "f3"),
                          ("S2", None, t1, t2, "f1"), ("S2", "Beta", t2, t3, "f2"), ("S2", None, t3, None, "f3")],
                         key=repr)
