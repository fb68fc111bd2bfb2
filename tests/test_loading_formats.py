"""Loading of exports, mixed formats and histories, and comparisons across
files.  All files and rows here are made up by the tests."""

import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F
from test_sources_and_pipelines import _bytes_frame, _registry, _write, _xlsx
from tidewater.operators.copies import resent_feed_files, resent_files
from tidewater.operators.contracts import diff_schemas, schema_catalog, version_pairs
from tidewater.operators.monitor import recent_issues
from tidewater.plans import batch as B
from tidewater.plans.rebuild import newest_of_files, newest_rows
from tidewater.plans.reconcile import reconciled
from tidewater.sources import files as S
from tidewater.sources import raw as R

DAY = dt.datetime(2024, 5, 1)


def test_windows_1252_is_read_by_spark(spark, scratch):
    _write(scratch, "in/a.csv", "Größe,näme\n€ 5,“Žluť”\n".encode("windows-1252", "replace"))
    got = S.read_csv(spark, scratch, ["in"], encoding="windows-1252").drop("file_path")
    assert got.columns == ["Größe", "näme"] and [tuple(r) for r in got.collect()] == [("€ 5", "“Žlu?”")]
    with pytest.raises(ValueError):
        S.read_csv(spark, scratch, ["in"], encoding="shift_jis")


def test_workbook_cells_without_references_go_by_order(spark):
    import re

    book = _xlsx({"A1": "x", "B1": "y", "A2": "1", "B2": "2", "A3": "3"})
    import io
    import zipfile

    bare = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(book)) as old, zipfile.ZipFile(bare, "w") as new:
        for name in old.namelist():
            data = old.read(name).decode()
            new.writestr(name, re.sub(r' r="[A-Z]*\d+"', "", data) if "sheet1" in name else data)
    files = _bytes_frame(spark, [("a.xlsx", book), ("b.xlsx", bare.getvalue())])
    got = {}
    for r in R.read_excel(files, [("Sheet1", "A1")]).collect():
        got.setdefault(r.file_path, []).append((r["names"], r["values"]))
    assert got["a.xlsx"] == got["b.xlsx"] == [(["x", "y"], ["1", "2"]), (["x", "y"], ["3", None])]


def test_resent_files_ignore_order_and_count_repeats(spark):
    files = {"b": (1, ["x", "y", "y", None]), "a": (2, ["y", "", "x", "y"]), "c": (2, ["x", "x", "y", None]), "d": (1, ["x", "y", "y", None]),
             "e": (0, ["X", "y", "y", None]), "f": (3, ["x", "y", "y"])}
    rows = spark.createDataFrame([(p, DAY + dt.timedelta(days=day), v, None) for p, (day, values) in files.items() for v in values],
                                 "file_path string, file_modified_at timestamp_ntz, v string, w string")
    got = {(r.file_path, r.original_path, r.row_count) for r in resent_files(rows, ["v", "w"]).collect()}
    assert got == {("a", "b", 4), ("d", "b", 4)}


def test_resent_files_of_many_feeds_take_the_joins_of_one(spark):
    one = spark.createDataFrame([(p, DAY, v) for p in "ab" for v in ("x", None)], "file_path string, file_modified_at timestamp_ntz, v string")
    two = one.withColumnRenamed("v", "w").withColumn("more", F.lit("1")).where("file_path = 'b' or w = 'x'")
    got = resent_feed_files({"one": one, "two": two, "three": one.where("file_path = 'b'")})
    assert [tuple(r) for r in got.collect()] == [("one", "b", DAY, "a", 2)]
    joins = [df._jdf.queryExecution().optimizedPlan().toString().count("Join ") for df in (got, resent_feed_files({"one": one}))]
    assert joins[0] == joins[1]


def test_resent_files_read_their_rows_twice_at_most(spark, scratch):
    rows = [("a", 2, "x"), ("a", 2, "x"), ("b", None, "x"), ("b", None, "x"), ("c", 1, "x"), (None, 3, "y"), ("d", 4, "y"), ("e", 5, None), ("f", 6, "")]
    spark.createDataFrame([(p, day and DAY + dt.timedelta(days=day), v) for p, day, v in rows],
                          "file_path string, file_modified_at timestamp_ntz, v string").write.parquet(f"{scratch}/feed")
    got = resent_feed_files({"feed": spark.read.parquet(f"{scratch}/feed")})
    # Files without a time come first, those without a path hide their copies.
    assert {(r.file_path, r.original_path, r.row_count) for r in got.collect()} == {("a", "b", 2), ("f", "e", 1)}
    # Fingerprints are finished by now; the rows are read once more to be compared.
    assert len(re.findall(r"Relation \[[^\]]*\bv#", got._jdf.queryExecution().optimizedPlan().toString())) == 1


def test_files_whose_fingerprints_meet_by_chance_are_no_copies(spark, monkeypatch):
    rows = spark.createDataFrame([(p, DAY, v) for p, values in {"a": "xy", "b": "yx", "c": "xx", "d": "yz"}.items() for v in values],
                                 "file_path string, file_modified_at timestamp_ntz, v string")
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(1))
    assert [(r.file_path, r.original_path) for r in resent_files(rows, ["v"]).collect()] == [("b", "a")]


def test_reconciled_outcomes(spark):
    loaded = spark.createDataFrame([("m",)] * 2 + [("c",)] + [("u",)] + [("r",)], "file_path string")
    audit = spark.createDataFrame([("m", "SUCCESS", 2), ("m", "FAILED", 9), ("c", "SUCCESS", 5), ("r", "FAILED", 1), ("f", None, 0),
                                   ("gone", "SUCCESS", 3), ("empty", "SUCCESS", 0)], "file_path string, status string, rows_read long")
    got = {r.file_path: (r.outcome, r.rows_in_table, r.rows_audited) for r in reconciled(loaded, audit).collect()}
    assert got == {"m": ("matched", 2, 2), "c": ("count_differs", 1, 5), "u": ("unaudited", 1, None), "r": ("unaudited", 1, None),
                   "f": ("failed", 0, None), "gone": ("missing", 0, 3), "empty": ("matched", 0, 0)}


def test_newest_rows_have_a_total_order(spark):
    rows = [(1, 5, "a", "x"), (1, 5, "a", "é"), (1, None, "z", "z"), (None, None, None, None), (None, None, None, "b"), (2, 1, "b", None)]
    for order in (rows, rows[::-1]):
        frame = spark.createDataFrame(order, "k int, t int, path string, v string").repartition(3)
        got = {tuple(r) for r in newest_rows(frame, ["k"], ["t", "path"], ["k", "t", "v"]).select("k", "t", "path", "v").collect()}
        assert got == {(1, 5, "a", "é"), (None, None, None, "b"), (2, 1, "b", None)}


def test_only_newest_rows_are_shuffled(spark, capsys):
    rows = spark.createDataFrame([(1, 5, "a", "/r/a"), (1, 5, "b", "/r/b"), (2, None, "a", "/r/a")], "k int, t int, file_path string, _src_file_path string")
    times = spark.createDataFrame([("a", DAY + dt.timedelta(1)), ("b", DAY)], "file_path string, file_modified_at timestamp_ntz")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        newest = newest_of_files(rows, times, ["k"], "t", ["k", "t"])
        assert {(r.k, r._src_file_path) for r in newest.collect()} == {(1, "/r/a"), (2, "/r/a")}
        newest.explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_timed_batches(spark, scratch):
    for i in range(3):
        _write(scratch, f"landing/load_{i}.csv", b"load_number,ts,carrier\n" + b"1,,A\n" * i)
    got = B.time_batches(spark, {3: os.path.join(scratch, "landing")}, os.path.join(scratch, "timed"), _registry(spark),
                         B.BatchConfig(domain="freight")).collect()
    assert [(r.file_count, r.files_loaded, r.rows_loaded) for r in got] == [(3, 3, 3)]
    assert got[0].seconds > 0 and got[0].job_count > 5 and got[0].rows_per_second == pytest.approx(3 / got[0].seconds)
    assert spark.sparkContext.getLocalProperty("spark.jobGroup.id") is None


TEXTS = {
    "windows-1252": "Café “Łódź” – 5 € für Åse Øst, São João",
    "ISO-8859-15": "Crème brûlée 5 €, œufs à la coque, garçon",
    "IBM850": "Größe, Straße, mañana; João, Ægir, très élégant",
    "windows-1257": "Šiauliai, Kaišiadorys; žmonių teisės, Rīga, Jūrmala, ceļš, sąžinė",
}


def test_every_pair_of_schema_versions_gives_a_row(spark):
    rows = [("d", v, True, text, None, None, None) for v, text in ((1, '{"fields":[]}'), (2, '{"fields":[]}'), (3, '{"fields":[{"name":"a","type":"LongType()"}]}'))]
    registry = spark.createDataFrame(rows, "domain string, schema_version int, is_active boolean, schema_json string, "
                                     "file_pattern string, partition_by string, zorder_by string")
    left, right, pairs = version_pairs(registry)
    got = diff_schemas(left, right, ["domain", "left_version", "right_version"], pairs=pairs).collect()
    assert sorted(map(tuple, got)) == [("d", 1, 2, [], [], []), ("d", 2, 3, [], ["a"], [])]


def test_catalogs_list_columns_in_order(spark):
    frame = spark.createDataFrame([], "b decimal(18,2), `a b` array<int>")
    got = [tuple(r) for r in schema_catalog(spark, {"x": frame.schema}).orderBy("position").collect()]
    assert got == [("x", 1, "b", "decimal(18,2)"), ("x", 2, "a b", "array<int>")]


def test_recent_issues_are_errors_and_warnings_newest_first(spark):
    at = dt.datetime(2024, 5, 31)
    rows = [("e1", "d", "FAILED", "ERROR", at, "one"), ("e2", "d", "WARNING", "WARNING", at + dt.timedelta(hours=1), "two"),
            ("e3", "d", "SUCCESS", None, at, None), ("e4", "d", "FAILED", "ERROR", at - dt.timedelta(days=9), "old")]
    outcomes = spark.createDataFrame(rows, "execution_id string, domain string, outcome string, severity string, notice_time timestamp_ntz, message string")
    got = recent_issues(outcomes, "2024-06-01 00:00:00", 7).collect()
    assert [r.message for r in got] == ["two", "one"]


def test_names_are_looked_up_once_per_layout(spark):
    rows = [("a", ["ID", "name", "id"], ["1", "x", "9"]), ("b", ["Name", "id"], ["y", "2"]), ("c", None, None), ("d", ["other"], ["z"])]
    records = spark.createDataFrame(rows, "file_path string, names array<string>, values array<string>")
    table = R.as_columns(records, ["id", "name"])
    assert sorted(map(tuple, table.collect())) == [("a", "1", "x"), ("b", "2", "y"), ("c", None, None), ("d", None, None)]
    plan = table._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("array_position") > plan.index("Join")
