"""Readers and pipelines over small files written by the tests themselves
(names with spaces, '#' and '%', quoted line breaks, BOMs, preambles,
workbooks, empty files)."""

import datetime as dt
import io
import os
import zipfile

from pyspark.sql import functions as F

from tidewater.plans import batch as B
from tidewater.plans import mixed as X
from tidewater.sources import files as S
from tidewater.sources import raw as R
from tidewater.functions.types import struct_from_fields


def _write(root, rel, data: bytes, mtime=None):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path


CSV = 'id,name,amount\n1,"Acme, Inc.",$5.00\n2,"two\nlines ""q""",\n2,"two\nlines ""q""",\n'


def test_read_csv_paths_and_quoted_newlines(spark, scratch):
    for name in ["a b.csv", "c#1.csv", "d%20x.csv"]:
        _write(scratch, f"landing/x/incoming/{name}", CSV.encode())
    df = S.read_csv(spark, scratch, ["landing/x/incoming"], keep_full_path=True)
    rows = df.collect()
    assert len(rows) == 9
    names = {r.file_path for r in rows}
    assert names == {"landing/x/incoming/a b.csv", "landing/x/incoming/c#1.csv", "landing/x/incoming/d%20x.csv"}
    assert all(r._src_file_path.endswith("/" + r.file_path) for r in rows)
    assert all(r._src_file == r.file_path.rsplit("/", 1)[1] for r in rows)
    two = [r for r in rows if r.id == "2"][0]
    assert two.name == 'two\nlines "q"' and two.amount is None


def test_read_typed_batch_turns_bad_fields_null(spark, scratch):
    _write(scratch, "in/f.csv", b"n,t,d,x\n24,2024-03-05 10:00:00,2024-03-05,1.5\n\"24,393\",03-05-2024 10:00:00,x,$1\n")
    schema = struct_from_fields([("n", "int", True), ("t", "timestamp", True), ("d", "date", True),
                                 ("x", "double", True)])
    rows = S.read_typed_batch(spark, scratch, ["in/f.csv"], schema).orderBy("n").collect()
    assert [tuple(r)[1:] for r in rows] == [(None, None, None, None),
                                           (24, dt.datetime(2024, 3, 5, 10), dt.date(2024, 3, 5), 1.5)]


def test_list_files_includes_empty_files(spark, scratch):
    _write(scratch, "landing/a/one.csv", b"x\n1\n", mtime=1_700_000_000)
    _write(scratch, "landing/a/empty.csv", b"", mtime=1_700_000_100)
    listing = {r.file_path: r.size for r in S.list_files(spark, scratch).collect()}
    assert listing == {"landing/a/one.csv": 4, "landing/a/empty.csv": 0}
    m = S.file_manifest(S.list_files(spark, scratch), glob="*.csv", prefix="landing/a/e", contains="one")
    flags = {r.name: (r.glob_match, r.prefix_match, r.contains_match) for r in m.collect()}
    assert flags == {"one.csv": (True, False, True), "empty.csv": (True, True, False)}


def _bytes_frame(spark, files):
    return spark.createDataFrame([(p, dt.datetime(2024, 1, 1), bytearray(b)) for p, b in files],
                                 "file_path string, modified_at timestamp_ntz, content binary")


def test_encodings(spark):
    files = _bytes_frame(spark, [
        ("a.csv", "naïve\n".encode("utf-8")), ("b.csv", b"\xef\xbb\xbfx\n"), ("c.csv", "x".encode("utf-16")),
        ("d.csv", "Østby\n".encode("latin-1")), ("e.csv", b""), ("f.csv", b"plain ascii\n")])
    out = {r.file_path: (r.encoding, r.has_bom) for r in R.detect_encodings(files).collect()}
    assert out == {"a.csv": ("utf-8", False), "b.csv": ("utf-8-sig", True), "c.csv": ("utf-16", True),
                   "d.csv": ("iso-8859-1", False), "e.csv": ("utf-8", False), "f.csv": ("utf-8", False)}


def test_encoding_ignores_character_cut_by_sample(spark):
    data = ("a" * 9 + "é").encode("utf-8")
    files = _bytes_frame(spark, [("cut.csv", data)])
    assert R.detect_encodings(files, sample_bytes=10).first().encoding == "utf-8"


def test_dialects(spark):
    files = _bytes_frame(spark, [
        ("a.csv", b"a;b;c\n1;2;3\n"), ("b.tsv", b"a\tb\n1\t2\n"), ("c.csv", b"a|b\n'x'|'y'\n"),
        ("d.csv", b'a,b\n"1,2",3\n'), ("e.csv", b"")])
    out = {r.file_path: (r.delimiter, r.quote) for r in R.detect_dialects(files).collect()}
    assert out == {"a.csv": (";", '"'), "b.tsv": ("\t", '"'), "c.csv": ("|", "'"), "d.csv": (",", '"'),
                   "e.csv": (",", '"')}


def _xlsx(cells, sheet="Sheet1"):
    """A minimal workbook with inline strings and numbers, made up for the test."""
    rows = {}
    for ref, v in cells.items():
        rows.setdefault(int("".join(ch for ch in ref if ch.isdigit())), []).append((ref, v))
    xml_rows = []
    for r in sorted(rows):
        cs = []
        for ref, v in rows[r]:
            if isinstance(v, str):
                cs.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
            else:
                cs.append(f'<c r="{ref}"><v>{v}</v></c>')
        xml_rows.append(f'<row r="{r}">{"".join(cs)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="{sheet}" sheetId="1" r:id="rId1"/>'
                                      f'</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
    return buf.getvalue()


def test_read_excel_at_cell(spark):
    book1 = _xlsx({"B5": "Invoice", "C5": "Net", "B6": "INV-1", "C6": 126.93, "C7": 5, "A8": "ignored"},
                  sheet="Invoices")
    book2 = _xlsx({"A1": "x", "A2": "y"})
    files = _bytes_frame(spark, [("a.xlsx", book1), ("b.xlsx", book2)])
    recs = R.as_field_map(R.read_excel(files, [("Invoices", "B5"), ("Sheet1", "A1")]))
    got = sorted(((r.file_path, tuple(sorted(r.fields.items()))) for r in recs.collect()), key=repr)
    assert got == sorted([("a.xlsx", (("Invoice", "INV-1"), ("Net", "126.93"))),
                          ("a.xlsx", (("Invoice", None), ("Net", "5.0"))), ("b.xlsx", (("x", "y"),))], key=repr)


def test_parse_delimited_per_file_headers(spark):
    texts = spark.createDataFrame([
        ("a.tsv", "h1\th2\nx\t\n\ny\tz\textra\n", "\t", '"', 0),
        ("b.csv", "Report\nmore\nh\nv1\nv2", ",", '"', 2),
        ("c.csv", "p|q\n'a|b'|'it''s'\n", "|", "'", 0)],
        "file_path string, text string, delimiter string, quote string, skip_lines int")
    recs = R.as_field_map(R.parse_delimited(texts))
    got = sorted(((r.file_path, r.record_no, tuple(sorted(r.fields.items()))) for r in recs.collect()), key=repr)
    assert got == [("a.tsv", 1, (("h1", "x"), ("h2", None))), ("a.tsv", 2, (("h1", "y"), ("h2", "z"))),
                   ("b.csv", 1, (("h", "v1"),)), ("b.csv", 2, (("h", "v2"),)),
                   ("c.csv", 1, (("p", "a|b"), ("q", "it's")))]


def test_mixed_landing_quarantines(spark):
    files = _bytes_frame(spark, [
        ("in/ok.csv", b"AP Extract Report,,,\nGenerated 03-27-2024,,\nRegion: all\na,b\n1,2\n3,\"4,5\"\n"),
        ("in/empty.csv", b""), ("in/what.json", b"a,b\n1,2\n"), ("in/head.csv", b"a,b\n")])
    out = X.load_mixed(files).collect()
    by = {}
    for r in out:
        by.setdefault(r.file_path, []).append(r)
    ok = sorted(by["in/ok.csv"], key=lambda r: r.record_no)
    assert ok[0].skip_lines == 3 and [r.fields for r in ok] == [{"a": "1", "b": "2"}, {"a": "3", "b": "4,5"}]
    assert by["in/empty.csv"][0].status == "quarantined"
    assert by["in/what.json"][0].error == "unsupported file type: json"
    assert by["in/head.csv"][0].status == "no_records"


FREIGHT = [("load_number", "bigint", False), ("ts", "timestamp", True), ("carrier", "string", True)]


def _registry(spark):
    import json

    fields = [{"name": n, "type": {"bigint": "LongType()", "timestamp": "TimestampType()"}.get(t, "StringType()"),
               "nullable": nl} for n, t, nl in FREIGHT]
    return spark.createDataFrame([("freight", 1, True, json.dumps({"fields": fields}), "load", "ingest_date", "carrier",
                                   "test")],
                                 "domain string, schema_version int, is_active boolean, schema_json string, "
                                 "file_pattern string, partition_by string, zorder_by string, description string")


def _landing(root):
    _write(root, "landing/f/incoming/load_1.csv", b"load_number,ts,carrier\n1,2024-03-01 10:00:00, A \n"
                                                  b"1,2024-03-01 11:00:00,B\n2,,C\n", mtime=1_709_300_000)
    _write(root, "landing/f/incoming/load 2.csv", b"load_number,ts,carrier\n1,2024-03-01 09:00:00,D\n",
           mtime=1_709_400_000)
    _write(root, "landing/f/incoming/other.csv", b"load_number,ts,carrier\n9,,Z\n", mtime=1_709_400_000)


def test_batch_rerun_adds_nothing(spark, scratch):
    _landing(scratch)
    reg = _registry(spark)
    manifest = S.list_files(spark, scratch).select("file_path", F.col("modified_at").alias("file_modified_at"),
                                                  F.col("size").alias("file_size"))
    cfg = B.BatchConfig(domain="freight", strategy="keep_latest", keys=["load_number"], order_by="ts",
                        takeover_hours=0)
    ws = B.Workspace(os.path.join(scratch, "ws"))
    first = B.ingest_batch(spark, ws, scratch, manifest, reg, cfg, execution_id="e1",
                           ingested_at="2024-06-01 00:00:00", stop_after_data=True)
    assert (first.status, first.rows, first.error) == ("STOPPED", 2, None)
    second = B.ingest_batch(spark, ws, scratch, manifest, reg, cfg)
    assert second.retried and second.execution_id == "e1" and second.status == "SUCCESS"
    third = B.ingest_batch(spark, ws, scratch, manifest, reg, cfg)
    assert third.status == "NO_FILES"
    bronze = B.read_bronze(spark, ws).collect()
    assert sorted((r.load_number, r.carrier) for r in bronze) == [(1, "B"), (2, "C")]
    assert B.read_ledger(spark, ws, "batch_audit").count() == 1
    assert B.read_ledger(spark, ws, "file_audit").count() == 2
    assert {r.file_path: r.rows_processed for r in B.read_ledger(spark, ws, "file_audit").collect()} == {
        "landing/f/incoming/load_1.csv": 2, "landing/f/incoming/load 2.csv": 0}
    claims = B.read_ledger(spark, ws, "claims")
    from tidewater.operators.ledger import files_in_flight

    assert files_in_flight(claims).count() == 0


def test_batch_ledgers_rewritten_not_duplicated(spark, scratch):
    _landing(scratch)
    reg = _registry(spark)
    manifest = S.list_files(spark, scratch).select("file_path", F.col("modified_at").alias("file_modified_at"),
                                                  F.col("size").alias("file_size"))
    cfg = B.BatchConfig(domain="freight", strategy="keep_latest", keys=["load_number"], order_by="ts")
    ws = B.Workspace(os.path.join(scratch, "ws"))
    res = B.ingest_batch(spark, ws, scratch, manifest, reg, cfg, execution_id="e9")
    files = B.read_ledger(spark, ws, "batch_manifest").where(F.col("execution_id") == "e9") \
        .select("file_path", "file_modified_at", "file_size")
    per_file = B.read_ledger(spark, ws, "batch_files").select("file_path", "row_count")
    now = dt.datetime(2024, 6, 1)
    B.write_ledgers(spark, ws, cfg, "e9", files, per_file, now, now, "SUCCESS", 1, 0, None)
    assert res.success
    assert B.read_ledger(spark, ws, "batch_audit").count() == 1
    assert B.read_ledger(spark, ws, "file_audit").count() == 2
    assert B.read_ledger(spark, ws, "batch_files").count() == 2


def test_read_file_bytes_and_header_catalog(spark, scratch):
    from tidewater.operators.contracts import catalog_from_headers

    _write(scratch, "landing/a/x.csv", b"id,Name\n1,a\n", mtime=1_700_000_000)
    _write(scratch, "landing/b/y z.csv", b"id,\"q,r\"\n2,3\n", mtime=1_700_000_100)
    _write(scratch, "landing/b/one.csv", b"id\n2\n", mtime=1_700_000_100)
    raw = S.read_file_bytes(spark, scratch)
    heads = R.csv_headers(raw)
    cat = sorted(tuple(r) for r in catalog_from_headers(heads).collect())
    assert cat == [("landing/a/x.csv", 1, "id", "string"), ("landing/a/x.csv", 2, "Name", "string"),
                   ("landing/b/y z.csv", 1, "id", "string"), ("landing/b/y z.csv", 2, "q,r", "string")]


def test_manifest_glob_classes(spark):
    listing = spark.createDataFrame([("in/a1.csv", 1, dt.datetime(2024, 1, 1)), ("in/b1.CSV", 1, dt.datetime(2024, 1, 1)),
                                     ("in/c.csv.bak", 1, dt.datetime(2024, 1, 1))],
                                    "file_path string, size bigint, modified_at timestamp_ntz")
    got = {r.name: r.glob_match for r in S.file_manifest(listing, glob="[ab]?.csv").collect()}
    assert got == {"a1.csv": True, "b1.CSV": False, "c.csv.bak": False}


def test_file_layouts_per_file_headers(spark, scratch):
    wide = ",".join(f"c{i}" for i in range(200))
    _write(scratch, "in/a.csv", b'x,"y,z"\n1,"2\n3"\n4,5\n')
    _write(scratch, "in/b.csv", b"p,q,r,s\n1,2,3,4\n")
    _write(scratch, "in/c.csv", b"h\n")
    _write(scratch, "in/wide.csv", f"{wide}\n{wide}\n".encode())
    got = {r.file_path: (r.names, r.rows) for r in S.file_layouts(spark, scratch, ["in"]).collect()}
    assert got == {"in/a.csv": (["x", "y,z"], 2), "in/b.csv": (["p", "q", "r", "s"], 1), "in/c.csv": (["h"], 0),
                   "in/wide.csv": (wide.split(","), 1)}


# Three layouts of one feed: as registered, reordered with a new column, and
# one column short.
LAYOUTS = {
    "load_1.csv": b"load_number,ts,carrier\n1,2024-03-01 10:00:00,A\n",
    "load_2.csv": b"carrier,load_number,dock,ts\nB,2,D7,2024-03-02 10:00:00\n",
    "load_3.csv": b"load_number,carrier\n3,C\n",
}
BOUND = [(1, dt.datetime(2024, 3, 1, 10), "A"), (2, dt.datetime(2024, 3, 2, 10), "B"), (3, None, "C")]


def _manifest(spark, root):
    return S.list_files(spark, root).select("file_path", F.col("modified_at").alias("file_modified_at"),
                                            F.col("size").alias("file_size"))


def test_read_csv_binds_each_file_by_its_own_header(spark, scratch):
    for name, data in LAYOUTS.items():
        _write(scratch, f"in/{name}", data)
    # A header cell that goes on over two lines.
    _write(scratch, "in/load_4.csv", b'"load\nno",carrier\n4,D\n')
    rows = {r.file_path: r.asDict() for r in S.read_csv(spark, scratch, ["in"]).collect()}
    assert rows["in/load_2.csv"] == {"file_path": "in/load_2.csv", "load_number": "2", "ts": "2024-03-02 10:00:00",
                                     "carrier": "B", "dock": "D7", "load\nno": None}
    assert rows["in/load_3.csv"]["carrier"] == "C" and rows["in/load_3.csv"]["ts"] is None
    assert rows["in/load_4.csv"]["load\nno"] == "4" and rows["in/load_4.csv"]["carrier"] == "D"


def test_batch_of_changed_layouts_binds_by_name_and_notifies(spark, scratch):
    for name, data in LAYOUTS.items():
        _write(scratch, f"landing/{name}", data)
    ws = B.Workspace(os.path.join(scratch, "ws"))
    cfg = B.BatchConfig(domain="freight", keys=["load_number"])
    assert B.ingest_batch(spark, ws, scratch, _manifest(spark, scratch), _registry(spark), cfg).status == "SUCCESS"
    got = sorted((r.load_number, r.ts, r.carrier) for r in B.read_bronze(spark, ws).collect())
    assert got == BOUND
    notices = sorted((r.severity, r.message) for r in B.read_ledger(spark, ws, "notifications").collect())
    assert notices == [("INFO", "Ingestion of freight finished"), ("INFO", "New columns detected: dock")]

    # The table keeps the new column: known in the next batch, whatever its letter case.
    _write(scratch, "landing/load_5.csv", b"DOCK,Load_Number,gate\n D8 ,5,G1\n")
    assert B.ingest_batch(spark, ws, scratch, _manifest(spark, scratch), _registry(spark), cfg).rows == 1
    table = B.read_bronze(spark, ws)
    assert table.columns[-2:] == ["dock", "gate"]
    assert {r.load_number: (r.dock, r.gate) for r in table.collect()} == {
        1: (None, None), 2: ("D7", None), 3: (None, None), 5: ("D8", "G1")}
    notices = [r.message for r in B.read_ledger(spark, ws, "notifications").collect() if "New" in r.message]
    assert sorted(notices) == ["New columns detected: dock", "New columns detected: gate"]


def test_a_live_batch_is_left_to_its_run(spark, scratch):
    _landing(scratch)
    ws = B.Workspace(os.path.join(scratch, "ws"))
    cfg = B.BatchConfig(domain="freight", keys=["load_number"])
    manifest = _manifest(spark, scratch)
    first = B.ingest_batch(spark, ws, scratch, manifest, _registry(spark), cfg, execution_id="live",
                           stop_after_data=True)
    assert first.status == "STOPPED"
    second = B.ingest_batch(spark, ws, scratch, manifest, _registry(spark), cfg)
    assert second.status == "NO_FILES" and not second.retried
    assert B.read_ledger(spark, ws, "batch_audit").count() == 0


def test_ledger_clocks_agree_outside_utc(spark, scratch, monkeypatch):
    import time

    _landing(scratch)
    ws = B.Workspace(os.path.join(scratch, "ws"))
    cfg = B.BatchConfig(domain="freight", keys=["load_number"])
    manifest = _manifest(spark, scratch)
    before = dt.datetime.now(dt.timezone.utc).timestamp()
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        B.ingest_batch(spark, ws, scratch, manifest, _registry(spark), cfg)
        audit = B.read_ledger(spark, ws, "batch_audit").first()
        files = B.read_ledger(spark, ws, "file_audit").collect()
        stamp = B.read_bronze(spark, ws).select(F.unix_micros("_ingestion_timestamp").alias("t")).first().t / 1e6
    finally:
        monkeypatch.undo()
        time.tzset()
    assert {f.start_time for f in files} == {audit.start_time}
    assert 0 <= stamp - before < 600


def test_headers_and_dialects_of_any_length(spark):
    names = [f"column_{i}" for i in range(8_000)]
    files = _bytes_frame(spark, [("wide.csv", ",".join(names).encode() + b"\n"),
                                 ("late.dat", b"a;b\n" + b"x" * 70_000 + b";y\n1;2\n")])
    assert R.csv_headers(files).first().names == names
    assert {r.file_path: r.delimiter for r in R.detect_dialects(files).collect()} == {"wide.csv": ",", "late.dat": ";"}


def test_mixed_landing_reads_whole_files(spark):
    late = b"city,n\n" + b"Oslo,1\n" * 20_000 + "Østby,2\n".encode("latin-1")
    report = b"".join(b"Report line %d\n" % i for i in range(12)) + b"a,b\n1,2\n3,4\n" + b"5,6\n" * 12
    long_field = b'a,b\n"' + b"z" * 200_000 + b'",2\n'
    out = X.load_mixed(_bytes_frame(spark, [("late.csv", late), ("report.csv", report), ("long.csv", long_field)]))
    by = {}
    for r in out.collect():
        assert r.status == "loaded"
        by.setdefault(r.file_path, []).append(r)
    assert len(by["late.csv"]) == 20_001 and by["late.csv"][-1].fields == {"city": "Østby", "n": "2"}
    assert by["report.csv"][0].skip_lines == 12 and by["report.csv"][0].fields == {"a": "1", "b": "2"}
    assert len(by["long.csv"][0].fields["a"]) == 200_000


def test_unreadable_files_do_not_stop_the_others(spark):
    files = _bytes_frame(spark, [("bad.xlsx", b"not a workbook"), ("other.xlsx", _xlsx({"A1": "x"}, sheet="Elsewhere")),
                                 ("ok.xlsx", _xlsx({"A1": "x", "A2": "y"})), ("head.tsv", b"a\tb\n")]).coalesce(1)
    out = {r.file_path: (r.status, r.error is None) for r in X.load_mixed(files).collect()}
    assert out == {"bad.xlsx": ("quarantined", False), "other.xlsx": ("quarantined", False),
                   "ok.xlsx": ("loaded", True), "head.tsv": ("no_records", True)}
    sheets = [("Sheet1", "A1")]
    assert R.read_excel(files.where("file_path = 'bad.xlsx'"), sheets).collect() == []
    assert [r["values"] for r in R.read_excel(files.where("file_path like '%.xlsx'"), sheets).collect()] == [["y"]]
    texts = spark.createDataFrame([("h.tsv", "a\tb\n", "\t", '"', 0)],
                                  "file_path string, text string, delimiter string, quote string, skip_lines int")
    assert R.parse_delimited(texts).collect() == []


def test_mixed_landing_never_moves_file_bytes(spark):
    plan = X.load_mixed(_bytes_frame(spark, [("a.csv", b"a\n1\n")]))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_columns_come_from_one_file_of_each_header(spark, scratch, monkeypatch):
    _write(scratch, "in/a 1.csv", b"id,name\n1,x\n")
    _write(scratch, "in/b.csv", b"id,name\n2,y\n3,z\n")
    _write(scratch, "in/blank.csv", b"\n")
    asked, reader = [], S.csv_reader(spark)
    typed = type(reader).schema
    monkeypatch.setattr(type(reader), "schema", lambda self, schema: asked.append(schema.fieldNames()) or typed(self, schema))
    rows = S.read_csv(spark, scratch, ["in"]).collect()
    assert asked == [["id", "name"]]
    assert sorted(map(tuple, rows)) == [("in/a 1.csv", "1", "x"), ("in/b.csv", "2", "y"), ("in/b.csv", "3", "z")]


def test_many_files_are_read_by_their_folder(spark, scratch, monkeypatch):
    monkeypatch.setattr(S, "NAMED_FILES", 2)
    wanted = {"in/a b.csv": b"id,name\n1,x\n", "in/50%.csv": b"\n  NAME,id,extra\ny,2,e\nz\n", "in/sub/c.csv": b"id,name\n3,w,beyond\n",
              "in/d.csv": b"\xef\xbb\xbfid,name\n4,v\n", "in/empty.csv": b""}
    for path, content in {**wanted, "in/other.csv": b"id,name\n9,no\n", "in/f.tsv": b"id\tname\n9\tno\n"}.items():
        _write(scratch, path, content)
    files = S.by_folder(spark, scratch, list(wanted))
    assert files.paths == ["in", "in/empty.csv"] and files.glob == "*{.csv}" and [os.path.basename(o) for o in files.others] == ["other.csv"]
    for whole in (S.WHOLE_BYTES, 0):
        monkeypatch.setattr(S, "WHOLE_BYTES", whole)
        rows = S.read_csv(spark, scratch, list(wanted))
        assert rows.columns == ["file_path", "id", "name", "  NAME", "extra"]
        assert {tuple(r) for r in rows.collect()} == {
            ("in/a b.csv", "1", "x", None, None), ("in/50%.csv", "2", None, "y", "e"), ("in/50%.csv", None, None, "z", None),
            ("in/sub/c.csv", "3", "w", None, None), ("in/d.csv", "4", "v", None, None)}
    assert {r.file_path for r in S.read_file_bytes(spark, scratch, paths=list(wanted)).collect()} == wanted.keys() - {"in/empty.csv"}
