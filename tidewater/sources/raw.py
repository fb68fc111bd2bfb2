"""Raw landed files of mixed kinds, held as ``file_path, modified_at,
content`` rows (the shape ``binaryFile`` returns).

Encoding and dialect detection and header extraction are built-in column
expressions.  Parsing files whose dialect differs per file (and workbooks)
runs on executors with ``mapInArrow``: each task holds one file at a time and
hands its records on in pieces, and a file that can't be read gives a row
with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ..functions.names import split_header_col
from ..util import extension, q, ship_package

# Encodings the detector may return.
ALLOWED_ENCODINGS = ("utf-8", "utf-8-sig", "utf-16", "iso-8859-1")
# Delimiters tried by dialect detection, in order of preference.
DELIMITERS = (",", "\t", ";", "|")
SAMPLE_BYTES = 100_000

READERS = {"csv": "csv", "tsv": "tsv", "txt": "tsv", "xlsx": "excel", "xls": "excel"}


# ------------------------------------------------------------------ encodings
def _utf8_ok(b: Column) -> Column:
    return F.is_valid_utf8(b.cast("string"))


def encoding_of(content: Column, sample_bytes: int | None = SAMPLE_BYTES) -> tuple[Column, Column]:
    """(encoding, has_bom) from the first ``sample_bytes`` bytes, or from the
    whole content when that is None (as decoding a whole file needs).

    Rules in order: UTF-8 BOM -> utf-8-sig; UTF-16 BOM (either order) ->
    utf-16; empty -> utf-8; valid UTF-8 (ignoring a character cut off by the
    sample's end) -> utf-8; otherwise iso-8859-1.
    """
    sample = content if sample_bytes is None else F.substring(content, 1, sample_bytes)
    head = F.hex(F.substring(content, 1, 3))
    n = F.length(sample)
    valid = _utf8_ok(sample)
    if sample_bytes is not None:
        cut = F.length(content) > sample_bytes
        for k in (1, 2, 3):
            valid = valid | (cut & _utf8_ok(F.substring(sample, 1, n - k)))
    utf8_bom = head.startswith("EFBBBF")
    utf16_bom = head.startswith("FFFE") | head.startswith("FEFF")
    enc = (F.when(utf8_bom, "utf-8-sig").when(utf16_bom, "utf-16").when(n == 0, "utf-8")
           .when(valid, "utf-8").otherwise("iso-8859-1"))
    return enc, utf8_bom | utf16_bom


def detect_encodings(files: DataFrame, override: str | None = None, sample_bytes: int = SAMPLE_BYTES) -> DataFrame:
    """Encoding per file.  An override skips detection but must be on the
    allow-list."""
    if override is not None:
        if override.lower() not in ALLOWED_ENCODINGS:
            raise ValueError(f"encoding {override!r} is not allowed; use one of {ALLOWED_ENCODINGS}")
        return files.select("file_path", F.lit(override.lower()).alias("encoding"), F.lit(False).alias("has_bom"))
    enc, bom = encoding_of(F.col("content"), sample_bytes)
    return files.select("file_path", enc.alias("encoding"), bom.alias("has_bom"))


def decode_text(content: Column, encoding: Column) -> Column:
    """Decode bytes with a detected encoding, dropping any byte-order mark."""
    text = (F.when(encoding == "utf-16", F.decode(content, "UTF-16"))
            .when(encoding == "iso-8859-1", F.decode(content, "ISO-8859-1"))
            .otherwise(utf8_text(content)))
    return F.regexp_replace(text, r"^\x{FEFF}", "")


def utf8_text(b: Column) -> Column:
    """Bytes as UTF-8 text; invalid sequences become U+FFFD instead of failing."""
    return F.make_valid_utf8(b.cast("string"))


# ------------------------------------------------------------------ lines
def head_lines(text: Column, n: int, skip: int = 0) -> Column:
    """The first ``n`` lines after ``skip`` lines (all lines when ``n`` is 0):
    split at LF, a trailing CR removed; the empty piece after a final LF is
    not a line.  The split stops after the lines asked for, so only the head
    of a file is ever materialised."""
    limit = skip + n + 1 if n else -1
    pieces = F.split(text, "\n", limit)
    last_empty = F.try_element_at(pieces, F.lit(-1)) == ""
    pieces = F.when(last_empty, F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    if n:
        pieces = F.slice(pieces, skip + 1, n)
    elif skip:
        pieces = F.slice(pieces, skip + 1, F.size(pieces))
    return F.transform(pieces, lambda s: F.regexp_replace(s, r"\r\z", ""))


def _counter(d: str):
    """How often ``d`` occurs in a line."""
    return lambda s: F.length(s) - F.length(F.replace(s, F.lit(d), F.lit("")))


def _quote_for(lines: Column, delim: Column) -> Column:
    """"'" when some field (split at ``delim``) is wrapped in "'" and none in '"'."""
    def wrapped(q):
        return F.exists(lines, lambda s: F.exists(
            F.split(s, F.concat(F.lit(r"\Q"), delim, F.lit(r"\E"))),
            lambda f: (F.length(f) >= 2) & f.startswith(q) & f.endswith(q)))

    return F.when(wrapped("'") & ~wrapped('"'), F.lit("'")).otherwise(F.lit('"'))


def dialect_scan(lines: Column, max_skip: int = 0, window: int = 5,
                 delimiters=DELIMITERS) -> tuple[Column, Column, Column]:
    """(preamble lines, delimiter, quote) from the head lines of a file.

    For k = 0 .. max_skip the ``window`` lines after k lines are examined: a
    delimiter is consistent there when every line holds the same count of it
    outside '"' quotes and that count is above 0 (with at least two lines
    when looking past a preamble); the highest consistent count wins, earlier
    candidates on ties.  The preamble is the smallest k with a consistent
    delimiter (0 when none); the fallback delimiter is ','.

    Candidates are compared as structs with ``array_max`` rather than
    chained conditionals, so the expression stays linear in the number of
    candidates and windows.
    """
    need = 2 if max_skip else 1
    bare = F.transform(lines, lambda s: F.regexp_replace(s, '"[^"]*"', ""))
    counts = [F.transform(bare, _counter(d)) for d in delimiters]
    per_k = []
    for k in range(max_skip + 1):
        cands = []
        for i, d in enumerate(delimiters):
            w = F.slice(counts[i], k + 1, window)
            first = F.try_element_at(w, F.lit(1))
            ok = (F.size(w) >= need) & (first > 0) & (F.size(F.array_distinct(w)) == 1)
            cands.append(F.when(ok, F.struct(first.alias("n"), F.lit(-i).alias("rank"), F.lit(d).alias("d"),
                                             F.lit(k).alias("k"))))
        per_k.append(F.array_max(F.array_compact(F.array(*cands))))
    chosen = F.try_element_at(F.array_compact(F.array(*per_k)), F.lit(1))
    skip = F.coalesce(chosen["k"], F.lit(0))
    delim = F.coalesce(chosen["d"], F.lit(","))
    return skip, delim, _quote_for(lines, delim)


def with_layout(texts: DataFrame, delimiters=DELIMITERS) -> DataFrame:
    """Adds ``delimiter``, ``quote`` and ``skip_lines`` (preamble lines) for
    each ``text``, which may carry a report preamble of any length and quoted
    line breaks; null where the text is null.

    Per candidate delimiter, the modal count outside quotes over the text's
    lines (ties to the larger count) and how many lines share it; the
    delimiter whose mode is shared by most lines wins (then the larger mode,
    then the earlier candidate).  The header is the first line holding the
    modal count; lines before it are the preamble.  A quoted field broken
    over lines disturbs a few counts but not the mode.

    Each step has its own column, so no line is examined twice.
    """
    def candidate(i: int, d: str) -> Column:
        counts = F.col(f"__counts{i}")
        top = F.array_max(F.transform(F.array_distinct(counts), lambda v: F.struct(
            F.size(F.filter(counts, lambda x: x == v)).alias("freq"), v.alias("mode"))))
        return F.when(top["mode"] > 0, F.struct(
            top["freq"].alias("freq"), top["mode"].alias("mode"), F.lit(-i).alias("rank"), F.lit(d).alias("d"),
            (F.array_position(counts, top["mode"]) - 1).cast("int").alias("skip")))

    tops = [candidate(i, d) for i, d in enumerate(delimiters)]
    lines = texts.withColumn("__lines", head_lines(F.col("text"), 0))
    bare = lines.withColumn("__bare", F.transform("__lines", lambda s: F.regexp_replace(s, '"[^"]*"', "")))
    counted = bare.withColumns({f"__counts{i}": F.transform("__bare", _counter(d)) for i, d in enumerate(delimiters)})
    best = counted.withColumn("__best", F.array_max(F.array_compact(F.array(*tops))))
    known = F.col("text").isNotNull()
    found = best.withColumns({
        "delimiter": F.when(known, F.coalesce(F.col("__best.d"), F.lit(","))),
        "skip_lines": F.when(known, F.coalesce(F.col("__best.skip"), F.lit(0)))})
    return found.withColumn("quote", F.when(known, _quote_for(F.col("__lines"), F.col("delimiter")))) \
        .drop("__lines", "__bare", "__best", *[f"__counts{i}" for i in range(len(delimiters))])


def dialect_of(lines: Column, delimiters=DELIMITERS) -> tuple[Column, Column]:
    """(delimiter, quote) from a few lines; see :func:`dialect_scan`."""
    _, delim, quote = dialect_scan(lines, 0, 5, delimiters)
    return delim, quote


def detect_dialects(files: DataFrame, skip_lines: int = 0, overrides: dict | None = None,
                    sample_lines: int = 5) -> DataFrame:
    """Delimiter and quote per text file from the first lines after the
    preamble; overrides win field by field."""
    enc, _ = encoding_of(F.col("content"))
    text = decode_text(F.col("content"), enc)
    t = files.where(extension("file_path") != "xlsx").select(
        "file_path", head_lines(text, sample_lines, skip_lines).alias("lines"))
    lines = F.col("lines")
    delim, quote = dialect_of(lines)
    overrides = overrides or {}
    if overrides.get("delimiter"):
        delim = F.lit(overrides["delimiter"])
    if overrides.get("quote"):
        quote = F.lit(overrides["quote"])
    return t.select("file_path", delim.alias("delimiter"), quote.alias("quote"))


# ------------------------------------------------------------------ headers
def csv_headers(files: DataFrame) -> DataFrame:
    """Header names of comma-separated text files.

    Takes files whose extension is 'csv', whose content is valid UTF-8
    (a BOM removed) and whose first line holds a comma; the header is that
    line split at commas outside '"' quotes.  Output: ``file_path, names``.
    """
    valid = _utf8_ok(F.col("content"))
    line = F.substring_index(F.col("content").cast("string"), "\n", 1)
    first = F.regexp_replace(line, r"^\x{FEFF}|\r\z", "")
    picked = files.where((extension("file_path") == "csv") & valid).select("file_path", first.alias("__line"))
    return picked.where(F.col("__line").contains(",")).select(
        "file_path", split_header_col(F.col("__line")).alias("names"))


def header_fields(headers: DataFrame, name_rule) -> DataFrame:
    """One row per header field: ``file_path, position, source_name, name``."""
    out = headers.select("file_path", F.posexplode("names").alias("p", "source_name"))
    return out.select("file_path", (F.col("p") + 1).cast("int").alias("position"), "source_name",
                      name_rule(F.col("source_name")).alias("name"))


# ------------------------------------------------------------------ readers
def reader_of(ext: Column) -> Column:
    """The reader of a lower-cased extension, null for unknown kinds."""
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in READERS.items() for x in pair]), ext)


def reader_for(files: DataFrame) -> DataFrame:
    """The reader each file gets by its lower-cased extension; unknown kinds
    are errors."""
    ext = extension("file_path")
    reader = reader_of(ext)
    return files.select(
        "file_path", ext.alias("extension"), reader.alias("reader"),
        F.when(reader.isNull(), "error").otherwise("ok").alias("status"),
        F.when(reader.isNull(), F.concat(F.lit("unsupported file type: "), ext)).alias("error"),
    )


# What parsing adds to a file's own columns.
RECORD_FIELDS = [StructField("record_no", LongType()), StructField("names", ArrayType(StringType())),
                 StructField("values", ArrayType(StringType())), StructField("error", StringType())]
# Records and characters held before a task hands them on.
CHUNK_RECORDS = 2_000
CHUNK_CHARS = 8_000_000


def _text_lines(file):
    """The lines of a file after its preamble.  A file that comes as bytes is
    decoded from its ``charset`` piece by piece, as its lines are asked for."""
    import io

    if file["text"] is not None:
        source = io.StringIO(file["text"], newline="\n")
    else:
        source = io.TextIOWrapper(io.BytesIO(file["content"] or b""), encoding=file["charset"], errors="replace",
                                  newline="\n")
    for _ in range(file["skip_lines"] or 0):
        next(source, None)
    for line in source:
        # A line may also end in a lone CR.
        yield from io.StringIO(line, newline="")


def _text_records(file):
    """The header of one text file as (names, None), then (names, values) of
    each record."""
    import csv

    csv.field_size_limit(2**31 - 1)
    names = None
    for rec in csv.reader(_text_lines(file), delimiter=file["delimiter"], quotechar=file["quote"]):
        if not rec:
            continue
        if names is None:
            names = rec
            yield names, None
        else:
            yield names, [v or None for v in rec[:len(names)]] + [None] * (len(names) - len(rec))


def _sheet_table(file, sheets):
    """The same of a workbook's first known table."""
    import io
    import zipfile

    book = zipfile.ZipFile(io.BytesIO(file["content"]))
    for sheet, cell in sheets:
        part = _sheet_part(book, sheet)
        if part is not None:
            yield from sheet_records(sheet_rows(book, part), cell)
            return
    raise ValueError("the workbook has none of the expected sheets")


def parse_files(files: DataFrame, carry: list[str], sheets: list[tuple[str, str]] = ()) -> DataFrame:
    """Every record of every file, whatever the files' kinds, in one pass.

    Input columns: ``reader`` ('excel' reads ``content`` as a workbook, others
    ``text`` with ``delimiter``, ``quote`` and ``skip_lines``), ``error`` (a
    file already known to be unreadable) and the columns to ``carry``.  With a
    column ``charset`` (a Python codec), files without ``text`` are decoded
    from ``content``.
    Output: the carried columns, ``record_no, names, values, error``.  A file
    without records gives one row with a null ``record_no`` and its header, if
    any; one that can't be read to its end gives a row with the reason in
    ``error``.
    """
    ship_package()
    inputs = ["reader", "content", "text", "delimiter", "quote", "skip_lines", "error", "charset"]
    if "charset" not in files.columns:
        files = files.withColumn("charset", F.lit("utf-8"))
    prefixed = files.select(*[F.col(c).alias(f"in_{c}") for c in inputs], *carry)
    schema = StructType([files.schema[c] for c in carry] + RECORD_FIELDS)

    def records(row):
        file = {c: row[f"in_{c}"] for c in inputs}
        number, header = 0, None
        error = file["error"]
        if error is None:
            try:
                found = _sheet_table(file, sheets) if file["reader"] == "excel" else _text_records(file)
                for header, values in found:
                    if values is not None:
                        number += 1
                        yield number, header, values, None
            except Exception as exc:
                # Damaged files fail in many ways; each is reported on its own row.
                error = f"unreadable file: {type(exc).__name__}: {exc}"
        if error is not None or number == 0:
            yield None, header, None, error

    def run(batches):
        import pyarrow as pa

        strings = pa.list_(pa.string())
        for batch in batches:
            kept = [batch.schema.field(c) for c in carry]
            out = pa.schema([*kept, pa.field("record_no", pa.int64()), pa.field("names", strings),
                             pa.field("values", strings), pa.field("error", pa.string())])
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                own = {c: row[c] for c in carry}

                def piece():
                    # A file's records share their header, which is converted once.
                    columns = [pa.array([own[c]] * len(numbers), out.field(c).type) for c in carry]
                    return pa.RecordBatch.from_arrays([
                        *columns, pa.array(numbers, pa.int64()), pa.array(headers, strings).take(pa.array(header_of, pa.int32())),
                        pa.array(found, strings), pa.array(errors, pa.string())], schema=out)

                numbers, headers, header_of, found, errors, chars = [], [], [], [], [], 0
                for number, names, values, error in records(row):
                    if not headers or names is not headers[-1]:
                        headers.append(names)
                    numbers.append(number)
                    header_of.append(len(headers) - 1)
                    found.append(values)
                    errors.append(error)
                    chars += sum(map(len, filter(None, values or ())))
                    if len(numbers) >= CHUNK_RECORDS or chars >= CHUNK_CHARS:
                        yield piece()
                        numbers, headers, header_of, found, errors, chars = [], [], [], [], [], 0
                if numbers:
                    yield piece()

    return prefixed.mapInArrow(run, schema)


def parse_delimited(texts: DataFrame) -> DataFrame:
    """Parse decoded files into records with their own headers.

    Input columns: ``file_path, text, delimiter, quote, skip_lines``.  The
    first ``skip_lines`` physical lines are dropped, the next line is the
    header; quoted fields may span lines; a doubled quote stands for one
    quote.  Empty lines are skipped, empty fields are null, missing trailing
    fields are null and fields beyond the header are dropped.  Output:
    ``file_path, record_no, names, values``; files without records give none.
    """
    files = texts.withColumns({"reader": F.lit("csv"), "content": F.lit(None).cast("binary"),
                               "error": F.lit(None).cast("string")})
    return parse_files(files, ["file_path"]).where("record_no is not null").drop("error")


def as_field_map(records: DataFrame) -> DataFrame:
    """``names``/``values`` arrays -> one ``fields`` map; a repeated header
    name keeps its first value."""
    idx = F.sequence(F.lit(1), F.size("names"))
    firsts = F.filter(idx, lambda i: F.array_position(F.col("names"), F.try_element_at(F.col("names"), i)) == i)
    keys = F.transform(firsts, lambda i: F.try_element_at(F.col("names"), i))
    vals = F.transform(firsts, lambda i: F.try_element_at(F.col("values"), i))
    keep = [c for c in records.columns if c not in ("names", "values")]
    return records.select(*keep, F.when(F.col("values").isNotNull(), F.map_from_arrays(keys, vals)).alias("fields"))


def header_names(records: DataFrame) -> list[str]:
    """All header names of parsed files, each once whatever its letter case;
    those of the layout with most records come first (one row per layout is
    collected)."""
    layouts = records.where("names is not null").groupBy("names").count().collect()
    found: dict[str, str] = {}
    for layout in sorted(layouts, key=lambda r: (-r["count"], r["names"])):
        for name in layout["names"]:
            found.setdefault(name.lower(), name)
    return list(found.values())


def as_columns(records: DataFrame, names: list[str] | None = None) -> DataFrame:
    """``names``/``values`` arrays -> ordinary columns, after the records' other
    columns; each value under its own header's name, ignoring letter case.  A
    repeated header name keeps its first value."""
    keep = [c for c in records.columns if c not in ("names", "values")]
    names = names if names is not None else header_names(records)
    # Names are looked up once per layout, not once per record.
    wanted = F.array(*[F.lit(name.lower()) for name in names]).cast("array<string>")
    lower = records.where("names is not null").select("names").distinct().withColumn("__lower", F.transform("names", F.lower))
    places = lower.select("names", F.transform(wanted, lambda name: (F.array_position("__lower", name) - 1).cast("int")).alias("__places"))
    placed = records.join(F.broadcast(places), "names", "left")
    return placed.select(*map(q, keep), *[F.get("values", F.get("__places", F.lit(i))).alias(name) for i, name in enumerate(names)])


def infer_field_types(records: DataFrame) -> DataFrame:
    """Per file and header name, the narrowest type that fits every non-empty
    value: int, bigint, double, date, timestamp, boolean, else string.
    Output: ``file_path, types`` (a map)."""
    cells = records.select("file_path", F.explode("fields").alias("k", "v"))
    v = F.col("v")
    nonempty = v.isNotNull() & (v != "")
    integer = v.rlike(r"^[+-]?[0-9]+$")
    checks = {
        "int": integer & v.try_cast("int").isNotNull(),
        "bigint": integer & v.try_cast("bigint").isNotNull(),
        "double": v.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"),
        "date": v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_timestamp(v, F.lit("yyyy-MM-dd")).isNotNull(),
        "timestamp": v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
        & F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull(),
        "boolean": F.lower(v).isin("true", "false"),
    }
    agg = [F.count_if(nonempty).alias("__n")]
    agg += [F.bool_and(F.when(nonempty, c)).alias(f"__{t}") for t, c in checks.items()]
    g = cells.groupBy("file_path", "k").agg(*agg)
    t = F.lit("string")
    for name in reversed(list(checks)):
        t = F.when((F.col("__n") > 0) & F.coalesce(F.col(f"__{name}"), F.lit(False)), F.lit(name)).otherwise(t)
    per = g.select("file_path", "k", t.alias("t"))
    return per.groupBy("file_path").agg(F.map_from_entries(F.collect_list(F.struct("k", "t"))).alias("types"))


# ------------------------------------------------------------------ workbooks
def _cell_ref(ref: str) -> tuple[int, int]:
    letters = "".join(ch for ch in ref if ch.isalpha()).upper()
    digits = "".join(ch for ch in ref if ch.isdigit())
    col = 0
    for ch in letters:
        col = col * 26 + (ord(ch) - 64)
    return int(digits), col


def _number_text(v: str) -> str:
    try:
        f = float(v)
    except ValueError:
        return v
    return repr(f)


def _tag(element) -> str:
    """An XML name without its namespace."""
    return element.tag.rsplit("}", 1)[-1]


def _sheet_part(book, sheet: str) -> str | None:
    """Where a workbook keeps the sheet of this name, or None."""
    import posixpath
    import xml.etree.ElementTree as ET

    ids = {s.get("name"): next(v for k, v in s.items() if k.endswith("}id"))
           for s in ET.fromstring(book.read("xl/workbook.xml")).iter() if _tag(s) == "sheet"}
    for rel in ET.fromstring(book.read("xl/_rels/workbook.xml.rels")):
        if sheet in ids and rel.get("Id") == ids[sheet]:
            return posixpath.normpath(posixpath.join("/xl", rel.get("Target"))).lstrip("/")
    return None


def sheet_rows(book, part: str):
    """(row number, {column number: text}) of each row of a worksheet, read as
    a stream.  Rows and cells without a reference follow the one before.
    Shared and inline strings and numbers are read; numbers become their
    shortest round-trip decimal text."""
    import xml.etree.ElementTree as ET

    shared = []
    if "xl/sharedStrings.xml" in book.namelist():
        for _, item in ET.iterparse(book.open("xl/sharedStrings.xml")):
            if _tag(item) == "si":
                shared.append("".join(t.text or "" for t in item.iter() if _tag(t) == "t"))
                item.clear()

    def text_of(cell):
        kind = cell.get("t")
        if kind == "inlineStr":
            if len(cell) == 1 and len(cell[0]) == 1 and cell[0][0].tag.endswith("}t"):
                return cell[0][0].text or ""
            return "".join(x.text or "" for x in cell.iter() if _tag(x) == "t")
        v = next((x.text for x in cell if _tag(x) == "v"), None)
        if v is None:
            return None
        if kind == "s":
            return shared[int(v)]
        if kind == "b":
            return "TRUE" if v.strip() == "1" else "FALSE"
        return v if kind in ("str", "e", "d") else _number_text(v)

    number, known = 0, {}
    for _, row in ET.iterparse(book.open(part)):
        if not row.tag.endswith("row") or _tag(row) != "row":
            continue
        number = int(row.get("r") or number + 1)
        cells, column = {}, 0
        for cell in row:
            ref = cell.get("r")
            if ref:
                letters = ref.rstrip("0123456789")
                if letters not in known:
                    known[letters] = _cell_ref(ref)[1]
                column = known[letters]
            else:
                column += 1
            text = text_of(cell)
            if text is not None:
                cells[column] = text
        yield number, cells
        row.clear()


def sheet_records(rows, top_left: str):
    """The header of the table that starts at ``top_left`` as (names, None),
    then (names, values) of each record."""
    first_row, first = _cell_ref(top_left)
    names = []
    for number, cells in rows:
        if number == first_row:
            while cells.get(first + len(names)):
                names.append(cells[first + len(names)])
            yield names, None
        elif number > first_row:
            values = [cells.get(first + i) for i in range(len(names))]
            if any(v is not None for v in values):
                yield names, values


def read_workbooks(files: DataFrame, sheets: list[tuple[str, str]]) -> DataFrame:
    """The table at the first (sheet, top-left cell) present in each workbook,
    as :func:`parse_files` returns it.

    The first row is the header (cells left to right from the top-left
    cell); each later row with a cell under the header is a record.
    """
    none = F.lit(None).cast("string")
    books = files.select("file_path", "content", F.lit("excel").alias("reader"), none.alias("text"),
                         none.alias("delimiter"), none.alias("quote"), F.lit(0).alias("skip_lines"),
                         none.alias("error"))
    return parse_files(books, ["file_path"], sheets)


def read_excel(files: DataFrame, sheets: list[tuple[str, str]]) -> DataFrame:
    """The records of every workbook (see :func:`read_workbooks`): ``file_path,
    record_no, names, values``.  Workbooks that can't be read give none."""
    return read_workbooks(files, sheets).where("record_no is not null").drop("error")
