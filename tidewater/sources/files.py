"""Reading landed delimited files with Spark's file sources.

Paths handed to readers are relative to a landing root; every row keeps the
relative path of the file it came from (``file_path``), decoded from the
percent-encoded URI that Spark's file sources report.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.types import DATE_FORMAT, TIMESTAMP_FORMAT, parse_typed
from ..operators.cleanse import decode_path
from ..util import base_name, extension, q

_GLOB_CHARS = "*?[]{}\\"


def qualified_root(root: str) -> str:
    root = root.rstrip("/")
    if "://" in root or root.startswith("file:"):
        return root
    return "file:" + root


def relative_path(full: Column, root: str) -> Column:
    """The part of a decoded full path below ``root``."""
    prefix = qualified_root(root) + "/"
    alt = prefix.replace("file:/", "file:///", 1) if prefix.startswith("file:/") and not prefix.startswith("file:///") else prefix
    return (F.when(full.startswith(prefix), F.substring(full, len(prefix) + 1, 1 << 30))
            .when(full.startswith(alt), F.substring(full, len(alt) + 1, 1 << 30))
            .otherwise(full))


def source_path(root: str) -> tuple[Column, Column]:
    """(full decoded path, path relative to root) of the row's source file."""
    full = decode_path(F.col("_metadata.file_path"))
    return full, relative_path(full, root)


def escape_glob(path: str) -> str:
    return "".join("\\" + ch if ch in _GLOB_CHARS else ch for ch in path)


def absolute_paths(root: str, paths: list[str] | None) -> list[str] | str:
    root = root.rstrip("/")
    if paths is None:
        return root
    return [f"{root}/{escape_glob(p)}" for p in paths]


# Spark lists and opens every path it is given on its own, milliseconds each, so
# a longer list of files is read by the folders that hold them.
NAMED_FILES = 100


class FolderFiles(NamedTuple):
    """Files that are found by their folders: all below ``paths`` whose names match ``glob``, but for some."""

    paths: list[str]
    glob: str
    others: list[str]


def by_folder(spark: SparkSession, root: str, paths: list[str]) -> list[str] | FolderFiles:
    """How to read these files with little listing.  Only their names come to the
    driver.  Files that are few, or fewer than the others of their folders, stay a list."""
    if len(paths) <= NAMED_FILES:
        return paths
    folders: list[str] = []
    for folder in sorted({p.rpartition("/")[0] + "/" for p in paths}):
        if not folders or not folder.startswith(folders[-1]):
            folders.append(folder)
    endings = sorted({"." + p.rpartition("/")[2].rpartition(".")[2] for p in paths})
    glob = "*{" + ",".join(endings) + "}" if all(e[1:].isalnum() for e in endings) else "*"
    if folders[0] == "/" or len(folders) > NAMED_FILES:
        return paths
    listing = FolderFiles([f[:-1] for f in folders], glob, [])
    found = load_files(spark.read, "binaryFile", root, listing)
    uris = {r["path"]: r["uri"] for r in found.select(
        relative_path(F.col("path"), root).alias("path"), F.col("_metadata.file_path").alias("uri")).collect()}
    wanted = set(paths)
    others = [uri for path, uri in uris.items() if path not in wanted]
    # Empty and missing files aren't found in a folder; naming a missing one is an error.
    unseen = sorted(wanted - uris.keys())
    if len(others) + len(unseen) > len(wanted) // 2:
        return paths
    return FolderFiles(listing.paths + unseen, glob, others)


def load_files(reader, kind: str, root: str, files: list[str] | FolderFiles | None) -> DataFrame:
    """What a reader makes of files (or folders) below ``root``."""
    if not isinstance(files, FolderFiles):
        return reader.format(kind).load(absolute_paths(root, files))
    reader = reader.option("recursiveFileLookup", True).option("pathGlobFilter", files.glob)
    rows = reader.format(kind).load(absolute_paths(root, files.paths))
    return rows.where(~F.col("_metadata.file_path").isin(files.others)) if files.others else rows


def csv_reader(spark: SparkSession, sep: str = ",", quote: str = '"', escape: str | None = None,
               encoding: str = "UTF-8", multi_line: bool = True, header: bool = True):
    """A CSV reader that returns every field as text, exactly as written.

    ``escape=None`` means a doubled quote stands for one quote.  Multi-line
    mode lets quoted fields span lines; such files are read whole by one task
    each, so callers with one huge single-line file should pass
    ``multi_line=False`` to let Spark split it.
    """
    return (spark.read.option("header", header).option("sep", sep).option("quote", quote)
            .option("escape", escape if escape is not None else quote).option("encoding", encoding)
            .option("multiLine", multi_line).option("mode", "PERMISSIVE")
            .option("inferSchema", False).option("enforceSchema", True))


# Encodings that Spark decodes itself.
SPARK_CHARSETS = ("utf-8", "us-ascii", "ascii", "iso-8859-1", "utf-16", "utf-16be", "utf-16le", "utf-32")


def high_characters(encoding: str) -> tuple[str, str]:
    """What stands for the bytes 128 to 255 in ISO-8859-1 and in another
    single-byte encoding: text read as the first becomes the second by
    translating characters, without decoding a file anew."""
    plain = bytes(range(128)).decode(encoding, "replace")
    high = [bytes([b]).decode(encoding, "replace") for b in range(128, 256)]
    alone = all(bytes([b, 65]).decode(encoding, "replace") == c + "A" for b, c in enumerate(high, 128))
    if plain != bytes(range(128)).decode("ascii") or not alone:
        raise ValueError(f"{encoding!r} isn't an encoding of one byte a character that extends ASCII")
    return "".join(map(chr, range(128, 256))), "".join(high)


class HeaderGroup(NamedTuple):
    """Files (or folders) that share a header, and one file that has it, if known.

    Groups of one batch share ``paths``: the files of each are those that have its
    ``header`` (a hash) in the table ``heads``, with a row for each file's ``uri``.
    """

    paths: list[str] | FolderFiles | None
    example: str | None
    header: int | None = None
    heads: DataFrame | None = None


# Larger files are read line by line to find their headers.
WHOLE_BYTES = 8 << 20


def first_lines(spark: SparkSession, root: str, files: list[str] | FolderFiles | None) -> DataFrame:
    """Each file's first line that isn't blank, as bytes in a string: ``uri, value``.

    Small files are fetched whole, which costs less than going through their
    lines; the others (and compressed ones) are read as text.
    """
    uri = F.col("_metadata.file_path").alias("uri")
    whole = (F.col("_metadata.file_size") <= WHOLE_BYTES) & ~F.col("_metadata.file_name").rlike(r"(?i)\.(bz2|deflate|gz|lz4|snappy|xz|zst)$")
    text = F.col("content").cast("string")
    text = F.when(F.hex(F.substring("content", 1, 3)) == "EFBBBF", F.substring("content", 4, WHOLE_BYTES).cast("string")).otherwise(text)
    line = lambda c, n: F.substring_index(F.substring_index(c, "\n", n), "\r", n)
    small = load_files(spark.read, "binaryFile", root, files).where(whole).select(uri, text.alias("text")) \
        .withColumn("rest", F.ltrim("text", F.lit(" \r\n"))).where("rest != ''")
    # What stands before the line's first character: spaces after the last line end.
    indent = line(F.expr("left(text, length(text) - length(rest))"), -1)
    lines = load_files(spark.read, "text", root, files).where(~whole).where(
        (F.col("_metadata.file_block_start") == 0) & (F.trim("value") != ""))
    large = lines.select(uri, F.monotonically_increasing_id().alias("line_id"), "value").groupBy("uri").agg(F.min_by("value", "line_id").alias("value"))
    return small.select("uri", F.concat(indent, line("rest", 1)).alias("value")).unionAll(large)


def header_groups(spark: SparkSession, root: str, paths: list[str] | None = None,
                  quote: str = '"') -> list[HeaderGroup]:
    """The files to read, split by header line, most files first.

    A file's header is its first line that isn't blank.  When all files share
    one the files come back as one group; only one row for each layout reaches
    the driver.  A header whose quotes are still open at the line's end goes on
    over further lines, so such a file forms a group of its own.
    """
    files = by_folder(spark, root, paths) if paths else paths
    open_quote = (F.length("value") - F.length(F.replace(F.col("value"), F.lit(quote), F.lit("")))) % 2 == 1
    heads = first_lines(spark, root, files).select("uri", F.xxhash64("value", F.when(open_quote, F.col("uri"))).alias("header"))
    full = decode_path(F.col("uri"))
    example = F.nullif(relative_path(full, root), full).alias("example")
    layouts = heads.groupBy("header").agg(F.min("uri").alias("uri"), F.count(F.lit(1)).alias("files")).select("header", "files", example)
    found = sorted(layouts.collect(), key=lambda r: (-r["files"], r["example"] or ""))
    if len(found) < 2:
        return [HeaderGroup(files, found[0]["example"] if found else None)]
    return [HeaderGroup(files, r["example"], r["header"], heads) for r in found]


def read_headed(reader, root: str, group: HeaderGroup) -> tuple[DataFrame, DataFrame]:
    """The group's rows, and those of its example alone.  The columns are the
    example's, so Spark needn't go through all files to find a header."""
    if group.example is None:
        rows = load_files(reader, "csv", root, group.paths)
        return rows, rows
    example = reader.csv(absolute_paths(root, [group.example]))
    return load_files(reader.schema(example.schema), "csv", root, group.paths), example


def read_layouts(make_reader, root: str, groups: list[HeaderGroup], keep: list[Column]) -> tuple[DataFrame, list[str]]:
    """The rows of files of several headers, read in one scan, and their columns:
    the first group's, then what others add, whatever their letter case.  Fields
    are read by position and put under the names of their file's own header."""
    headers = [make_reader().csv(absolute_paths(root, [g.example])).columns for g in groups]
    names: dict[str, str] = {}
    for header in headers:
        for name in header:
            names.setdefault(name.lower(), name)
    places = []
    for group, header in zip(groups, headers):
        at = {name.lower(): i for i, name in enumerate(header)}
        places.append((group.header, [at.get(name, -1) for name in names]))
    heads = groups[0].heads
    layouts = heads.sparkSession.createDataFrame(places, "header bigint, places array<int>")
    files = heads.join(F.broadcast(layouts), "header").select(F.col("uri").alias("__uri"), F.col("places").alias("__places"))
    fields = [f"c{i}" for i in range(max(map(len, headers)))]
    rows = load_files(make_reader().schema(", ".join(f"{c} string" for c in fields)), "csv", root, groups[0].paths)
    placed = rows.select(*keep, F.col("_metadata.file_path").alias("__uri"), F.array(*fields).alias("__fields")).join(F.broadcast(files), "__uri")
    kept = [c for c in placed.columns if not c.startswith("__")]
    values = [F.get("__fields", F.get("__places", F.lit(i))).alias(name) for i, name in enumerate(names.values())]
    return placed.select(*map(q, kept), *values), list(names.values())


def read_csv(spark: SparkSession, root: str, paths: list[str] | None = None, encoding: str = "UTF-8",
             sep: str = ",", quote: str = '"', escape: str | None = None,
             multi_line: bool = True, keep_full_path: bool = False,
             groups: list[HeaderGroup] | None = None) -> DataFrame:
    """Read delimited files into strings, each file under its own header.

    Files of one header are read together; layouts are then united by column
    name, so added, missing and reordered columns keep their values and a
    column that a file lacks is null there.  Single-byte encodings that Spark
    doesn't know (windows-1252 and others) are read too.  ``groups`` are the files
    by header (see :func:`header_groups`), which are found if they aren't given.

    Output: ``file_path`` (relative to ``root``, not percent-encoded), the
    headers' columns, and with ``keep_full_path`` the lineage columns
    ``_src_file_path`` and ``_src_file``.
    """
    full, rel = source_path(root)
    lineage = [full.alias("_src_file_path"), base_name(full).alias("_src_file")] if keep_full_path else []
    known = encoding.lower() in SPARK_CHARSETS
    read_as = ("", "") if known else high_characters(encoding)

    def value(c):
        return (F.col(q(c)) if known else F.translate(F.col(q(c)), *read_as)).alias(c.translate(str.maketrans(*read_as)))

    def reader():
        return csv_reader(spark, sep, quote, escape, encoding if known else "ISO-8859-1", multi_line)

    groups = groups or header_groups(spark, root, paths, quote)
    if len(groups) == 1:
        df, _ = read_headed(reader(), root, groups[0])
        return df.select(rel.alias("file_path"), *map(value, df.columns), *lineage)
    df, names = read_layouts(reader, root, groups, [rel.alias("file_path"), *lineage])
    return df.select("file_path", *map(value, names), *[c for c in ("_src_file_path", "_src_file") if keep_full_path])


def read_tsv(spark: SparkSession, root: str, paths: list[str] | None = None, encoding: str = "UTF-8") -> DataFrame:
    """Tab-separated files (``.tsv`` and ``.txt``) with a header, as strings."""
    return read_csv(spark, root, paths, encoding, sep="\t")


def type_columns(df: DataFrame, schema: StructType, timestamp_format: str = TIMESTAMP_FORMAT,
                 date_format: str = DATE_FORMAT, keep: tuple[str, ...] = ("file_path",)) -> DataFrame:
    """Bind text columns to a schema by name; fields that do not parse are null.

    Schema fields absent from the input become typed nulls.  Binding by name
    (not position) keeps a file whose columns are reordered correct.
    """
    have = {c.lower(): c for c in df.columns}
    out = [F.col(q(k)) for k in keep if k in df.columns]
    for f in schema.fields:
        t = f.dataType.simpleString()
        src = have.get(f.name.lower())
        if src is None:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            out.append(parse_typed(F.col(q(src)), t, timestamp_format, date_format).cast(f.dataType).alias(f.name))
    return df.select(*out)


def read_typed_batch(spark: SparkSession, root: str, paths: list[str] | None, schema: StructType,
                     timestamp_format: str = TIMESTAMP_FORMAT, date_format: str = DATE_FORMAT,
                     keep_full_path: bool = False, multi_line: bool = True) -> DataFrame:
    """Many CSV files in one scan under a registry schema (strings untrimmed)."""
    raw = read_csv(spark, root, paths, keep_full_path=keep_full_path, multi_line=multi_line)
    keep = ("file_path", "_src_file_path", "_src_file") if keep_full_path else ("file_path",)
    return type_columns(raw, schema, timestamp_format, date_format, keep)


def list_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """One row per file below ``root``: ``file_path`` (relative), ``size``,
    ``modified_at``.  Listing is Spark's; file contents are never read.

    Spark's file sources skip zero-byte files; those are added from the
    scan's input-file list, with size 0, by asking the file system for their
    status (only those files, so the driver work stays small).
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    b = reader.load(root)
    listed = b.select(
        relative_path(F.col("path"), root).alias("file_path"),
        F.col("length").cast("bigint").alias("size"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )
    return listed.unionByName(_empty_files(spark, b, root))


def _empty_files(spark: SparkSession, scan: DataFrame, root: str) -> DataFrame:
    """Files in the scan's input list that the listing left out (zero-byte
    files): found with an anti-join, so only those few files get a status
    call from the driver."""
    uris = spark.createDataFrame([(p,) for p in scan.inputFiles()], "uri string")
    all_files = uris.select("uri", relative_path(decode_path(F.col("uri")), root).alias("file_path"))
    listed = scan.select(relative_path(F.col("path"), root).alias("file_path"))
    missing = [r["uri"] for r in all_files.join(listed, "file_path", "left_anti").collect()]
    sc = spark.sparkContext
    jvm = sc._jvm
    conf = sc._jsc.hadoopConfiguration()
    rows = []
    for p in missing:
        hp = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(p))
        st = hp.getFileSystem(conf).getFileStatus(hp)
        rows.append((p, int(st.getLen()), int(st.getModificationTime())))
    df = spark.createDataFrame(rows, "path string, size bigint, mtime_ms bigint")
    return df.select(
        relative_path(decode_path(F.col("path")), root).alias("file_path"),
        F.col("size"),
        F.timestamp_millis("mtime_ms").cast("timestamp_ntz").alias("modified_at"),
    )


def read_file_bytes(spark: SparkSession, root: str, glob: str | None = None, paths: list[str] | None = None) -> DataFrame:
    """Raw files as ``file_path, modified_at, content`` rows (binaryFile): all
    below ``root``, or the given relative paths."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    b = load_files(reader, "binaryFile", root, by_folder(spark, root, paths) if paths else paths)
    return b.select(relative_path(F.col("path"), root).alias("file_path"),
                    F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"), "content")


def file_manifest(listing: DataFrame, glob: str | None = None, prefix: str | None = None,
                  contains: str | None = None) -> DataFrame:
    """Name, extension and pattern flags for each listed file.

    ``glob`` matches the base name (case-sensitive; '*', '?' and '[...]'),
    ``prefix`` the path, ``contains`` a substring of the name.
    """
    name = base_name("file_path")
    out = listing.select(
        F.col("file_path").alias("path"), name.alias("name"), extension("file_path").alias("extension"),
        F.col("size").cast("bigint").alias("size"), F.col("modified_at").cast("timestamp_ntz").alias("modified_at"),
    )
    flags = {}
    if glob is not None:
        flags["glob_match"] = F.col("name").rlike(glob_to_regex(glob))
    if prefix is not None:
        flags["prefix_match"] = F.col("path").startswith(prefix)
    if contains is not None:
        flags["contains_match"] = F.col("name").contains(contains)
    return out.withColumns(flags) if flags else out


def glob_to_regex(glob: str) -> str:
    """A base-name glob ('*', '?', '[...]') as a Java-compatible regex."""
    import fnmatch

    return fnmatch.translate(glob)


def latest_file(listing: DataFrame, prefixes: list[str]) -> DataFrame:
    """The most recently modified file for each prefix (ties to the greater
    path); a prefix with no match gives no row."""
    candidates = F.array(*[F.lit(p) for p in prefixes]).cast("array<string>")
    matched = F.filter(candidates, lambda p: F.col("file_path").startswith(p))
    j = listing.select("file_path", "modified_at", F.explode(matched).alias("prefix"))
    best = j.groupBy("prefix").agg(F.max_by(F.struct("file_path", "modified_at"),
                                            F.struct("modified_at", "file_path")).alias("b"))
    return best.select("prefix", "b.file_path", "b.modified_at")


def file_layouts(spark: SparkSession, root: str, paths: list[str] | None = None, sep: str = ",",
                 quote: str = '"', encoding: str = "UTF-8", groups: list[HeaderGroup] | None = None) -> DataFrame:
    """Each file's own header and data-row count: ``file_path, names, rows``
    (empty header cells are dropped from names).  ``groups``: as in :func:`read_csv`.

    Files of one header are counted together, whatever their width; only the
    header itself, one record a layout, reaches the driver.
    """
    _, rel = source_path(root)
    groups = groups or header_groups(spark, root, paths, quote)
    reader = csv_reader(spark, sep, quote, None, encoding, header=False)

    def names_of(example):
        return F.array(*[F.lit(c) for c in example.first() or [] if c is not None]).cast("array<string>")

    if len(groups) == 1:
        raw, example = read_headed(reader, root, groups[0])
        counts = raw.groupBy(rel.alias("file_path")).agg((F.count(F.lit(1)) - 1).alias("rows"))
        return counts.select("file_path", names_of(example).alias("names"), "rows")
    names = [spark.range(1).select(F.lit(g.header).alias("header"), names_of(reader.csv(absolute_paths(root, [g.example]))).alias("names"))
             for g in groups]
    raw = load_files(csv_reader(spark, sep, quote, None, encoding, header=False).schema("c0 string"), "csv", root, groups[0].paths)
    counts = raw.groupBy(F.col("_metadata.file_path").alias("uri"), rel.alias("file_path")).agg((F.count(F.lit(1)) - 1).alias("rows"))
    return counts.join(groups[0].heads, "uri").join(F.broadcast(reduce(DataFrame.unionAll, names)), "header").select("file_path", "names", "rows")
