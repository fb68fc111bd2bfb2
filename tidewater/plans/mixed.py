"""Loading a landing zone of mixed raw files into one traceable table.

Every file gets a reader by its extension.  Text files get an encoding, a
dialect and a preamble length detected from their whole text (the header is
the first line holding the modal delimiter count); workbooks are read from
their first known sheet.  Detection and parsing happen beside the file's
bytes in a single pass, so the bytes are never joined or shuffled.  Files
that cannot be read (unknown kinds, empty files, damaged workbooks) are kept
as quarantine rows with the reason, so every landed file is accounted for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import raw as R
from ..tables import table
from ..util import base_name, extension

WORKBOOK_TABLES = [("Invoices", "B5"), ("Sheet1", "A1")]

LINEAGE = ["file_path", "reader", "encoding", "delimiter", "quote", "skip_lines"]
OUTPUT_COLUMNS = ["file_path", "_src_file", "reader", "encoding", "delimiter", "quote", "skip_lines", "status",
                  "error", "record_no", "fields"]


def describe_files(files: DataFrame) -> DataFrame:
    """Each file's bytes with its reader, decoded text, encoding, delimiter,
    quote, preamble lines (null, and 0 lines, for workbooks) and, when it
    can't be read, the ``error``."""
    reader = R.reader_of(extension("file_path"))
    error = (F.when(reader.isNull(), F.concat(F.lit("unsupported file type: "), extension("file_path")))
             .when(F.coalesce(F.length("content"), F.lit(0)) == 0, F.lit("empty file")))
    encoding, _ = R.encoding_of(F.col("content"), None)
    kinds = files.select("file_path", "content", reader.alias("reader"), error.alias("error"),
                         F.when(~reader.eqNullSafe("excel"), encoding).alias("encoding"))
    texts = kinds.withColumn("text", F.when(F.col("encoding").isNotNull(),
                                            R.decode_text(F.col("content"), F.col("encoding"))))
    return R.with_layout(texts).withColumns({
        "content": F.when(F.col("text").isNull(), F.col("content")),
        "skip_lines": F.coalesce("skip_lines", F.lit(0))})


def load_mixed(files: DataFrame) -> DataFrame:
    """One table of records from every readable file, plus one quarantine
    row per file that cannot be read (after any records read before the
    fault) and one ``no_records`` row per readable file that holds none,
    with reader, encoding and dialect as lineage."""
    records = R.parse_files(describe_files(files), LINEAGE, WORKBOOK_TABLES)
    status = (F.when(F.col("error").isNotNull(), "quarantined")
              .when(F.col("record_no").isNull(), "no_records").otherwise("loaded"))
    return (R.as_field_map(records).withColumn("status", status)
            .withColumn("_src_file", base_name("file_path")).select(*OUTPUT_COLUMNS))


def load_mixed_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed raw file of the landing zone, loaded or quarantined."""
    files = table(spark, folder, "landed_files").select("file_path", "modified_at", "content")
    return load_mixed(files)
