"""Registry type names and typed parsing of text fields.

The schema registry spells types the way the Python API prints them
(``LongType()``, ``DecimalType(18,2)``).  They map to Spark SQL short type
names; unknown spellings fall back to ``string``.  Text fields are then
converted with ``try_`` expressions, so a field that does not parse becomes
null and its row stays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from ..util import as_col

# Registry spelling -> Spark SQL short type name.
REGISTRY_TYPES = {
    "LongType()": "bigint",
    "IntegerType()": "int",
    "DoubleType()": "double",
    "FloatType()": "float",
    "BooleanType()": "boolean",
    "TimestampType()": "timestamp",
    "DateType()": "date",
    "StringType()": "string",
}
_DECIMAL = r"^DecimalType\(\s*([0-9]+)\s*,\s*([0-9]+)\s*\)$"

# Text formats used when reading typed fields.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"


def registry_type(spelling: str | None) -> str:
    import re

    if spelling is None:
        return "string"
    s = spelling.strip()
    if s in REGISTRY_TYPES:
        return REGISTRY_TYPES[s]
    m = re.match(_DECIMAL, s)
    if m:
        return f"decimal({int(m.group(1))},{int(m.group(2))})"
    return "string"


def registry_type_col(col) -> Column:
    """Column form of :func:`registry_type`."""
    c = F.trim(as_col(col))
    expr = F.when(c.rlike(_DECIMAL), F.concat(
        F.lit("decimal("),
        F.regexp_extract(c, _DECIMAL, 1).try_cast("int").cast("string"),
        F.lit(","),
        F.regexp_extract(c, _DECIMAL, 2).try_cast("int").cast("string"),
        F.lit(")"),
    ))
    for spelling, name in REGISTRY_TYPES.items():
        expr = expr.when(c == spelling, F.lit(name))
    return expr.otherwise(F.lit("string"))


def parse_typed(col, type_name: str, timestamp_format: str = TIMESTAMP_FORMAT,
                date_format: str = DATE_FORMAT) -> Column:
    """Convert a text field to ``type_name``; text that does not parse -> null."""
    c = as_col(col)
    t = type_name.lower()
    if t == "string":
        return c
    if t == "timestamp":
        return F.try_to_timestamp(c, F.lit(timestamp_format)).cast("timestamp")
    if t == "timestamp_ntz":
        return F.try_to_timestamp(c, F.lit(timestamp_format)).cast("timestamp_ntz")
    if t == "date":
        return F.try_to_date(c, date_format) if hasattr(F, "try_to_date") else F.to_date(
            F.try_to_timestamp(c, F.lit(date_format)))
    if t == "boolean":
        lc = F.lower(c)
        return F.when(lc == "true", F.lit(True)).when(lc == "false", F.lit(False))
    return c.try_cast(t)


def struct_from_fields(fields: list[tuple[str, str, bool]]) -> StructType:
    """Build a StructType from (name, short type, nullable) triples."""
    return StructType([StructField(n, _parse_datatype_string(t), bool(nl)) for n, t, nl in fields])
