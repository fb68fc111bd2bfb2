"""Column functions and name rules, on small rows built here (odd rows
included)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from tidewater.functions.types import registry_type


def _one(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_registry_types():
    assert registry_type("LongType()") == "bigint"
    assert registry_type("DecimalType(18,2)") == "decimal(18,2)"
    assert registry_type("DecimalType( 10 , 0 )") == "decimal(10,0)"
    assert registry_type("MapType()") == "string"
    assert registry_type(None) == "string"
