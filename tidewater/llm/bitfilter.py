"""A bitmap of fixed size that lets tasks drop most hashes no partner has.

It never drops a hash that is in it.  However many hashes it stands for, at most
BITS bits reach the driver and the tasks; the more there are, the more others
pass, and the join that follows decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
BLOCK = 1 << 15


def bitmap(hashes: DataFrame) -> np.ndarray:
    """The bitmap of the bigint column ``hash``."""
    slot = F.col("hash").bitwiseAND(BITS - 1) + 1
    blocks = (hashes.select(slot.alias("slot")).groupBy(F.expr("bitmap_bucket_number(slot)").alias("block"))
              .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bits")))
    bits = np.zeros(BITS // 8, dtype=np.uint8)
    for row in blocks.collect():
        at = (row.block - 1) * (BLOCK // 8)
        bits[at : at + BLOCK // 8] = np.frombuffer(row.bits, np.uint8)
    return bits


def passing(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes may be in the bitmap."""
    slot = (hashes & np.uint64(BITS - 1)).astype(np.int64)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def likely(rows: DataFrame, bits: np.ndarray) -> DataFrame:
    """The rows whose bigint column ``hash`` may be in the bitmap."""

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(passing(bits, batch.column("hash").to_numpy().view(np.uint64))))

    return rows.mapInArrow(run, rows.schema)
