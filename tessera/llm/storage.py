"""Intermediate tables in the shared folder, and bitmaps of fixed size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import work_folder

# 2^24 bits (2 MB) whatever the number of hashes: more hashes set more bits,
# which lets more false candidates through but never loses a true one.
BITMAP_BITS = 24


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    The copy survives lost executors, cuts the lineage, and has a known size,
    by which Spark decides whether a join may broadcast it.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bitmap(hashes: DataFrame, column: str | Column) -> np.ndarray:
    """Bits set at the top ``BITMAP_BITS`` bits of every 64-bit hash of ``column``.

    Merged on the executors; at most 2^18 words of 64 bits reach the driver.
    """
    slot = F.shiftrightunsigned(F.col(column) if isinstance(column, str) else column, 64 - BITMAP_BITS)
    words = (
        hashes.select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
        .toPandas()
    )
    out = np.zeros(1 << (BITMAP_BITS - 6), dtype=np.uint64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def in_bitmap(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit hash may be among those of the bitmap."""
    slot = hashes >> np.uint64(64 - BITMAP_BITS)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
