"""A table of hash bits that lets a scan drop rows which cannot find a join partner.

The table has the same size for any number of hashes, so it can be sent to every
task. A full table only lets more rows through; a join decides afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_BITS = 26


def hash_bits(hashes: DataFrame) -> np.ndarray:
    """2**TABLE_BITS bits, one set for the leading bits of each value in the only column (long)."""
    place = F.shiftrightunsigned(hashes.columns[0], 64 - TABLE_BITS)
    bit = F.expr(f"shiftleft(1, cast(shiftrightunsigned({hashes.columns[0]}, {64 - TABLE_BITS}) & 7 as int))")
    filled = hashes.groupBy(F.shiftright(place, 3).alias("byte")).agg(F.bit_or(bit).alias("bits")).toPandas()
    table = np.zeros(1 << (TABLE_BITS - 3), dtype=np.uint8)
    table[filled["byte"].to_numpy(dtype=np.int64)] = filled["bits"].to_numpy(dtype=np.uint8)
    return table


def in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bits of 64-bit hashes are set."""
    place = hashes.view(np.uint64) >> np.uint64(64 - TABLE_BITS)
    return ((table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)


def likely_rows(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``df`` without nearly all rows whose ``column`` (long) is not in ``ids`` (one column), for an exact join after it."""
    table = df.sparkSession.sparkContext.broadcast(hash_bits(ids.select(F.xxhash64(ids.columns[0]).alias("hash"))))

    @F.pandas_udf("boolean")
    def wanted(hashes):
        import pandas as pd

        return pd.Series(in_table(table.value, hashes.to_numpy()))

    return df.where(F.col(column).isNotNull()).where(wanted(F.xxhash64(column)))
