"""Row fingerprints for exact-copy detection without moving whole rows.

A fingerprint is 128 bits: two 64-bit xxHash values of the columns and their
null flags under different salts. Null flags are hashed too, because Spark's
column hashes skip nulls, so ``('x', null)`` and ``(null, 'x')`` would
otherwise agree. Both halves are code-generated JVM expressions. With 10^12
rows the chance of any two different rows sharing a fingerprint is below
10^-14.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_fingerprint(columns: Sequence[str | Column]) -> Column:
    parts = []
    for c in columns:
        value = F.col(c) if isinstance(c, str) else c
        parts += [value, F.isnull(value)]
    return F.struct(F.xxhash64(F.lit("beatwise-a"), *parts).alias("h1"),
                    F.xxhash64(F.lit("beatwise-b"), *parts).alias("h2"))
