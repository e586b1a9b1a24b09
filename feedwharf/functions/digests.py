"""Row hashes and checksums for comparing datasets without joining them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from feedwharf.functions.text import quoted


def row_hash(columns: Sequence[str], seed: int) -> str:
    """Return a SQL expression for a 64-bit hash of the given columns."""
    # Spark's hash functions skip nulls, so null flags are needed to tell (x, null) from (null, x).
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in map(quoted, columns))
    return f"xxhash64({seed}, {hash_args})"


def digest(columns: Sequence[str]) -> Column:
    """Return an order-independent aggregate checksum of a group's rows, including duplicates.

    It sums two 64-bit hashes per row, so the risk of accidental collisions is negligible. It does
    not protect against deliberately crafted collisions.
    """
    hash_exprs = [row_hash(columns, seed) for seed in (1, 2)]
    # Sum in 16-bit chunks to avoid overflow for up to 2**47 rows.
    chunks = [
        f"shiftright({expr}, {shift}) & 65535"
        for expr in hash_exprs
        for shift in range(0, 64, 16)
    ]
    return struct(*(F.expr(f"sum({chunk})") for chunk in chunks))
