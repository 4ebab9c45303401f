"""Row hashes and checksums."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of ``columns``, including null flags because Spark's hash skips nulls."""
    return F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))


def row_checksum(columns: Sequence[str]) -> Column:
    """Aggregate rows into an order-independent checksum."""
    # Use a sum because duplicate rows would cancel out under XOR. Cast to decimal to avoid overflow.
    return F.sum(row_hash(columns).cast("decimal(28, 0)"))
