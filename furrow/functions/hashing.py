"""Keyed hashing for pseudonyms and reproducible random draws.

``keyed_hash`` is a 60-bit non-negative integer taken from the SHA-256 of secret, domain and value. It is a pure
function of its inputs, so every executor, run and partitioning gives the same number, with no lookup table.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_hash(secret: str, domain: str, value: Column) -> Column:
    """First 15 hex digits (60 bits) of sha256(secret | domain | value) as a bigint; NULL for NULL input."""
    digest = F.sha2(F.concat_ws("\u001f", F.lit(secret), F.lit(domain), value), 256)
    return F.when(value.isNotNull(), F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint"))


def uniform01(seed: int, *cols: Column) -> Column:
    """A reproducible uniform number in [0, 1) from a seed and the given columns (no dependence on partitioning)."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))
