"""Reproducible uniform numbers derived from a seed and a row key.

``F.rand`` depends on partitioning and task order, so a sample drawn with it
cannot be replayed or checked elsewhere.  Here the uniform of a row is a pure
function of the seed and its key: the first 8 hex digits of the MD5 digest of
the UTF-8 text ``'<seed>:<k1>:<k2>...'`` read as an unsigned integer over 2^32.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def hash_uniform(seed: int, *keys: Column) -> Column:
    """Uniform in [0, 1) from the seed and the key columns, partition-independent."""
    text = F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys])
    prefix = F.substring(F.md5(text), 1, 8)
    return F.conv(prefix, 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def hash_bucket(buckets: int, *keys: Column) -> Column:
    """A bucket in [0, buckets) from a 64-bit hash of the keys (salting, spreading)."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
