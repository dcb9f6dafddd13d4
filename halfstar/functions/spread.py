"""Salting helpers that split a skewed group of known size into buckets that each fit in a task.

Buckets are assigned by hashing each row's values, so they are deterministic across task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def salt_bucket_count(group_size: Column, bucket_size: int) -> Column:
    """Return the number of salt buckets needed for a group of ``group_size``."""
    return F.ceil(group_size / bucket_size)


def salt_bucket(n_buckets: Column, *cols: Column | str) -> Column:
    """Assign a row to a zero-based salt bucket by hashing ``cols``."""
    return F.pmod(F.xxhash64(*cols), n_buckets)


def explode_salt_buckets(n_buckets: Column) -> Column:
    """Emit one row per salt bucket, for the replicated side of a salted join."""
    return F.explode(F.sequence(F.lit(0), n_buckets - 1))
