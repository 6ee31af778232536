"""Repeatable draws. They depend on ids alone, never on partitioning, row order or retries."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    lit,
    md5,
    pmod,
    sequence,
    xxhash64,
)

SEED = 42


def digest(*keys: str, seed: int = SEED) -> Column:
    """Lower-case hex MD5 of `<seed>:<key>:<key>...`, which any other system can reproduce."""
    return md5(
        concat_ws(":", lit(str(seed)), *(col(key).cast("string") for key in keys))
    )


def in_hash_sample(hex_digest: Column, fraction: float) -> Column:
    """Whether a digest lies in the lowest `fraction` of all digests."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    return lit(True) if fraction == 1 else hex_digest < f"{int(fraction * 2**32):08x}"


def bucket(n_buckets: int | Column, *keys: Column | str) -> Column:
    """A number from 0 to `n_buckets - 1` that spreads keys evenly."""
    return pmod(xxhash64(*keys), lit(n_buckets)).cast("int")


def explode_buckets(n_buckets: int) -> Column:
    """Copy a row once for every number that `bucket` can give."""
    return explode(sequence(lit(0), lit(n_buckets - 1)))
