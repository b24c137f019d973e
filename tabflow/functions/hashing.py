"""Deterministic hash-based sampling and bucketing by key.

MD5 is available in every engine and language, so a row's split or fold can be reproduced anywhere.
Assignments depend only on the key and seed, not on other rows, partitioning or retries.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring

_HASH_RANGE = 2**32


def _digest(key: Column, seed: int) -> Column:
    return md5(concat(lit(f"{seed}:"), key.cast("string")))


def _hex_to_bigint(hex_digits: Column) -> Column:
    return conv(hex_digits, 16, 10).cast("bigint")


def is_held_out(key: Column, fraction: float, seed: int) -> Column:
    """Return true for about ``fraction`` of keys: those with the lowest ``seed:key`` digests."""
    threshold = min(math.ceil(fraction * _HASH_RANGE), _HASH_RANGE - 1)
    return _digest(key, seed) < f"{threshold:08x}"


def fold_number(key: Column, num_folds: int, seed: int) -> Column:
    """Assign a fold from 0 to ``num_folds - 1`` using the digest's first eight hex digits."""
    return (_hex_to_bigint(substring(_digest(key, seed), 1, 8)) % num_folds).cast("int")


def percent_bucket(key: Column, seed: int) -> Column:
    """Assign a bucket from 0 to 99, using the digest's suffix to stay independent of the split."""
    return (_hex_to_bigint(substring(_digest(key, seed), -8, 8)) % 100).cast("int")
