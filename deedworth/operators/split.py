"""Deterministic holdout splits.

A row is held out if the seeded hash of its key is at most a threshold. Split assignment is therefore a row-level
expression: it needs no shuffle and is independent of storage order and cluster size.
"""

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, xxhash64

HOLDOUT_FRACTION = Fraction(1, 5)
HOLDOUT_SEED = 42

_HASH_BITS = 64
_BITS_PER_PASS = 13


def stable_holdout(
    key: str, share: Fraction = HOLDOUT_FRACTION, seed: int = HOLDOUT_SEED
) -> Column:
    """Return a predicate matching about ``share`` of the rows. Assignment depends only on the key, so it is stable."""
    return _hash_key(key, seed) < math.floor(share * (2**_HASH_BITS - 1)) - 2 ** (
        _HASH_BITS - 1
    )


def exact_holdout(
    df: DataFrame,
    key: str,
    share: Fraction = HOLDOUT_FRACTION,
    seed: int = HOLDOUT_SEED,
) -> Column:
    """Return a predicate matching exactly ``share`` of the rows of ``df``, rounded up.

    ``key`` must be a unique integer. The threshold is found by radix selection, without sorting: each pass counts the
    hashes by their next 13 bits and narrows the search to the bucket containing the last held-out row. Two passes are
    enough for millions of rows, and four for trillions.
    """
    candidates_df = df.select(_hash_key(key, seed).alias("hash"))
    remaining_rows, shift = None, _HASH_BITS
    while True:
        shift = max(shift - _BITS_PER_PASS, 0)
        prefix = shiftright("hash", shift)
        histogram = (
            candidates_df.groupBy(prefix.alias("prefix"))
            .count()
            .toArrow()
            .sort_by("prefix")
        )
        counts = histogram["count"].to_numpy()
        if remaining_rows is None:
            remaining_rows = math.ceil(share * int(counts.sum()))
        if remaining_rows == 0:
            return lit(False)
        bucket_index = int(np.searchsorted(counts.cumsum(), remaining_rows))
        bucket_prefix = histogram["prefix"][bucket_index].as_py()
        remaining_rows -= int(counts[:bucket_index].sum())
        if remaining_rows == counts[bucket_index]:
            return _hash_key(key, seed) <= ((bucket_prefix + 1) << shift) - 1
        if shift == 0:
            raise ValueError(f"An exact split needs unique values in {key}")
        candidates_df = candidates_df.where(prefix == bucket_prefix)


def _hash_key(key: str, seed: int) -> Column:
    """Return a seeded hash of the key. On a single 64-bit integer, xxHash is a permutation and has no collisions."""
    return xxhash64(lit(seed), col(key).cast("bigint"))
