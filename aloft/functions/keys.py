"""Reproducible hash buckets for splitting rows by key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 11


def hash_bucket(salt: str, key: str | Column = "flight_id", seed: int = DEFAULT_SEED) -> Column:
    """Integer value of the first 8 hex digits of ``md5(salt || ':' || seed || ':' || key)``.

    The value depends only on the key, never on partitioning or row order, so a
    split built on it is the same in every run and every engine.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def is_train_side(key: str | Column = "flight_id", train_share: float = 0.6,
                  seed: int = DEFAULT_SEED) -> Column:
    """True for rows on the training side of a keyed split (share in 1/10000 steps)."""
    return (hash_bucket("split", key, seed) % 10000) < int(round(train_share * 10000))


def fold_of(key: str | Column = "flight_id", folds: int = 3, seed: int = DEFAULT_SEED) -> Column:
    """Cross-validation fold of a row, ``0 .. folds-1``, from a keyed hash."""
    return (hash_bucket("fold", key, seed) % folds).cast("int")
