"""Seeded randomness that is deterministic regardless of row order or partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, xxhash64

DEFAULT_SEED = 42


def seeded_hash(seed: int, salt: str, *key_cols: str) -> Column:
    """Return a deterministic 64-bit hash of the seed, the salt and the row's key columns."""
    return xxhash64(lit(f"{seed}:{salt}"), *key_cols)
