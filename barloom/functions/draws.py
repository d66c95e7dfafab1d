"""Deterministic pseudo-random numbers derived from row keys."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Sample from [0, 1). Unlike ``rand``, this is stable across repartitions and task retries."""
    key_hash = xxhash64(lit(f"{seed}|{salt}"), *keys)
    return shiftrightunsigned(key_hash, 11) / float(2**53)
