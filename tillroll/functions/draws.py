"""Deterministic pseudorandom expressions.

``rand(seed)`` depends on partitioning and row order, so a retried task can produce different values.
These expressions hash a seed, a namespace and the row's key columns, so their results are reproducible.
"""

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, shiftrightunsigned, xxhash64

from tillroll.functions import ColumnOrName

DEFAULT_SEED = 42


def seeded_hash(seed: int, namespace: str, *keys: ColumnOrName) -> Column:
    """Return a non-negative 63-bit hash. Different namespaces give independent values for the same keys."""
    # xxhash64 skips nulls, so without these flags (null, 1) and (1, null) would collide.
    null_flags = [isnull(key) for key in keys]
    return shiftrightunsigned(
        xxhash64(lit(f"{seed}:{namespace}"), *keys, *null_flags), 1
    )


def seeded_uniform(seed: int, namespace: str, *keys: ColumnOrName) -> Column:
    """A double spread evenly between 0 and 1."""
    return seeded_hash(seed, namespace, *keys) / float(2**63)


def seeded_randint(
    max_value: Column | int, seed: int, namespace: str, *keys: ColumnOrName
) -> Column:
    """Return a uniformly distributed integer from 1 to ``max_value``, inclusive."""
    return seeded_hash(seed, namespace, *keys) % max_value + 1
