"""Bounded-size sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 62


def sample_by_hash(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` rows by a hash of ``key``, ordered by that hash (added as ``lot``).

    A top-k alone would send ``size`` rows from every partition to a single task, so a map-side
    filter first reduces the input to about twice the requested number of rows.
    """
    fraction = min(2 * (size + 10) / max(df.count(), 1), 1)
    hashed_df = df.withColumn(
        "lot", F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_HASH_RANGE))
    )
    candidates_df = hashed_df.filter(F.col("lot") < int(fraction * _HASH_RANGE))
    return candidates_df.orderBy("lot", *df.columns).limit(size)
