"""Deterministic hash-based sampling. Results depend only on row values, so they are stable across task retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def uniform(column: Column | str, salt: str, seed: int = 0) -> Column:
    """Hash ``column`` to a uniform value in [0, 1). Different salts or seeds give independent values."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{salt}:{seed}"), column), 64 - _DOUBLE_BITS
    )
    return bits / float(1 << _DOUBLE_BITS)


def bounded_sample(df: DataFrame, id_column: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows, with the same result regardless of partitioning.

    Selects the rows with the smallest hash values. A prefilter limits the final sort to about twice ``max_rows``.
    """
    sample_key = uniform(id_column, "sample")
    return (
        df.where(sample_key * df.count() < 2 * max_rows + 100)
        .orderBy(sample_key, *df.columns)
        .limit(max_rows)
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)
