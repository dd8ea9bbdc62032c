"""Surrogate key and hash bucket expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, md5, pmod, xxhash64

from staranise.functions.logic import ColumnOrName, as_column


def surrogate_key(first_column: ColumnOrName, *other_columns: ColumnOrName) -> Column:
    """Return a deterministic key: the hex MD5 of the columns joined by ``|``, or null if any is null.

    Skipping nulls, as ``concat_ws`` does, could cause key collisions between different rows,
    whereas a null key is caught by the primary key check.
    """
    parts = [as_column(first_column).cast("string")]
    for column in other_columns:
        parts += [lit("|"), as_column(column).cast("string")]
    return md5(concat(*parts))


def hash_bucket(num_buckets: int, *columns: ColumnOrName) -> Column:
    """Hash the column values to a deterministic bucket ID from 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")
