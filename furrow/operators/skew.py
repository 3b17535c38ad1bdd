"""Salted joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 5_000
MAX_SALTS = 10_000
MAX_HOT_KEYS = 10_000


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    key_counts: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left or inner join ``skewed_df`` to a ``lookup_df`` that has few rows per key. Both sides may be large.

    Rows with a hot key are salted by a hash of ``spread_by``, and only the lookup rows for hot keys are replicated.
    Rows with a null key never match, so they can go to any partition. The result is the same as an unsalted join.

    Pass ``key_counts`` (the join keys and ``count``) to skip the pass that counts ``skewed_df``. Only a hash and a salt
    count are broadcast for each of at most ``MAX_HOT_KEYS`` keys; any other key has too small a share to need salting.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A salted join is 'left' or 'inner', not {how!r}.")
    counts = skewed_df.groupBy(*join_keys).count() if key_counts is None else key_counts
    hot_keys = (
        counts.filter(F.col("count") > rows_per_salt)
        .select(F.xxhash64(*join_keys).alias("_key"), "count")
        .orderBy(F.desc("count"), "_key")
        .limit(MAX_HOT_KEYS)
        .groupBy("_key")
        .agg(
            F.least(F.ceil(F.sum("count") / rows_per_salt), F.lit(MAX_SALTS)).alias(
                "_salts"
            )
        )
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.withColumn("_key", F.xxhash64(*join_keys)).join(
            F.broadcast(hot_keys), "_key", "left"
        )

    salt_count = F.coalesce("_salts", F.lit(1))
    row_hash = F.xxhash64(spread_by)
    has_null_key = reduce(or_, (F.col(key).isNull() for key in join_keys))
    salted_df = with_salt_count(skewed_df).withColumn(
        "_salt", F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, salt_count))
    )
    replicated_df = with_salt_count(lookup_df).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return (
        salted_df.drop("_key", "_salts")
        .join(replicated_df.drop("_key", "_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )
