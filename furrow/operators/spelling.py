"""Generate candidate name pairs for fuzzy matching within edit distance 2, without a cross join.

Each reference name is split into three segments. Two edits leave at least one segment intact and shifted by at most two
positions, so segments serve as blocking keys. If many names on both sides share a segment, such as a common prefix, it
is removed from them. The remainders of a matching pair are still within two edits and are segmented again.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.skew import salted_join
from furrow.session import checkpoint

MAX_EDITS = 2

# A group is split again if both sides have more than this many names.
_LARGE_GROUP_THRESHOLD = 16
_NUM_SEGMENTS = MAX_EDITS + 1


def generate_candidate_pairs(
    unmatched_df: DataFrame, reference_df: DataFrame
) -> DataFrame:
    """Pair each unmatched ``state`` with candidate reference names in ``suggestion``.

    The result includes every pair within ``MAX_EDITS`` and may contain duplicates.
    """
    length = F.length("state")
    is_reference = F.col("is_listed")
    max_length_diff = F.when(is_reference, 0).otherwise(MAX_EDITS)
    names = (
        unmatched_df.select("state", F.lit(False).alias("is_listed"))
        .union(reference_df.select("state", F.lit(True)))
        .withColumn(
            "listed_length",
            F.explode(
                F.sequence(
                    F.greatest(length - max_length_diff, F.lit(0)),
                    length + max_length_diff,
                )
            ),
        )
        .withColumns({"rest": F.col("state"), "signature": F.xxhash64("listed_length")})
    )
    pair_dfs = []
    while True:
        signatures = checkpoint(_expand_segment_signatures(names))
        group_stats = checkpoint(
            signatures.groupBy("signature")
            .agg(
                F.count("*").alias("count"),
                F.least(F.count_if(is_reference), F.count_if(~is_reference)).alias(
                    "fewer"
                ),
                (2 * F.count_if(is_reference) > F.count("*")).alias("mostly_listed"),
                F.max("listed_length").alias("letters_left"),
            )
            .filter(F.col("fewer") > 0)
            .withColumn(
                "is_crowded",
                (F.col("fewer") > _LARGE_GROUP_THRESHOLD)
                & (F.col("letters_left") >= _NUM_SEGMENTS),
            )
        )
        matched_df = checkpoint(
            salted_join(
                signatures,
                group_stats,
                ["signature"],
                "state",
                "inner",
                key_counts=group_stats,
            )
        )
        pair_dfs.append(
            _join_within_groups(matched_df.filter(~F.col("is_crowded")), group_stats)
        )
        if group_stats.filter("is_crowded").isEmpty():
            return reduce(DataFrame.union, pair_dfs)
        names = matched_df.filter("is_crowded").select(signatures.columns).distinct()


def _expand_segment_signatures(names: DataFrame) -> DataFrame:
    """Emit one row per segment that ``rest`` could share with the remainder of a reference name.

    The segment is removed from ``rest`` and hashed into the signature.
    """
    segment_length = F.floor(F.col("listed_length") / _NUM_SEGMENTS).cast("int")
    shift = F.col("move")
    start = F.col("part") * segment_length + shift + 1
    length_diff = F.length("rest") - F.col("listed_length")
    max_shift = F.when(F.col("is_listed") | (segment_length == 0), 0).otherwise(
        MAX_EDITS
    )
    return (
        names.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SEGMENTS - 1)))
        )
        .withColumn("move", F.explode(F.sequence(-max_shift, max_shift)))
        .filter((start >= 1) & (F.abs(shift) + F.abs(length_diff - shift) <= MAX_EDITS))
        .select(
            "state",
            "is_listed",
            (F.col("listed_length") - segment_length).alias("listed_length"),
            F.overlay("rest", F.lit(""), start, segment_length).alias("rest"),
            F.xxhash64(
                "signature", "part", F.substr("rest", start, segment_length)
            ).alias("signature"),
        )
    )


def _join_within_groups(matched_df: DataFrame, group_stats: DataFrame) -> DataFrame:
    """Join unmatched and reference names within each group, salting the larger side since it can still be skewed."""
    is_larger_side = F.col("is_listed") == F.col("mostly_listed")
    larger_df = matched_df.filter(is_larger_side).select(
        "signature", "state", "is_listed"
    )
    smaller_df = matched_df.filter(~is_larger_side).select(
        "signature", F.col("state").alias("other")
    )
    return salted_join(
        larger_df, smaller_df, ["signature"], "state", "inner", key_counts=group_stats
    ).select(
        F.when(F.col("is_listed"), F.col("other"))
        .otherwise(F.col("state"))
        .alias("state"),
        F.when(F.col("is_listed"), F.col("state"))
        .otherwise(F.col("other"))
        .alias("suggestion"),
    )
