"""Row numbers, running totals and quantiles over ordered data that is too large for a single task.

A window function processes an entire group in one task. This module instead range-partitions the rows into blocks, one
per partition. Each block is processed independently and then adjusted using a one-row summary of each other block.
"""

import json
import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.session import checkpoint

BLOCK_COLUMN = "_block"
MAX_GROUP_ROWS = 10_000

_UNBOUNDED_FRAME = Window.unboundedPreceding, Window.unboundedFollowing

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


def split_into_blocks(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Range-partition by ``order`` and add the partition ID as ``BLOCK_COLUMN``, which is non-decreasing in that order.

    Spark picks the range boundaries by sampling. The checkpoint ensures that all consumers see the same boundaries.
    """
    return checkpoint(
        df.repartitionByRange(*order).withColumn(BLOCK_COLUMN, F.spark_partition_id())
    )


def with_row_index(
    df: DataFrame, order: Sequence[str | Column], output_col: str
) -> tuple[DataFrame, int]:
    """Add a 0-based global row index by ``order``, which must have no ties. Return the DataFrame and its row count."""
    helper_columns = {
        BLOCK_COLUMN: F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    ranked = checkpoint(df.orderBy(*order).withColumns(helper_columns))
    block_offset, row_count = _compute_block_offsets(ranked, F.lit(1))
    return (
        ranked.withColumn(
            output_col, block_offset + F.col("_id") % _IDS_PER_PARTITION
        ).drop(*helper_columns),
        row_count,
    )


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Add an inclusive running total (``NAME_so_far``) and a group total (``NAME_total``) for each of ``counts``.

    The columns in ``by`` must not be null, and ``order`` must have no ties within a group.
    """
    blocks = split_into_blocks(df, [*by, *order])
    if by:
        group_window = Window.partitionBy(*by)
        block_sums = blocks.groupBy(*by, BLOCK_COLUMN).agg(
            *(F.sum(name).alias(name) for name in counts)
        )
        offsets = block_sums.select(
            *by,
            BLOCK_COLUMN,
            *(
                (
                    F.sum(name).over(group_window.orderBy(BLOCK_COLUMN)) - F.col(name)
                ).alias(f"{name}_so_far")
                for name in counts
            ),
            *(F.sum(name).over(group_window).alias(f"{name}_total") for name in counts),
        )
        blocks = blocks.join(offsets, [*by, BLOCK_COLUMN])
    else:
        for name in counts:
            offset, total = _compute_block_offsets(blocks, F.col(name))
            blocks = blocks.withColumns(
                {f"{name}_so_far": offset, f"{name}_total": F.lit(total).cast("long")}
            )

    block_window = (
        Window.partitionBy(*by, BLOCK_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(block_window)
        for name in counts
    }
    return blocks.withColumns(running_totals).drop(BLOCK_COLUMN)


def _compute_block_offsets(blocks: DataFrame, count: Column) -> tuple[Column, int]:
    """Return the sum of ``count`` over preceding blocks and the grand total. Collects one value per block."""
    block_sums = dict(blocks.groupBy(BLOCK_COLUMN).agg(F.sum(count)).collect())
    offsets = list(
        accumulate(
            (
                block_sums.get(block_id, 0)
                for block_id in range(max(block_sums, default=0) + 1)
            ),
            initial=0,
        )
    )
    # Pass the list as JSON so that it takes one JVM call instead of one per element.
    return (
        F.get(
            F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"),
            F.col(BLOCK_COLUMN),
        ),
        offsets[-1],
    )


def split_large_groups(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Prepare rows for ``with_sequence``, splitting them into blocks if any group exceeds ``max_group_rows``."""
    df = checkpoint(df)
    all_groups_fit = (
        df.groupBy(*by).count().filter(F.col("count") > max_group_rows).isEmpty()
    )
    return df if all_groups_fit else split_into_blocks(df, [*by, *order])


def with_sequence(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add a struct of per-group window values to the output of ``split_large_groups``, or to a subset of its rows.

    The fields are the 1-based ``position``, the group's ``length``, and the ``previous`` and ``next`` row's ``value``.
    ``value`` must never be null.
    """
    is_split = BLOCK_COLUMN in df.columns
    window = Window.partitionBy([*by, BLOCK_COLUMN] if is_split else list(by)).orderBy(
        *order
    )
    fields = {
        "position": F.row_number().over(window).cast("long"),
        "length": F.count("*").over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        "previous": F.lag(value).over(window),
        "next": F.lead(value).over(window),
    }
    if is_split:
        df = df.join(_compute_block_context(df, by, order, value), [*by, BLOCK_COLUMN])
        fields = {
            "position": F.col("_outside.rows_before") + fields["position"],
            "length": F.col("_outside.length"),
            "previous": F.coalesce(fields["previous"], "_outside.previous"),
            "next": F.coalesce(fields["next"], "_outside.next"),
        }
    return df.withColumn(
        output_col, F.struct(*(field.alias(name) for name, field in fields.items()))
    ).drop("_outside")


def _compute_block_context(
    blocks: DataFrame, by: Sequence[str], order: Sequence[str], value: Column
) -> DataFrame:
    """Build the ``_outside`` struct per group and block: row offset, group size and adjacent boundary values."""
    sort_key = F.struct(*order)
    block_summaries = blocks.groupBy(*by, BLOCK_COLUMN).agg(
        F.count("*").alias("size"),
        F.min_by(value, sort_key).alias("head"),
        F.max_by(value, sort_key).alias("tail"),
    )
    group_window = Window.partitionBy(*by).orderBy(BLOCK_COLUMN)
    context = F.struct(
        (F.sum("size").over(group_window) - F.col("size")).alias("rows_before"),
        F.sum("size").over(group_window.rowsBetween(*_UNBOUNDED_FRAME)).alias("length"),
        F.lag("tail").over(group_window).alias("previous"),
        F.lead("head").over(group_window).alias("next"),
    )
    # There may be nearly as many groups as rows, so use a sort-merge join to avoid broadcasting either side.
    return block_summaries.select(*by, BLOCK_COLUMN, context.alias("_outside")).hint(
        "merge"
    )


def compute_exact_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group, with a column for each named quantile of ``value_col``. Nulls are ignored.

    Quantile q is linearly interpolated at position q * (n - 1) of the sorted values. Spark's ``percentile`` gives
    the same results, but holds all distinct values of a group in the memory of one task.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("rows"))
    )
    cumulative_counts = with_running_totals(value_counts, by, [value_col], ["rows"])

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (F.col("rows_total") - 1)
        lower = F.min(
            F.when(F.col("rows_so_far") > F.floor(position), F.col(value_col))
        )
        upper = F.min(F.when(F.col("rows_so_far") > F.ceil(position), F.col(value_col)))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return cumulative_counts.groupBy(*by).agg(
        *(
            interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        )
    )


def collect_exact_quantiles(
    df: DataFrame, label_col: str, value_col: str, probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Collect the same quantiles as ``compute_exact_quantiles`` to the driver, for a small number of labels.

    Only the blocks that contain a required rank are sorted.
    """
    blocks = split_into_blocks(
        df.dropna(subset=value_col).groupBy(label_col, value_col).count(),
        [label_col, value_col],
    )
    block_sizes: dict[str, dict[int, int]] = {}
    for label, block_id, size in sorted(
        blocks.groupBy(label_col, BLOCK_COLUMN).sum("count").collect()
    ):
        block_sizes.setdefault(label, {})[block_id] = size
    if not block_sizes:
        return {}
    required_blocks = set()

    def get_value_at_rank(label: str, rank: int) -> Column:
        offsets = list(accumulate(block_sizes[label].values(), initial=0))
        index = bisect_right(offsets, rank) - 1
        required_blocks.add(block_id := list(block_sizes[label])[index])
        is_rank_reached = (
            (F.col(label_col) == label)
            & (F.col(BLOCK_COLUMN) == block_id)
            & (F.col("so_far") > rank - offsets[index])
        )
        return F.min(F.when(is_rank_reached, F.col(value_col)))

    def interpolate_quantile(label: str, probability: float) -> Column:
        position = probability * (sum(block_sizes[label].values()) - 1)
        lower = get_value_at_rank(label, math.floor(position))
        upper = get_value_at_rank(label, math.ceil(position))
        return lower + (upper - lower) * (position % 1)

    quantile_aggs = [
        F.array(
            *(interpolate_quantile(label, probability) for probability in probabilities)
        )
        for label in block_sizes
    ]
    running_count = F.sum("count").over(
        Window.partitionBy(label_col, BLOCK_COLUMN).orderBy(value_col)
    )
    return dict(
        zip(
            block_sizes,
            blocks.filter(F.col(BLOCK_COLUMN).isin(required_blocks))
            .withColumn("so_far", running_count)
            .agg(*quantile_aggs)
            .first(),
        )
    )


def top_k(df: DataFrame, score_col: str, label_col: str, k: int) -> DataFrame:
    """Return the ``k`` highest-scoring labels with a 1-based ``rank_no``. Ties are broken by ascending label."""
    top_rows = df.orderBy(F.desc(score_col), label_col).limit(k)
    entry = F.struct((-F.col(score_col)).alias("descending"), label_col, score_col)
    ranked = top_rows.agg(F.sort_array(F.collect_list(entry)).alias("entries")).select(
        F.posexplode("entries")
    )
    return ranked.select(
        (F.col("pos") + 1).alias("rank_no"), f"col.{label_col}", f"col.{score_col}"
    )
