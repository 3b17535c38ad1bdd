"""Generic DataFrame validation and cleaning utilities."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(
        self, table: str, missing: Sequence[str], found: Sequence[str]
    ) -> None:
        super().__init__(
            f"{table} lacks the columns {list(missing)}; it has {list(found)}."
        )
        self.missing = list(missing)
        self.found = list(found)


def require_columns(df: DataFrame, required: Sequence[str], table: str) -> DataFrame:
    """Validate that the required columns exist and rename them to match the casing in ``required``.

    Matching is case-insensitive, as in Spark, so a ``Year`` header satisfies ``year``.
    """
    actual_columns = df.columns
    columns_by_lowercase = {name.lower(): name for name in actual_columns}
    missing = [name for name in required if name.lower() not in columns_by_lowercase]
    if missing:
        raise MissingColumnsError(table, missing, actual_columns)
    renames = {
        columns_by_lowercase[name.lower()]: name
        for name in required
        if name not in actual_columns
    }
    return df.withColumnsRenamed(renames) if renames else df


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns in order, preventing downstream filters from re-evaluating expensive expressions.

    Predicate pushdown inlines projected expressions into the filter, so a value would be parsed again for each
    condition. Filters on a generator's output cannot be pushed below it, so each column is produced by a single-row
    generator. A filter then runs right after its column is computed, and dropped rows skip the remaining expressions.
    """
    column_names = df.columns
    for name, column in columns.items():
        column_names = column_names if name in column_names else [*column_names, name]
        generator_col = F.stack(F.lit(1), column).alias(name)
        df = df.select(
            *(
                generator_col if col_name == name else quote_identifier(col_name)
                for col_name in column_names
            )
        )
    return df


def quote_identifier(name: str) -> str:
    """Quote a column name so Spark treats it literally, e.g. a CSV header that contains dots."""
    return "`" + name.replace("`", "``") + "`"


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_by``, which must be unique within a key.

    Uses an aggregation rather than a window, so each task shuffles one row per key regardless of the duplicate count.
    """
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by``. See ``keep_first``."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    # Hash aggregation requires a fixed-width sort key and value columns, so avoid a struct where possible.
    sort_key = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    aggs = [
        agg_func(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggs).select(df.columns)


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key within each Arrow batch, without a shuffle.

    Streaming deduplication has no map-side combine, so all duplicates of a hot key would otherwise go to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema)


def with_group_labels(df: DataFrame, groupings: Mapping[str, Column]) -> DataFrame:
    """Emit each row once per grouping and once for the grand total, labeled by ``group_kind`` and ``group_name``."""
    labels = [
        F.struct(
            F.lit(kind).alias("group_kind"),
            group_col.cast("string").alias("group_name"),
        )
        for kind, group_col in {**groupings, "all": F.lit("ALL")}.items()
    ]
    return df.select("*", F.inline(F.array(*labels)))
