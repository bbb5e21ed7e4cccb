"""Sorting, row numbering and running totals over tables and groups of any size."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridshare.operators.groups import join_groups, summarize
from gridshare.sources.tables import materialize

# Number of low bits in which monotonically_increasing_id stores a row's position within its partition.
_POSITION_BITS = 33


def sort_keys(order: Sequence[str]) -> list[Column]:
    """Build sort columns from SQL expressions with an optional ``DESC`` suffix. Nulls sort as the largest value."""
    return [
        (
            F.expr(key.removesuffix(" DESC")).desc_nulls_first()
            if key.endswith(" DESC")
            else F.expr(key).asc_nulls_last()
        )
        for key in order
    ]


def sort_rows(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort a table globally; see ``sort_keys``."""
    return df.orderBy(*sort_keys(order))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, rank_column: str
) -> DataFrame:
    """Return the top ``n`` rows per group, numbered in ``rank_column``. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*sort_keys(order))
    )
    return df.withColumn(rank_column, row_number).filter(f"{rank_column} <= {n}")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order, 1, "_position").drop("_position")


def assign_row_ids(
    df: DataFrame, id_column: str, order: Sequence[str] = ()
) -> DataFrame:
    """Prepend a column of consecutive IDs starting at 1, following ``order`` if given or else the current row order.

    Each partition numbers its own rows, and only the partition row counts are collected to compute offsets.
    The numbered rows are materialized first, so IDs are stable across retries.
    """
    if order:
        df = sort_rows(df, order)
    indexed = materialize(df.withColumn("_stamp", F.monotonically_increasing_id()))
    partition_id = f"int(shiftright(_stamp, {_POSITION_BITS}))"
    row_counts = dict(indexed.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return indexed.selectExpr(
        f"{offset_expr} + _stamp % {1 << _POSITION_BITS} AS {id_column}", *df.columns
    )


def running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], weight: str = "1L"
) -> DataFrame:
    """Add ``weight_before``, the cumulative weight of a group's preceding rows, and ``weight_total``, the group total.

    ``order`` must have no ties within a group. Rows are range-partitioned evenly, regardless of group boundaries, and
    summed within each partition. Only the first and last group of a partition can span other partitions, so the
    carry-over totals take at most two rows per partition and are broadcast.
    """
    # The materialized constant gives the windows a partition column even when there are no grouping keys.
    group_keys = ["_table", *keys]
    partitioned = df.selectExpr(
        "*", f"{weight} AS _weight", "0 AS _table"
    ).repartitionByRange(*sort_keys([*keys, *order]))
    ranges = materialize(partitioned.withColumn("_range", F.spark_partition_id()))

    group_window = Window.partitionBy(*group_keys)
    partition_offsets = (
        summarize(ranges, [*group_keys, "_range"], {"_weight": "sum(_weight)"})
        .withColumns(
            {
                "_carried": _sum_preceding_weights(group_window.orderBy("_range")),
                "_total": F.sum("_weight").over(group_window),
                "_ranges": F.count("*").over(group_window),
            }
        )
        .filter("_ranges > 1")
        .drop("_weight", "_ranges")
    )
    local_window = Window.partitionBy(*keys, "_range")
    weight_before = F.coalesce("_carried", F.lit(0)) + _sum_preceding_weights(
        local_window.orderBy(*sort_keys(order))
    )
    weight_total = F.coalesce("_total", F.sum("_weight").over(local_window))
    joined = join_groups(
        ranges, F.broadcast(partition_offsets), [*group_keys, "_range"], "left"
    )
    return joined.select(
        *df.columns,
        weight_before.alias("weight_before"),
        weight_total.alias("weight_total"),
    )


def _sum_preceding_weights(window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum("_weight").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
