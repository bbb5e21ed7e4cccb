"""Grouped and global aggregations and joins that stay balanced under data skew."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridshare.session import shuffle_partitions

# Groups with at most this many rows are never treated as hot keys.
SMALL_GROUP_ROWS = 40


def alias_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Build aliased SQL expressions for ``selectExpr``."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def summarize(
    df: DataFrame, keys: Iterable[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Group by SQL expressions and compute named SQL aggregates."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, alias_exprs(aggregates)))


def sum_exprs(columns: Iterable[str]) -> dict[str, str]:
    """Map each column name to its sum expression, which is null if there are no non-null values."""
    return {name: f"sum({name})" for name in columns}


def sum_or_zero_exprs(columns: Iterable[str]) -> dict[str, str]:
    """Map each column name to its sum expression, which is 0 if there are no non-null values."""
    return {name: f"coalesce(sum({name}), 0)" for name in columns}


def compute_grand_totals(df: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Sum the given expressions over the whole table, returning a single row."""
    return summarize(
        df, [], {name: f"sum({measure})" for name, measure in measures.items()}
    )


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a single-row table to every row using a scalar subquery."""
    totals_struct = totals.select(F.struct("*")).scalar()
    return df.withColumn("_totals", totals_struct).select(*df.columns, "_totals.*")


def join_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to group-level values using null-safe key equality.

    Unlike a plain join, this shuffles ``groups`` even if it was just aggregated by the same keys. Adaptive query
    execution needs that shuffle to split a skewed partition.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(groups.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Add group aggregates to every row, like a window function, without sending a large group to a single task.

    Hot keys, at most two per shuffle partition, are aggregated separately and broadcast, and their rows are salted.
    The remaining groups use a window, since each is tiny or smaller than half of an average partition.
    ``df`` is read twice.
    """
    hot_keys = find_hot_keys(
        df, keys, {f"_hot_{name}": aggregate for name, aggregate in aggregates.items()}
    )
    salt = F.when(
        F.isnotnull("_hot_rows"), _row_salt(df, 4 * shuffle_partitions(df.sparkSession))
    )
    salted = join_groups(df, F.broadcast(hot_keys), keys, "left").withColumn(
        "_salt", salt
    )
    window = f"OVER (PARTITION BY {', '.join(keys)}, _salt)"
    totals = {
        name: f"if(_salt IS NULL, {aggregate} {window}, _hot_{name})"
        for name, aggregate in aggregates.items()
    }
    return salted.selectExpr(*df.columns, *alias_exprs(totals))


def skew_aware_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join ``lookup``, which has one row per ``key``, without sending all rows of a hot key to a single task.

    Lookup values for the most frequent keys, at most two per shuffle partition, are broadcast, and rows with those
    keys are salted in the join that handles the remaining keys. Both tables are read twice.
    """
    value_columns = [name for name in lookup.columns if name != key]
    hot_keys = find_hot_keys(df, [key], {})
    hot_values = lookup.join(F.broadcast(hot_keys), key, "left_semi").select(
        key, F.struct(*value_columns).alias("_hot")
    )
    hot_lookup = hot_keys.join(hot_values, key, "left")
    salt = F.when(F.isnull("_hot_rows"), F.xxhash64(key)).otherwise(
        F.xxhash64(*df.columns)
    )
    salted = df.join(F.broadcast(hot_lookup), key, "left").withColumn("_slot", salt)
    joined = salted.join(
        lookup.withColumn("_slot", F.xxhash64(key)), [key, "_slot"], "left"
    )
    return joined.select(
        *df.columns,
        *(F.coalesce(f"_hot.{name}", name).alias(name) for name in value_columns),
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Return the most frequent keys, at most two per shuffle partition, with counts (``_hot_rows``) and aggregates."""
    key_counts = summarize(df, keys, {"_hot_rows": "count(*)", **aggregates}).filter(
        f"_hot_rows > {SMALL_GROUP_ROWS}"
    )
    return key_counts.orderBy(F.desc("_hot_rows"), *keys).limit(
        2 * shuffle_partitions(df.sparkSession)
    )


def _row_salt(df: DataFrame, num_buckets: int) -> Column:
    """Derive a deterministic salt from the row's values, so that a retried task partitions its rows identically."""
    return F.pmod(F.xxhash64(*df.columns), F.lit(num_buckets))
