"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. Here only groups within the sort
limit are collected. A larger group takes two passes (Munro and Paterson, 1980). In the first, a mergeable
sketch brackets each target rank. In the second, values outside the brackets are clamped to a bracket
bound, which preserves the target ranks, and equal values are counted. Both the sketch and the number of
remaining distinct values grow only with the square root of the group size.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorpulse.cluster import Limits, materialise
from doorpulse.functions.numeric import alias_columns, sorted_quantile
from doorpulse.operators.spread.joins import skew_aware_join


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
    aggregates: Mapping[str, Column] | None = None,
    max_group_size: int | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with the keys, the named aggregates and the named quantiles of ``column``.

    Quantiles use linear interpolation and ignore nulls; keys must not be null. To save a counting pass, provide
    ``max_group_size``, an upper bound on the group size, or precomputed ``sizes`` (keys and ``n_samples``).
    """
    aggregates = aggregates or {}
    value = F.col(column)
    limit = Limits.of(df).sort_values
    n_large = 0
    if max_group_size is None or max_group_size > limit:
        if sizes is None:
            sizes = df.groupBy(*keys).agg(F.count(value).alias("n_samples"))
        sizes = materialise(sizes.select(*keys, F.col("n_samples").alias("_size")))
        large_sizes_df = sizes.filter(F.col("_size") > limit)
        n_groups, n_large, max_group_size = sizes.agg(
            F.count("*"), F.count_if(F.col("_size") > limit), F.max("_size")
        ).first()

    if n_large == 0:
        return _quantiles_by_sorting(df, keys, column, probabilities, aggregates)

    with_size_df = skew_aware_join(df, large_sizes_df, keys, "_size", "left", n_large)
    large_groups = with_size_df.filter("_size IS NOT NULL").groupBy(*keys, "_size")
    brackets_df = materialise(
        large_groups.agg(
            _brackets(column, probabilities, max_group_size), *alias_columns(aggregates)
        )
    )
    value_counts_df = (
        skew_aware_join(
            df,
            brackets_df.select(*keys, "_size", "_ends"),
            keys,
            "_size",
            n_keys=n_large,
        )
        .groupBy(*keys, _clamp_to_brackets(column, len(probabilities)))
        .count()
    )
    quantiles = F.percentile(column, list(probabilities.values()), F.col("count"))
    quantiles_df = value_counts_df.groupBy(*keys).agg(
        *(quantiles[i].alias(name) for i, name in enumerate(probabilities))
    )
    small_df = _quantiles_by_sorting(
        with_size_df.filter("_size IS NULL"), keys, column, probabilities, aggregates
    )
    large_df = brackets_df.join(quantiles_df, list(keys)).select(*small_df.columns)
    return large_df if n_large == n_groups else small_df.unionByName(large_df)


def _quantiles_by_sorting(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    grouped_df = df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(column)).alias("_all"), *alias_columns(aggregates)
    )
    quantiles = (
        sorted_quantile("_all", probability).alias(name)
        for name, probability in probabilities.items()
    )
    return grouped_df.select(*keys, *aggregates, *quantiles)


def _brackets(
    column: str, probabilities: Mapping[str, float], max_group_size: int
) -> Column:
    """Build an aggregate that returns inclusive lower and upper bounds for each quantile, in ascending order.

    The sketch's relative rank error is at most ``1 / accuracy``. A margin of four times that also covers the second
    rank needed for interpolation, unless the group is nearly all nulls, in which case it needs no bracket.
    """
    accuracy = math.isqrt(max_group_size) + 1
    bounds = [
        min(max(q + sign * 4 / accuracy, 0.0), 1.0)
        for q in sorted(probabilities.values())
        for sign in (-1, 1)
    ]
    return F.when(
        F.count(column) >= accuracy, F.percentile_approx(column, bounds, accuracy)
    ).alias("_ends")


def _clamp_to_brackets(column: str, n_brackets: int) -> Column:
    """Clamp values outside all brackets to the next bracket's lower bound, or to the last bracket's upper bound."""
    cases = (
        f"WHEN {column} <= _ends[{2 * i + 1}] THEN greatest({column}, _ends[{2 * i}])"
        for i in range(n_brackets)
    )
    max_bound = f"_ends[{2 * n_brackets - 1}]"
    return F.expr(
        f"CASE {' '.join(cases)} WHEN {column} > {max_bound} THEN {max_bound} ELSE {column} END AS {column}"
    )
