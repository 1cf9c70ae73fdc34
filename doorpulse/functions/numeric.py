"""Missing values, rounding, interpolation and deterministic pseudo-random numbers.

Expressions that are repeated for every feature are written as SQL strings. Building them from ``Column``
objects takes one JVM call per operator, which adds up to seconds on a wide table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def finite_or_null_sql(expr: str) -> str:
    """Build SQL that replaces NaN and infinite values with null. Spark orders NaN above infinity."""
    return f"IF(abs({expr}) < double('inf'), {expr}, NULL)"


def finite_or_null(expr: str) -> Column:
    """Return the value of a column name or SQL expression if it is finite, otherwise null."""
    return F.expr(finite_or_null_sql(expr))


def finite_or_null_array(exprs: Sequence[str]) -> Column:
    """Combine the expressions into an array of doubles, replacing non-finite values with null."""
    return F.expr(
        f"array({', '.join(finite_or_null_sql(f'CAST({expr} AS double)') for expr in exprs)})"
    )


def round_half_up_sql(expr: str, decimals: int) -> str:
    """Build SQL equivalent to Spark's ``round``, which rounds the shortest decimal form half away from zero.

    ``round`` requires a slow string conversion, so it is only used for values that are very large or close to a tie.
    """
    factor = f"{10**decimals}D"
    scaled = f"({expr}) * {factor}"
    use_fast_path = f"abs({scaled}) < 1e11 AND abs({scaled} - rint({scaled})) < 0.499D"
    return f"IF({use_fast_path}, bigint(rint({scaled})) / {factor}, round({expr}, {decimals}))"


def round_half_up(expr: str, decimals: int) -> Column:
    """Round half away from zero, returning null for null or non-finite values."""
    return F.expr(
        f"IF({finite_or_null_sql(expr)} IS NULL, NULL, {round_half_up_sql(expr, decimals)})"
    )


def deterministic_sum(name: str) -> Column:
    """Sum a small group in ascending order, so floating-point rounding does not depend on task scheduling."""
    return F.expr(
        f"aggregate(sort_array(collect_list({name})), 0D, (total, part) -> total + part) AS {name}"
    )


def sorted_quantile(sorted_array: str, quantile: float) -> Column:
    """Return the linearly interpolated quantile of an ascending array; null if it is empty."""
    position = f"((size({sorted_array}) - 1) * {quantile}D)"
    lower, upper = (
        f"get({sorted_array}, CAST({rounding}({position}) AS int))"
        for rounding in ("floor", "ceil")
    )
    return F.expr(f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))")


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def assign_bucket(
    n_rows: Column | str, rows_per_bucket: float, *columns: Column | str
) -> Column:
    """Hash the columns to assign a group's ``n_rows`` rows to buckets of roughly ``rows_per_bucket`` rows."""
    n_rows = F.col(n_rows) if isinstance(n_rows, str) else n_rows
    return F.pmod(F.xxhash64(*columns), F.ceil(n_rows / rows_per_bucket)).cast("int")
