"""Row numbers and top-N rows per group, without sorting a large group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorpulse.cluster import Limits, materialise
from doorpulse.operators.spread.joins import skew_aware_join


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their rank in ``place``. Spark prunes rows before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each group, and ``group_rows``, the group size.

    ``order_by`` should be unique within a group, and keys must not be null. When a group exceeds the sort
    limit, the rows are range-partitioned and sorted, and only the per-partition counts are combined in one task.
    """
    max_group_size = df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    window = Window.partitionBy(*keys)
    if max_group_size <= Limits.of(df).sort_values:
        row_number = F.row_number().over(window.orderBy(*order_by)).cast("bigint")
        return df.withColumns(
            {output_col: row_number, "group_rows": F.count("*").over(window)}
        )

    sorted_df = materialise(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    counts_df = sorted_df.groupBy("_range", *keys).agg(
        F.count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    offsets_df = counts_df.select(
        "_range",
        *keys,
        (F.sum("_rows").over(window.orderBy("_range")) - F.col("_last")).alias(
            "_shift"
        ),
        F.sum("_rows").over(window).alias("group_rows"),
    )
    joined_df = skew_aware_join(sorted_df, offsets_df, ["_range", *keys], "group_rows")
    return joined_df.select(
        *df.columns,
        (F.col("_serial") + F.col("_shift")).alias(output_col),
        "group_rows",
    )
