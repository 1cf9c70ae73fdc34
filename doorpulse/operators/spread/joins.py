"""Many-to-one joins that handle heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorpulse.cluster import Limits, materialise

# Once this many of the hottest keys are excluded, no remaining key holds more than 0.1% of the rows.
MAX_HOT_KEYS = 1000


def broadcast_if_small(df: DataFrame, n_rows: int, row_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows``, an upper bound, fits the limit; otherwise let Spark plan the join."""
    return (
        F.broadcast(df) if n_rows * row_bytes <= Limits.of(df).broadcast_bytes else df
    )


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    weight_col: str,
    how: str = "inner",
    n_keys: int | None = None,
    row_bytes: int = 256,
) -> DataFrame:
    """Perform an inner or left join without sending all rows of a hot key to one task.

    A small ``lookup_df`` is broadcast. For a large one, only the hottest keys by ``weight_col`` are
    broadcast, and the rest use a shuffle join. ``n_keys`` is an upper bound on its row count; if it is
    omitted or exceeds the broadcast limit, ``lookup_df`` is materialised and counted.
    """
    join_keys = list(join_keys)
    max_broadcast_rows = Limits.of(df).broadcast_bytes // row_bytes
    if n_keys is None or n_keys > max_broadcast_rows:
        lookup_df = materialise(lookup_df)
        n_keys = lookup_df.count()
    if n_keys <= max_broadcast_rows:
        return df.join(F.broadcast(lookup_df), join_keys, how)
    hot_keys_df = materialise(
        lookup_df.orderBy(F.desc(weight_col), *join_keys).limit(
            min(MAX_HOT_KEYS, max_broadcast_rows)
        )
    )
    non_skewed_df = df.join(
        F.broadcast(hot_keys_df.select(*join_keys)), join_keys, "left_anti"
    )
    return df.join(F.broadcast(hot_keys_df), join_keys).unionByName(
        non_skewed_df.join(lookup_df, join_keys, how)
    )
