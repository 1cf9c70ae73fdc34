"""Measure the load per key, and salt hot keys into buckets that each fit in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from doorpulse.cluster import (
    Limits,
    num_partitions_for_heavy_keys,
    materialise,
    compute_num_partitions,
)
from doorpulse.functions.numeric import assign_bucket
from doorpulse.operators.spread.joins import skew_aware_join


class KeyLoads:
    """The ``load`` of each key (the sum of ``weight`` over its rows) and the ``total`` across keys.

    A key is hot, flagged as ``heavy``, if its load exceeds ``limit`` (default ``Limits.block_rows``). Extra aggregates
    can be computed in the same pass: ``key_aggs`` over each key's rows, then ``global_aggs`` over the keys.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        weight: Column,
        limit: int | None = None,
        key_aggs: Sequence[Column] = (),
        global_aggs: Sequence[Column] = (),
    ):
        self._key = key
        self._limit = limit or Limits.of(rows).block_rows
        load = F.sum(weight)
        loads_df = materialise(
            rows.groupBy(key).agg(
                load.alias("load"), (load > self._limit).alias("heavy"), *key_aggs
            )
        )
        self.totals = loads_df.agg(
            F.expr("count_if(heavy)"), F.expr("zeroifnull(sum(load))"), *global_aggs
        ).first()
        self._n_heavy, self.total = self.totals[:2]
        self._heavy = loads_df.filter("heavy").select(key, "load")
        exceeds_block_rows = self._limit > Limits.of(rows).block_rows
        self._tasks = (
            num_partitions_for_heavy_keys(rows, self.total)
            if exceeds_block_rows
            else compute_num_partitions(rows, self.total, self._limit)
        )

    def attach(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Add the ``load`` column for hot keys. Other rows get null, or are dropped by an inner join."""
        if how == "left" and not self._n_heavy:
            return rows.selectExpr("*", "CAST(NULL AS bigint) AS load")
        return skew_aware_join(
            rows, self._heavy, [self._key], "load", how, self._n_heavy
        )

    def deal(
        self,
        rows: DataFrame,
        salt_cols: Sequence[Column | str],
        bucket_load: float | None = None,
    ) -> GroupedData:
        """Group rows by key and salt (the ``share`` column). Rows of a hot key are bucketed by ``salt_cols``."""
        return self._grouped(
            rows,
            F.coalesce(
                assign_bucket("load", bucket_load or self._limit, *salt_cols), F.lit(0)
            ),
        )

    def copy(self, rows: DataFrame) -> GroupedData:
        """Replicate rows to every salt bucket of their key, for cogrouping with the result of ``deal``."""
        max_salt = f"CAST((coalesce(load, 1) - 1) DIV {self._limit} AS int)"
        return self._grouped(rows, F.expr(f"explode(sequence(0, {max_salt}))"))

    def _grouped(self, rows: DataFrame, salt: Column) -> GroupedData:
        # Re-alias the columns so that two DataFrames derived from the same source can be cogrouped.
        columns = (F.expr(f"`{name}` AS `{name}`") for name in rows.columns)
        salted_df = self.attach(rows).select(*columns, salt.alias("share"))
        return salted_df.repartition(self._tasks, self._key, "share").groupBy(
            self._key, "share"
        )
