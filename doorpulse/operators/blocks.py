"""Training rows packed into blocks, the unit of shuffling, storage and task input.

A block is one DataFrame row with a ``model_id`` and its ``members``, each a ``row_id`` with a ``vector``.
A small group (at most ``Limits.block_rows`` rows) is a single block. A large group is split randomly into several
blocks, which are colocated in one task only if they fit in ``Limits.task_rows`` and are a small fraction of all rows.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorpulse.cluster import Limits
from doorpulse.functions.identity import get_model_level
from doorpulse.operators.spread.joins import skew_aware_join
from doorpulse.operators.spread.tasks import Columns, Row, concatenate_columns, take

MEMBERS_SCHEMA = "members array<struct<row_id: bigint, vector: array<double>>>"

# Blocks are hash-partitioned. Several small blocks per task balance the load far better than one full-size block.
_BLOCKS_PER_LIMIT = 4

# A group with more than this fraction of all rows would make its task a straggler.
_MAX_FRACTION = 1 / 8


def target_block_rows(df: DataFrame, limit: int | None = None) -> float:
    """Return the target size for splitting a group into blocks of at most ``limit`` rows (default ``block_rows``)."""
    return (limit or Limits.of(df).block_rows) / _BLOCKS_PER_LIMIT


def max_rows_per_task(
    df: DataFrame, n_rows: int, max_fraction: float = _MAX_FRACTION
) -> int:
    """Return the maximum number of vectors one task may load, given ``n_rows`` in total."""
    limits = Limits.of(df)
    return max(limits.block_rows, min(limits.task_rows, int(max_fraction * n_rows)))


def unpack_members(blocks: list[Row]) -> Columns:
    """Concatenate the members of all blocks, sorted by ``row_id``. Runs inside a task."""
    members = concatenate_columns([block["members"] for block in blocks])
    return take(members, np.argsort(members["row_id"], kind="stable"))


def collect_members() -> Column:
    """Return an aggregate that merges the blocks' members into one array, sorted by ``row_id``."""
    return F.expr("sort_array(flatten(collect_list(members))) AS members")


def explode_blocks(blocks: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode blocks into one row per member, with ``model_id`` and ``extra_cols`` as the leading columns."""
    return blocks.selectExpr("model_id", *extra_cols, "inline(members)")


@dataclass(frozen=True)
class GroupStats:
    """Upper bounds on group counts and sizes, computed once so later steps can choose a plan without recounting."""

    n_groups: int
    n_rows: int
    largest: int

    def join(
        self,
        df: DataFrame,
        group_df: DataFrame,
        how: str = "inner",
        row_bytes: int = 256,
    ) -> DataFrame:
        """Join ``df`` on ``model_id`` to ``group_df``, which has one row per group and includes ``n_samples``."""
        return skew_aware_join(
            df, group_df, ["model_id"], "n_samples", how, self.n_groups, row_bytes
        )


@dataclass(frozen=True)
class LargeGroups:
    """The blocks of all multi-block groups.

    For a group with at most ``gathered_rows`` rows, the blocks are contiguous within a single partition.
    """

    blocks: DataFrame
    census: GroupStats
    gathered_rows: int = 0

    def vectors(self, *extra_cols: str) -> DataFrame:
        return explode_blocks(self.blocks, *extra_cols)

    def split(self) -> tuple["LargeGroups | None", "LargeGroups | None"]:
        """Split into single-partition groups and the remaining groups. Either is None if empty."""
        if self.census.largest <= self.gathered_rows:
            return self, None
        is_colocated = F.col("n_samples") <= self.gathered_rows
        sizes = self.blocks.select("model_id", "n_samples").distinct()
        counts = (
            sizes.groupBy(is_colocated)
            .agg(F.count("*"), F.sum("n_samples"), F.max("n_samples"))
            .collect()
        )
        splits = {
            flag: replace(
                self,
                blocks=self.blocks.filter(is_colocated == flag),
                census=GroupStats(*c),
            )
            for flag, *c in counts
        }
        return splits.get(True), splits.get(False)


@dataclass(frozen=True)
class TrainingSet:
    """Standardised blocks for all trainable groups; ``large`` is None if every group is ``small``.

    Each block also includes its group's ``n_samples``, ``scaler`` and ``n_varying`` (the number of
    non-constant features).
    """

    feature_names: tuple[str, ...]
    small: DataFrame
    large: LargeGroups | None
    census: GroupStats

    def all_large(self) -> "TrainingSet":
        """Return a copy that treats every group with more than one row as large."""
        blocks = self.small.filter("n_samples > 1")
        if self.large is not None:
            blocks = blocks.unionByName(self.large.blocks)
        return replace(
            self,
            small=self.small.filter("n_samples = 1"),
            large=LargeGroups(blocks, self.census),
        )

    def scalers(self) -> DataFrame:
        scalers = self.small.select("model_id", "scaler")
        if self.large is None:
            return scalers
        return scalers.unionByName(
            self.large.blocks.select("model_id", "scaler").dropDuplicates(["model_id"])
        )

    def vectors(self) -> DataFrame:
        """Return one row per group member, with its ``model_level``."""
        blocks = (
            self.small
            if self.large is None
            else self.small.unionByName(self.large.blocks)
        )
        return explode_blocks(blocks).select(
            get_model_level(F.col("model_id")).alias("model_level"), "*"
        )
