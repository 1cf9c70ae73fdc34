"""Preprocess each group's features for the detectors: impute missing values, clip outliers, standardise.

Rows are shuffled once, into the blocks that the detectors need anyway. A group that fits in one task is
preprocessed by the task that packs it, which saves three aggregations and three joins, and keeps its blocks
co-located for training. The blocks of a larger group stay distributed and exchange only counts and sums. Sums are
centred on the median, which keeps them numerically stable and means that imputed values contribute zero.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from doorpulse.cluster import Limits, materialise, compute_num_partitions
from doorpulse.functions.numeric import deterministic_sum, assign_bucket
from doorpulse.functions.verdicts import EPSILON
from doorpulse.operators.blocks import (
    MEMBERS_SCHEMA,
    GroupStats,
    LargeGroups,
    TrainingSet,
    max_rows_per_task,
    explode_blocks,
    target_block_rows,
)
from doorpulse.operators.groups import is_eligible
from doorpulse.operators.spread.arrow import to_list_array, to_matrix
from doorpulse.operators.spread.tasks import Columns, Row, map_groups, map_rows, take
from doorpulse.schemas import get_available_features

CLIP_DEVIATIONS = 3

# The initial median bracket spans BRACKET_WIDTH * sqrt(number of blocks) block medians on either side of the centre.
# Fewer than one such bracket in 10^13 misses the true median.
BRACKET_WIDTH = 4

# Transforms a block's raw values using the per-feature statistics.
VectorTransform = Callable[[np.ndarray, Columns], np.ndarray]

_PREPARED_SCHEMA = f"""
    model_id string, n_samples bigint, {MEMBERS_SCHEMA}, features array<struct<
        n_missing: bigint, median: double, clip_low: double, clip_high: double,
        center: double, scale: double, varies: boolean>>"""
_PACKED_SCHEMA = f"{_PREPARED_SCHEMA}, middles array<struct<low: double, high: double>>"
_BYTES_PER_FEATURE = 96


class Scaling:
    """Fit and apply imputation values, clip bounds and scalers for all eligible groups.

    ``grouped_df`` has ``model_id``, ``row_id`` and the feature columns. Results do not depend on its row order.
    """

    def __init__(
        self, grouped_df: DataFrame, feature_names: Sequence[str] | None = None
    ):
        self._names = tuple(
            get_available_features(grouped_df)
            if feature_names is None
            else feature_names
        )
        self._rows = assemble_raw_vectors(grouped_df, self._names)
        sizes_df = (
            self._rows.groupBy("model_id")
            .agg(F.count("*").alias("n_samples"))
            .filter(is_eligible())
        )
        self._is_large = f"n_samples > {Limits.of(grouped_df).block_rows}"
        self._large_sizes = sizes_df.filter(self._is_large)
        min_large_size = F.expr(f"min(n_samples) FILTER (WHERE {self._is_large})")
        *size_stats, self._least_large = sizes_df.agg(
            _aggregate_group_sizes("true"),
            _aggregate_group_sizes(self._is_large),
            min_large_size,
        ).first()
        self._census, self._large_census = (GroupStats(*stats) for stats in size_stats)
        self._gathered_rows = max_rows_per_task(grouped_df, self._large_census.n_rows)

    def statistics(self) -> DataFrame:
        """Return one row of statistics per group and feature. An all-missing feature has null statistics."""
        small_df, large_df = self._prepare(None)
        groups_df = small_df.drop("members")
        if large_df is not None:
            groups_df = groups_df.unionByName(
                large_df.drop("members").dropDuplicates(["model_id"])
            )
        feature = F.get(F.lit(list(self._names)), "pos").alias("feature")
        exploded_df = groups_df.select(
            "model_id", "n_samples", F.posexplode("features")
        )
        return exploded_df.select("model_id", feature, "n_samples", "col.*").drop(
            "varies"
        )

    def clipped(self) -> DataFrame:
        """Return each group's rows with one imputed and clipped column per feature."""
        small_df, large_df = self._prepare(_fill_and_clip)
        rows = explode_blocks(
            small_df if large_df is None else small_df.unionByName(large_df)
        )
        return rows.selectExpr(
            "model_id",
            "row_id",
            *(f"vector[{i}] AS `{n}`" for i, n in enumerate(self._names)),
        )

    def training_set(self) -> TrainingSet:
        """Return the standardised blocks, excluding groups that have an all-missing feature."""
        small_df, large_df = self._prepare(_standardise, reused=True)
        if large_df is None:
            return TrainingSet(
                self._names,
                _filter_trainable(materialise(small_df)),
                None,
                self._census,
            )
        large_groups = LargeGroups(
            _filter_trainable(large_df), self._large_census, self._gathered_rows
        )
        return TrainingSet(
            self._names, _filter_trainable(small_df), large_groups, self._census
        )

    def _prepare(
        self, finish: VectorTransform | None, reused: bool = False
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the transformed blocks of the small groups and of the large groups (None if there are none).

        If there are large groups, the small groups' blocks are already materialised, as are the large groups'
        when ``reused`` is set. If ``finish`` is None, ``members`` is null.
        """
        rows = self._rows
        has_large = self._large_census.n_groups > 0
        if has_large:
            rows = self._large_census.join(rows, self._large_sizes, "left")
        else:
            rows = rows.selectExpr("*", "CAST(NULL AS bigint) AS n_samples")
        keys = ["model_id", "spread_rows", "share"]
        rows = rows.withColumn(
            "block", assign_bucket("n_samples", target_block_rows(rows), "row_id")
        )
        is_split = F.col("n_samples") > self._gathered_rows
        split_cols = {
            "spread_rows": F.when(is_split, F.col("n_samples")),
            "share": F.when(is_split, F.col("block")),
        }
        rows = rows.withColumns(split_cols).drop("n_samples")
        groups = rows.repartition(
            compute_num_partitions(rows, self._census.n_rows), *keys
        ).groupBy(*keys)
        packed_df = map_groups(
            groups, partial(_pack_blocks, finish=finish), _PACKED_SCHEMA
        ).filter(is_eligible())
        if not has_large:
            return packed_df.drop("middles"), None

        packed_df = materialise(packed_df)
        local_df = packed_df.filter("features IS NOT NULL").drop("middles")
        small_df = local_df.filter(f"NOT {self._is_large}")
        large_local_df = local_df.filter(self._is_large)
        if self._large_census.largest <= self._gathered_rows:
            return small_df, large_local_df
        fitted_df = _DistributedScalerFit(
            packed_df.filter("features IS NULL"), self._large_census, len(self._names)
        ).blocks()
        large_df = map_rows(
            fitted_df, lambda block: [_transform_block(block, finish)], _PREPARED_SCHEMA
        )
        large_df = materialise(large_df) if reused else large_df
        return small_df, (
            large_df.unionByName(large_local_df)
            if self._least_large <= self._gathered_rows
            else large_df
        )


def assemble_raw_vectors(
    grouped_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Select ``model_id`` and ``row_id``, and assemble the raw feature values into a ``vector`` column."""
    if not feature_names:
        raise ValueError("the table has none of the feature columns")
    values_sql = ", ".join(f"CAST(`{name}` AS double)" for name in feature_names)
    return grouped_df.selectExpr("model_id", "row_id", f"array({values_sql}) AS vector")


def standardise_group(rows: pa.Table) -> Row | None:
    """Standardise one complete group from ``assemble_raw_vectors`` into a block, inside a task.

    Return None if the group has an all-missing feature.
    """
    (group,) = _pack_blocks(
        (rows["model_id"][0].as_py(), None, None), rows, _standardise
    )
    return None if np.isnan(group["features"]["median"]).any() else group


def _filter_trainable(blocks_df: DataFrame) -> DataFrame:
    return blocks_df.filter(
        "size(array_compact(features.median)) = size(features)"
    ).selectExpr(
        "model_id",
        "n_samples",
        "members",
        "struct(features.center, features.scale) AS scaler",
        "size(array_remove(features.varies, false)) AS n_varying",
    )


def _aggregate_group_sizes(condition: str) -> Column:
    size = f"IF({condition}, n_samples, NULL)"
    return F.expr(
        f"struct(count({size}), zeroifnull(sum({size})), zeroifnull(max({size})))"
    )


def _pack_blocks(
    key: tuple, rows: pa.Table, finish: VectorTransform | None
) -> Iterator[Row]:
    """Yield the transformed blocks of a complete group, or one raw block of a split group with its median bounds."""
    model_id, split_group_size, _ = key
    row_ids = rows["row_id"].to_numpy()
    order = np.argsort(row_ids, kind="stable")
    values = to_matrix(rows["vector"])[order]
    values[np.isinf(values)] = np.nan
    members = {"row_id": row_ids[order], "vector": values}
    if split_group_size is not None:
        yield {
            "model_id": model_id,
            "n_samples": split_group_size,
            "members": members,
            "middles": _compute_median_bounds(values),
        }
        return
    group = {
        "model_id": model_id,
        "n_samples": len(values),
        "features": _fit_local(values),
    }
    if "block" not in rows.column_names or rows["block"].null_count:
        yield _transform_block({**group, "members": members}, finish)
        return
    block_ids = rows["block"].to_numpy()[order]
    for block_id in np.unique(block_ids):
        yield _transform_block(
            {**group, "members": take(members, block_ids == block_id)}, finish
        )


def _transform_block(block: Row, finish: VectorTransform | None) -> Row:
    if finish is None:
        return {**block, "members": None}
    members = block["members"]
    return {
        **block,
        "members": {**members, "vector": finish(members["vector"], block["features"])},
    }


def _compute_median_bounds(values: np.ndarray) -> Columns:
    """Return the lower and upper median of each feature's non-missing values. They are equal if the count is odd."""
    sorted_values = np.sort(values.T)
    n_present = (~np.isnan(values)).sum(axis=0)
    indices = np.arange(values.shape[1])
    return {
        "low": sorted_values[indices, (n_present - 1) // 2],
        "high": sorted_values[indices, n_present // 2],
    }


def _fit_local(values: np.ndarray) -> Columns:
    median_bounds = _compute_median_bounds(values)
    is_missing = np.isnan(values)
    median = median_bounds["low"] + (median_bounds["high"] - median_bounds["low"]) / 2
    offsets = np.where(is_missing, median, values) - median
    mean = median + offsets.mean(axis=0)
    stddev = offsets.std(axis=0, ddof=min(1, len(values) - 1))
    margin = np.where(stddev > 0, CLIP_DEVIATIONS * stddev, np.nan)
    bounds = {"median": median, "clip_low": mean - margin, "clip_high": mean + margin}

    offsets = _fill_and_clip(values, bounds) - median
    stddev = offsets.std(axis=0)
    return bounds | {
        "n_missing": is_missing.sum(axis=0),
        "center": median + offsets.mean(axis=0),
        "scale": np.where(stddev < EPSILON, 1.0, stddev),
        "varies": stddev >= EPSILON,
    }


def _fill_and_clip(values: np.ndarray, features: Columns) -> np.ndarray:
    """Impute with the median and clip. ``fmin`` and ``fmax`` ignore NaN, so features without bounds are not clipped."""
    imputed = np.where(np.isnan(values), features["median"], values)
    return np.fmin(np.fmax(imputed, features["clip_low"]), features["clip_high"])


def _standardise(values: np.ndarray, features: Columns) -> np.ndarray:
    standardised = (_fill_and_clip(values, features) - features["center"]) / features[
        "scale"
    ]
    return np.where(features["varies"], standardised, 0.0)


class _DistributedScalerFit:
    """Compute the same statistics as ``_fit_local`` for groups split across tasks, in two passes over the blocks.

    The median is exact. Blocks are random samples, so their medians are evenly distributed around the group's,
    and a low and a high block median bracket it (Floyd and Rivest, 1975). Only the values inside
    the bracket are sorted, and their number grows with the square root of the group size.
    """

    _KEYS = ("model_id", "n_samples", "position")

    def __init__(self, packed_df: DataFrame, census: GroupStats, n_features: int):
        self._packed = packed_df
        self._census = census
        self._row_bytes = _BYTES_PER_FEATURE * n_features
        self._most_blocks = math.ceil(census.largest / target_block_rows(packed_df))
        self._entries_per_group = n_features * self._most_blocks

    def blocks(self) -> DataFrame:
        """Return the raw blocks, each joined with its group's ``features`` statistics."""
        return self._attach(self._scalers(self._clip_bounds(self._exact_medians())))

    def _exact_medians(self) -> DataFrame:
        """Compute exact medians, retrying with wider brackets if any median falls outside its bracket.

        A bracket that spans all block medians always contains the median, so it needs no check.
        """
        width = BRACKET_WIDTH
        while self._most_blocks > 4 * width**2:
            medians_df = materialise(self._medians(self._brackets(width)))
            if medians_df.filter("median IS NULL AND n_missing < n_samples").isEmpty():
                return medians_df
            width = 2 * width + 1
        return self._medians(self._brackets(width))

    def _brackets(self, width: float) -> DataFrame:
        n_skipped = f"CAST(greatest((count(low) - 1) / 2 - {width} * sqrt(count(low)), 0) AS int)"
        return self._by_feature(self._packed, "middles").agg(
            F.expr(f"get(sort_array(collect_list(low), true), {n_skipped}) AS low"),
            F.expr(f"get(sort_array(collect_list(high), false), {n_skipped}) AS high"),
        )

    def _medians(self, brackets_df: DataFrame) -> DataFrame:
        def summarise_block(values: np.ndarray, bracket: Columns) -> Columns:
            low, high = bracket["low"], bracket["high"]
            in_bracket = (values > low) & (values < high)
            return _sums(np.nan_to_num(values - low)) | {
                "n_present": (~np.isnan(values)).sum(axis=0),
                "below_low": (values < low).sum(axis=0),
                "up_to_low": (values <= low).sum(axis=0),
                "up_to_high": (values <= high).sum(axis=0),
                "inside": to_list_array(values.T[in_bracket.T], in_bracket.sum(axis=0)),
            }

        def value_at(rank: str) -> str:
            return f"""CASE
                WHEN n_present = 0 OR {rank} < below_low OR {rank} >= up_to_high THEN NULL
                WHEN {rank} < up_to_low THEN low
                ELSE coalesce(get(inside, CAST({rank} - up_to_low AS int)), high) END"""

        count_cols = ("n_present", "below_low", "up_to_low", "up_to_high")
        fields = f"inside array<double>, {', '.join(f'{name} bigint' for name in count_cols)}"
        candidates = F.expr("sort_array(flatten(collect_list(inside))) AS inside")
        return (
            self._measure(
                brackets_df,
                summarise_block,
                fields,
                candidates,
                *(F.expr(f"sum({name}) AS {name}") for name in count_cols),
            )
            .selectExpr(
                "*",
                f"{value_at('(n_present - 1) DIV 2')} AS lower",
                f"{value_at('n_present DIV 2')} AS upper",
            )
            .selectExpr("*", "lower + (upper - lower) / 2 AS median")
            .selectExpr(
                *self._KEYS,
                "n_samples - n_present AS n_missing",
                "median",
                "offsets - n_present * (median - low) AS offsets",
                "squares - (median - low) * (2 * offsets - n_present * (median - low)) AS squares",
            )
        )

    def _clip_bounds(self, medians_df: DataFrame) -> DataFrame:
        margin = f"IF(scatter > 0, {CLIP_DEVIATIONS} * sqrt(scatter / (n_samples - 1)), NULL)"
        return _with_moments(medians_df).selectExpr(
            *self._KEYS,
            "n_missing",
            "median",
            f"mean - {margin} AS clip_low",
            f"mean + {margin} AS clip_high",
        )

    def _scalers(self, bounds_df: DataFrame) -> DataFrame:
        sums_df = self._measure(
            bounds_df,
            lambda values, stats: _sums(
                _fill_and_clip(values, stats) - stats["median"]
            ),
        )
        stddev = "IF(median IS NULL, NULL, sqrt(scatter / n_samples))"
        return _with_moments(sums_df).selectExpr(
            *bounds_df.columns,
            "mean AS center",
            f"IF({stddev} < {EPSILON}, 1, {stddev}) AS scale",
            f"coalesce({stddev} >= {EPSILON}, false) AS varies",
        )

    def _measure(
        self,
        stats_df: DataFrame,
        partial_agg: Callable[[np.ndarray, Columns], Columns],
        fields: str = "",
        *extra_aggs: Column,
    ) -> DataFrame:
        """Run ``partial_agg`` per block; add the merged ``offsets``, ``squares`` and ``extra_aggs`` to ``stats_df``."""
        non_key_df = stats_df.drop(*self._KEYS)
        fields_ddl = ", ".join(
            filter(
                None,
                [
                    non_key_df.schema.toNullable().toDDL(),
                    "offsets double, squares double",
                    fields,
                ],
            )
        )

        def aggregate_block(block: Row) -> Iterator[Row]:
            yield {
                **block,
                "features": block["features"]
                | partial_agg(block["members"]["vector"], block["features"]),
            }

        schema = (
            f"model_id string, n_samples bigint, features array<struct<{fields_ddl}>>"
        )
        partials = self._by_feature(
            map_rows(self._attach(stats_df), aggregate_block, schema),
            "features",
            *non_key_df.columns,
        )
        return partials.agg(
            deterministic_sum("offsets"), deterministic_sum("squares"), *extra_aggs
        )

    def _by_feature(
        self, blocks_df: DataFrame, column: str, *extra_keys: str
    ) -> GroupedData:
        exploded_df = blocks_df.selectExpr(
            "model_id", "n_samples", f"posexplode({column}) AS (position, entry)"
        )
        if self._entries_per_group <= Limits.of(blocks_df).block_rows:
            # A group's entries fit in one task, so partition by model to avoid a second shuffle in ``_attach``.
            exploded_df = exploded_df.repartition("model_id")
        return exploded_df.select(*self._KEYS, "entry.*").groupBy(
            *self._KEYS, *extra_keys
        )

    def _attach(self, stats_df: DataFrame) -> DataFrame:
        entry = f"struct({', '.join(stats_df.columns[2:])})"
        per_group_df = stats_df.groupBy("model_id", "n_samples").agg(
            F.expr(f"sort_array(collect_list({entry})) AS features")
        )
        return self._census.join(
            self._packed.select("model_id", "members"),
            per_group_df,
            row_bytes=self._row_bytes,
        )


def _sums(offsets: np.ndarray) -> Columns:
    return {"offsets": offsets.sum(axis=0), "squares": (offsets * offsets).sum(axis=0)}


def _with_moments(sums_df: DataFrame) -> DataFrame:
    """Derive ``mean`` and ``scatter`` (the sum of squared deviations from the mean) from median-centred sums."""
    return sums_df.selectExpr(
        "*",
        "median + offsets / n_samples AS mean",
        "abs(squares - offsets * offsets / n_samples) AS scatter",
    )
