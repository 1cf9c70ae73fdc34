"""Feature table storage: readers, CSV format, dated snapshots and merged history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorpulse.functions.identity import UNKNOWN
from doorpulse.schemas import DOOR_KEYS, FEATURE_HISTORY_TYPES
from doorpulse.sources.filesystem import HadoopPath
from doorpulse.sources.formats import csv_reader
from doorpulse.sources.versions import KeyedTable, VersionedFolder

# Feature files exported by other tools store the movement time in a ``timestamp`` column.
_COLUMN_ALIASES = {"timestamp": "recorded_at"}

# Name of the table published by an export.
FEATURE_CSV = "features.csv"


def read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read feature CSV files, with or without a BOM. Columns come from the header; types are not inferred.

    All files must have the same header. A mismatch fails the read with an error naming the file.
    """
    header = csv_reader(spark).csv(path).columns
    names = [
        _COLUMN_ALIASES.get(name, name)
        for name in (name.lstrip("\ufeff") for name in header)
    ]
    schema = ", ".join(
        f"`{raw_name}` {FEATURE_HISTORY_TYPES.get(name, 'string')}"
        for raw_name, name in zip(header, names)
    )
    return csv_reader(spark).schema(schema).csv(path, enforceSchema=False).toDF(*names)


def try_read_features(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the feature table at ``path`` and cast it to the declared types, or return None if it does not exist.

    ``path`` may be Parquet, CSV if it ends in ``.csv``, or a ``FeatureSnapshots`` directory, which resolves to
    its latest snapshot. A column is omitted only if no file has it. Null door keys are filled with ``UNKNOWN``.
    """
    snapshots = FeatureSnapshots(spark, path)
    if snapshots.exists():
        df = snapshots.latest()
    elif not set(HadoopPath(spark, path).names()) - set(FeatureSnapshots.SUBFOLDERS):
        return None
    elif path.endswith(".csv"):
        df = read_feature_csv(
            spark, *(VersionedFolder(spark, path).paths(FEATURE_CSV) or [path])
        )
    else:
        df = spark.read.parquet(path, mergeSchema=True)
    columns = [name for name in FEATURE_HISTORY_TYPES if name in df.columns]
    typed_df = df.selectExpr(
        *(
            f"CAST({name} AS {FEATURE_HISTORY_TYPES[name]}) AS {name}"
            for name in columns
        )
    )
    return typed_df.fillna(
        UNKNOWN, [name for name in (*DOOR_KEYS, "operation") if name in columns]
    )


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Like ``try_read_features``, but raise ``FileNotFoundError`` if the table does not exist."""
    features = try_read_features(spark, path)
    if features is None:
        raise FileNotFoundError(f"no feature table at {path}")
    return features


class FeatureSnapshots:
    """Feature extraction output: one snapshot per run date, plus a copy of the latest."""

    SUBFOLDERS = ("dated", "latest")

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._dated = VersionedFolder(spark, f"{path}/dated")
        self.latest_path = f"{path}/latest"
        self._latest = VersionedFolder(spark, self.latest_path)

    def exists(self) -> bool:
        return self._latest.exists()

    def save(self, features: DataFrame) -> None:
        """Overwrite only the snapshots whose ``run_date`` is in ``features``, then refresh the latest table."""
        rebalanced_df = features.hint("rebalance", "run_date").withColumn(
            "day", F.col("run_date").cast("string")
        )
        self._dated.add(
            {"rows": rebalanced_df.write.format("parquet").partitionBy("day")}
        )
        paths = self._folders()
        latest_df = (
            self._spark.read.schema(features.schema).parquet(paths[max(paths)])
            if paths
            else features
        )
        self._latest.replace({"rows": latest_df})

    def latest(self) -> DataFrame:
        """Return the snapshot with the latest run date."""
        return self._latest.read("rows")

    def run_dates(self) -> list[date]:
        return sorted(self._folders())

    def on(self, run_date: date) -> DataFrame:
        return self._spark.read.parquet(self.path_on(run_date))

    def path_on(self, run_date: date) -> str:
        return self._folders()[run_date]

    def inventory(self) -> DataFrame:
        """Return one row per snapshot with its row count, file count, time range and whether it is the latest."""
        latest_df = self.latest()
        snapshots = self._spark.read.schema(latest_df.schema).parquet(
            *self._folders().values()
        )
        summaries = snapshots.groupBy("run_date").agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("filename").alias("n_files"),
            F.min("recorded_at").alias("first_recorded_at"),
            F.max("recorded_at").alias("last_recorded_at"),
        )
        return summaries.withColumn(
            "is_latest", F.col("run_date") == latest_df.agg(F.max("run_date")).scalar()
        )

    def _folders(self) -> dict[date, str]:
        """Map each run date to its partition path in the most recent version that contains it."""
        return {
            date.fromisoformat(name.removeprefix("day=")): f"{version_path}/{name}"
            for version_path in self._dated.paths("rows")
            for name in HadoopPath(self._spark, version_path).names()
            if name.startswith("day=")
        }


def newest_per_file(rows: DataFrame) -> DataFrame:
    """Deduplicate by filename, keeping the latest row by ``run_date``, then ``row_id``.

    ``first_run_date``, if present, is set to its minimum for the filename.
    """
    value_columns = [
        name for name in rows.columns if name not in ("filename", "first_run_date")
    ]
    aggregates = [
        F.max_by(F.struct(*value_columns), F.struct("run_date", "row_id")).alias(
            "newest"
        )
    ]
    if "first_run_date" in rows.columns:
        aggregates.append(F.min("first_run_date").alias("first_run_date"))
    return (
        rows.groupBy("filename")
        .agg(*aggregates)
        .select("*", "newest.*")
        .select(*rows.columns)
    )


class FeatureTable:
    """Feature history with one row per recording file, regardless of duplicate or out-of-order arrivals."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, newest_per_file)

    def merge(self, features: DataFrame) -> None:
        other_columns = [
            name for name in features.columns if name not in ("row_id", "run_date")
        ]
        updates = features.select(
            "row_id",
            "run_date",
            F.col("run_date").alias("first_run_date"),
            *other_columns,
        )
        self._table.upsert(newest_per_file(updates))

    def read(self) -> DataFrame:
        return self._table.read()
