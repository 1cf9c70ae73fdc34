"""Spark session utilities: shared storage, size limits and concurrent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from doorpulse.sources.filesystem import HadoopPath

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prevent checkpoints from accumulating in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Training iterations and micro-batches reuse more generated classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_WAVES = 256
_TASKS_PER_KEY = 4


def build_session(
    app_name: str = "doorpulse", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Master, memory and ``spark.checkpoint.dir`` come from the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_DEFAULTS, **(conf or {})})
        .getOrCreate()
    )


@dataclass(frozen=True)
class Limits:
    """How much one task or one broadcast may hold; set as ``spark.doorpulse.<name>``.

    A limit never drops data. It marks where an operator changes to a plan that splits the work.

    block_rows: vectors that are packed into one row, or that one working set of a fit holds.
    task_rows: vectors that one task gathers from several blocks, as a whole group or as a cell of a search.
    sort_values: values of one group that one task sorts.
    segment_samples: samples of one recording that are packed into one row.
    broadcast_bytes: estimated size of a table that is copied to every executor.
    """

    block_rows: int = 16_384
    sort_values: int = 131_072
    segment_samples: int = 65_536
    broadcast_bytes: int = 64 << 20
    task_rows: int = 524_288

    @classmethod
    def of(cls, df: DataFrame) -> "Limits":
        conf = df.sparkSession.conf
        return cls(
            **{
                f.name: int(conf.get(f"spark.doorpulse.{f.name}", str(f.default)))
                for f in fields(cls)
            }
        )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. It is shared by all executors and outlives them."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="doorpulse-")
            HadoopPath(spark, checkpoint_dir).remove_at_exit()
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/doorpulse-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage to avoid recomputation on reuse or executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class ScratchTable:
    """A temporary Parquet table in shared storage for iterative state, deleted when the application exits.

    Unlike a checkpoint, it is compressed, supports column pruning and has accurate size statistics. Iterative jobs
    need those statistics: a checkpoint inherits its plan's size estimate, which every join multiplies.
    """

    def __init__(self, df: DataFrame, compression: str = "snappy"):
        self._compression = compression
        self._folder: HadoopPath | None = None
        self.replace(df)

    def replace(self, df: DataFrame) -> None:
        """Replace ``rows`` with ``df``. The old data is deleted after the write, so ``df`` may depend on it."""
        spark = df.sparkSession
        path = new_scratch_path(spark)
        df.write.parquet(path, compression=self._compression)
        self.remove()
        self._folder = HadoopPath(spark, path)
        self._folder.remove_at_exit()
        self.rows = spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        if self._folder:
            self._folder.remove()


def store(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Materialise ``df`` as a ``ScratchTable`` and read it back."""
    return ScratchTable(df, compression).rows


def compute_num_partitions(
    df: DataFrame, n_rows: int, rows_per_block: int | None = None
) -> int:
    """Return the partition count for a CPU-bound stage, where Spark's size-based partitioning would choose too few.

    Tasks run in full waves across the cores. A second wave balances the load of the first. Further waves mostly add
    task startup overhead, so they are added only when a task would exceed eight blocks of ``block_rows``.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    blocks_per_core = n_rows / ((rows_per_block or Limits.of(df).block_rows) * cores)
    waves = 1 if blocks_per_core < 4 else max(2, round(blocks_per_core / 8))
    return min(
        waves * cores,
        max(_MAX_WAVES * cores, int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )


def num_partitions_for_heavy_keys(df: DataFrame, n_rows: int) -> int:
    """Return the partition count for a stage with a few heavy keys, over-partitioning to reduce hash collisions."""
    return compute_num_partitions(df, n_rows) * (
        _TASKS_PER_KEY if n_rows > Limits.block_rows else 1
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a file scan before expensive per-row work, unless it already has more splits than cores.

    Spark divides small inputs into one split per core, but splits that contain no row group are empty.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() <= cores else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    if len(actions) <= 1:
        return [action() for action in actions]
    get_checkpoint_dir(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
