"""Read corpus tables and split their labels into training and held-out test sets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorpulse.cluster import ensure_min_partitions
from doorpulse.sources.tables import table_path

FOLDS = 5


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents`` or ``pages`` with enough partitions for text processing to use all cores."""
    return ensure_min_partitions(read_table(spark, data_dir, table_name))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the held-out fold (one in five), whose labels must not be used for training."""
    return F.crc32(doc_id.cast("string")) % FOLDS == 0


def get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and a binary ``label`` for documents that are not held out.

    Rows with a null id or a label other than 0 or 1 are ignored. Conflicting labels for a document resolve to 1.
    """
    valid_labels = labels.filter(
        ~is_held_out(F.col("doc_id")) & F.col(label_col).isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``max_rows`` labels."""
    return (
        labels.select("doc_id", "label")
        .dropna()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_rows)
    )
