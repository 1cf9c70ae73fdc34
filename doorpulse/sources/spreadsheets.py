"""Single-file CSV reports with a UTF-8 BOM, which spreadsheet applications need to decode Japanese text."""

import codecs

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorpulse.cluster import new_scratch_path
from doorpulse.sources.filesystem import HadoopPath
from doorpulse.sources.formats import csv_reader, csv_writer


def write_spreadsheet(df: DataFrame, file_path: str) -> None:
    """Overwrite a CSV file, preserving row order. Tasks write part files, which are then streamed into one file."""
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark)
    csv_writer(df).option("header", False).save(scratch_dir)
    scratch_path = HadoopPath(spark, scratch_dir)
    part_files = sorted(
        scratch_path.data_files(), key=lambda name: int(name.split("-")[1])
    )
    header = codecs.BOM_UTF8 + ",".join(df.columns).encode() + b"\n"
    HadoopPath(spark, file_path).publish(
        header, [f"{scratch_dir}/{name}" for name in part_files]
    )
    scratch_path.remove()


def read_spreadsheet_records(
    spark: SparkSession, file_path: str, text_columns: set[str]
) -> DataFrame:
    """Read a CSV as numbered records of text and numeric cells, with the file's name, leading bytes and header."""
    csv_df = csv_reader(spark).csv(file_path)
    header = [name.lstrip("\ufeff") for name in csv_df.columns]
    # A multiline CSV is read by a single task, so rows are numbered in file order.
    return csv_df.toDF(*header).select(
        F.lit(file_path.rpartition("/")[2]).alias("file_name"),
        (F.monotonically_increasing_id() + 1).alias("record_no"),
        F.lit(
            HadoopPath(spark, file_path).read_bytes(len(codecs.BOM_UTF8)).hex().upper()
        ).alias("first_bytes"),
        F.lit(header).alias("header"),
        F.array(*(name for name in header if name in text_columns)).alias("texts"),
        F.array(*(name for name in header if name not in text_columns))
        .cast("array<double>")
        .alias("numbers"),
    )
