"""Queries over the raw logger files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorpulse.cluster import new_scratch_path
from doorpulse.operators.extraction import Extraction
from doorpulse.plans.extract import report_rejects
from doorpulse.sources import logger_files
from doorpulse.sources.logger_folder import (
    assign_processing_order,
    read_recording_files,
)
from doorpulse.sources.tables import table_path


def _files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_recording_files(spark, table_path(sf_dir, "logger_files"))


def _read_parsed_files(
    spark: SparkSession, sf_dir: str, extension: str, with_numbers: bool = True
) -> DataFrame:
    return logger_files.parse_files(
        _files(spark, sf_dir).filter(F.col("path").endswith(extension)), with_numbers
    )


def recording_folder_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the recording files in the raw directory, numbered in processing order."""
    return assign_processing_order(_files(spark, sf_dir))


def csv_recording_headers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the encoding and preamble of each CSV recording."""
    preambles = logger_files.extract_preambles(
        _read_parsed_files(spark, sf_dir, ".csv", with_numbers=False)
    )
    return preambles.withColumnRenamed("header_no", "header_line")


def csv_recording_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the sample lines of the CSV recordings into numeric values."""
    return logger_files.points(
        _read_parsed_files(spark, sf_dir, ".csv")
    ).withColumnRenamed("seq", "line_no")


def workbook_recording_headers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the preamble of each workbook recording."""
    preambles = logger_files.extract_preambles(
        _read_parsed_files(spark, sf_dir, ".xlsx", with_numbers=False)
    )
    return preambles.drop("encoding").withColumnRenamed("header_no", "header_row")


def workbook_recording_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the sample rows of the workbook recordings into numeric values."""
    return logger_files.points(
        _read_parsed_files(spark, sf_dir, ".xlsx")
    ).withColumnRenamed("seq", "row_no")


def ingest_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return a report of the recording files that yield no features, with the rejection reason."""
    extraction = Extraction(logger_files.parse_files(_files(spark, sf_dir)))
    return report_rejects(spark, extraction, new_scratch_path(spark), date.today())
