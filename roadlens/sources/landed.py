"""Readers for the landed tables a deployment keeps in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLE = "crash_records"
REVISIONS_TABLE = "record_revisions"
EXPORT_FILES_TABLE = "export_files"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Landed export lines: 33 text columns plus landing metadata."""
    return read_table(spark, folder, LANDED_TABLE)


def read_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Republished accidents: revision id, publication time and the export columns."""
    return read_table(spark, folder, REVISIONS_TABLE)


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw export files as a binary-file reader returns them."""
    return read_table(spark, folder, EXPORT_FILES_TABLE)
