"""Readers for the landed tables and request tables kept as Parquet in one folder.

Each table is ``<folder>/<name>.parquet``. Readers only name columns; Catalyst
prunes the scan to the columns a plan uses and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return folder.rstrip("/") + "/" + name + ".parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def landed_departments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_departments")


def landed_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_jobs")


def landed_hires(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_hires")


def insert_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "insert_requests")


def load_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "load_requests")


def landing_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_requests")


def schema_descriptors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "schema_descriptors")
