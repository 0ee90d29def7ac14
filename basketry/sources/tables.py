"""Readers for the Parquet tables the jobs run on.

Every job receives the folder that holds the tables (``base``) and reads
``<base>/<name>.parquet``.  Only the named columns are selected, so the Parquet
scan reads just those columns; filters written after ``read_table`` are pushed
into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    """Read one table; with ``columns``, read only those columns."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def order_lines(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return read_table(spark, base, "order_lines", *columns)


def order_headers(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return read_table(spark, base, "order_headers", *columns)


def products(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return read_table(spark, base, "products", *columns)


def aisles(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return read_table(spark, base, "aisles", *columns)


def shoppers(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return read_table(spark, base, "shoppers", *columns)


def purchase_lines(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return read_table(spark, base, "purchase_lines", *columns)


def clean_purchase_lines(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return read_table(spark, base, "clean_purchase_lines", *columns)


def cart_events(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return read_table(spark, base, "cart_events", *columns)
