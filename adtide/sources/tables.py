"""Parquet tables of a landing folder, read by name with column pruning left to Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = ("tenants", "ad_accounts", "api_pages", "delivery_events", "lookup_responses", "recovered_pages")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tenants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tenants")


def ad_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_accounts")


def api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_pages")


def delivery_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "delivery_events")


def lookup_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lookup_responses")


def recovered_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "recovered_pages")
