"""Reading landed and cleaned tables.

Landed tables are Parquet files named ``<table>.parquet`` inside one folder.
Reading through ``spark.read.parquet`` keeps column pruning and predicate
pushdown available to every query built on top: a report that needs two
columns of the comment records reads two columns from the files.

The clean tables are not materialized here; ``clean_*`` return lazy plans over
the landed records so each report pays only for the columns it uses.  The
batch job (:mod:`townsquare.plans.refresh`) is what publishes them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from townsquare.operators import cleaning
from townsquare.session import configure

USER_RECORDS = "user_records"
POST_RECORDS = "post_records"
COMMENT_RECORDS = "comment_records"
LIST_PAGES = "list_pages"
FETCH_LOG = "fetch_log"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the landed table ``name`` from ``tables_dir``."""
    configure(spark)
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def read_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read a published table by its qualified catalog name."""
    return spark.table(f"`{database}`.`{name}`")


def user_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, USER_RECORDS)


def post_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, POST_RECORDS)


def comment_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, COMMENT_RECORDS)


def list_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LIST_PAGES)


def fetch_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FETCH_LOG)


def clean_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean user rows, as a lazy plan over the landed user records."""
    return cleaning.clean_users(user_records(spark, tables_dir))


def clean_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean post rows, as a lazy plan over the landed post records."""
    return cleaning.clean_posts(post_records(spark, tables_dir))


def clean_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean comment rows, as a lazy plan over the landed comment records."""
    return cleaning.clean_comments(comment_records(spark, tables_dir))
